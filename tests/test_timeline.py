"""Histories, exports and summaries over time against brute force; graphs and rows are made up for the test."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from bugsight.operators import exports, periods
from bugsight.operators.ancestry import nearest_marked_ancestor
from bugsight.operators.coupling import changed_together
from bugsight.plans import timeline
from tests.compare import assert_same_rows, duck_connection, run_sql
from tests.conftest import tables_dir


def nearest(parents: dict, marked: set, node: str) -> tuple | None:
    seen, layer, steps = {node}, {node}, 0
    while layer:
        steps += 1
        layer = {p for n in layer for p in parents.get(n, ())} - seen
        seen |= layer
        if layer & marked:
            return node, min(layer & marked), steps
    return None


@pytest.mark.parametrize("shape", ["history", "circles", "long line"])
def test_nearest_ancestor_matches_a_search(spark, shape):
    draw = random.Random(shape)
    names = [f"{i * 7919 % 1_000:03}" for i in range(200)]
    if shape == "long line":
        links = list(zip(names[1:], names, strict=False))
        marked = {names[3], names[150], "unrelated"}
    else:
        links = [(names[i], names[draw.randrange(max(0, i - 9), i) if shape == "history" else draw.randrange(200)])
                 for i in range(1, 200) for _ in range(draw.choice([1, 1, 1, 2]))]
        marked = set(draw.sample(names, 12)) | {"absent"}
        links += [(names[50], "absent"), (names[7], names[7]), (names[8], None)]
    parents: dict[str, set] = {}
    for node, parent in links:
        if parent is not None:
            parents.setdefault(node, set()).add(parent)
    want = sorted(filter(None, (nearest(parents, marked, n) for n in parents)))
    table = spark.createDataFrame(links + links[:5], "node string, parent string")
    found = nearest_marked_ancestor(table, spark.createDataFrame([(m,) for m in marked], "node string"))
    assert sorted(tuple(r) for r in found.collect()) == want and len(want) > 40


def test_coupled_items_match_a_count_of_all_pairs(spark):
    draw = random.Random(8)
    events = {("p", e): set(draw.sample(range(60), draw.choice([2, 5, 9, 60]))) for e in range(40)} | {("q", 0): set(range(60))}
    rows = [(scope, f"i{i:02}", f"e{e}") for (scope, e), items in events.items() for i in items]
    common: dict[tuple, int] = {}
    for (scope, _), items in events.items():
        for pair in itertools.combinations(sorted(items), 2):
            common[scope, *pair] = common.get((scope, *pair), 0) + 1
    total = {i: sum(i in items for (scope, _), items in events.items() if scope == "p") for i in range(60)}
    least = sorted(common.values())[-len(common) // 8]
    want = {(s, f"i{a:02}", f"i{b:02}", n, total[a], total[b]) for (s, a, b), n in common.items() if n >= least}
    table = spark.createDataFrame(rows + rows[:50] + [(None, "i01", "e1"), ("p", None, "e1"), ("p", "i01", None)], "scope string, item string, event string")
    found = changed_together(table, "scope", "item", "event", least).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 0


def test_coupled_items_are_the_same_however_large_events_are_counted(spark):
    draw = random.Random(5)
    sizes = [30, 30, 30, 25, 25, 12, 12, *[draw.randrange(2, 9) for _ in range(60)]]
    rows = [(scope, item, f"e{e}") for scope in "pq" for e, size in enumerate(sizes) for item in draw.sample(range(40), size)]
    table = spark.createDataFrame(rows, "scope string, item int, event string")
    plain, *others = (sorted(tuple(r) for r in changed_together(table, "scope", "item", "event", 4, large).collect()) for large in (1_000, 20, 1))
    assert len(plain) > 100 and all(found == plain for found in others)


def test_export_diff_and_its_reverse(spark):
    schema = "name string, id long, size long, ratio double, parent string"
    nan = float("nan")
    old = [("same", 1, 5, nan, None), ("zero", 2, 0, 0.0, "p"), ("grown", 3, 5, 1.0, "p"), ("moved", 4, None, None, "p"), ("gone", 5, 1, 1.0, "p")]
    new = [("same", 11, 5, nan, None), ("zero", 12, 0, -0.0, "p"), ("grown", 13, 6, nan, "p"), ("moved", 14, None, None, None), ("fresh", 15, 1, 1.0, "p")]
    sides = [spark.createDataFrame(rows, schema) for rows in (old, new)]
    compare = lambda a, b: sorted((r.name, r.status, r.old_id, r.new_id, tuple(r.changed_columns))
                                  for r in exports.export_diff(a, b, ["name"], "id", ["size", "ratio", "parent"]).collect())
    assert compare(*sides) == [("fresh", "added", None, 15, ()), ("gone", "removed", 5, None, ()), ("grown", "changed", 3, 13, ("size", "ratio")),
                               ("moved", "changed", 4, 14, ("parent",))]
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert compare(*sides[::-1]) == [(name, turned[status], b, a, columns) for name, status, a, b, columns in compare(*sides)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_yearly_exports_differ_as_a_full_join_says(spark, scale):
    folder = tables_dir(scale)
    expected = """
        WITH c AS (SELECT * FROM commits QUALIFY row_number() OVER (PARTITION BY commit_hash ORDER BY ingested_at DESC) = 1),
        d AS (SELECT DISTINCT m.project, long_name, record_id, m.loc, m.hvol, m.parent, m.n_bugs, committed_at, year(committed_at) AS y
              FROM method_metrics m JOIN c USING (commit_hash)),
        e AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY project, long_name, y ORDER BY committed_at DESC, record_id DESC) = 1),
        o AS (SELECT * FROM e WHERE y = 2019), n AS (SELECT * FROM e WHERE y = 2020)
        SELECT coalesce(o.project, n.project) AS project, coalesce(o.long_name, n.long_name) AS long_name, o.record_id AS old_record_id, n.record_id AS new_record_id,
               o.y IS NOT NULL AND n.y IS NOT NULL AND o.loc IS DISTINCT FROM n.loc AS loc
        FROM o FULL JOIN n ON o.project = n.project AND o.long_name = n.long_name
        WHERE o.y IS NULL OR n.y IS NULL OR o.loc IS DISTINCT FROM n.loc OR o.hvol IS DISTINCT FROM n.hvol OR o.parent IS DISTINCT FROM n.parent OR o.n_bugs IS DISTINCT FROM n.n_bugs"""
    found = timeline.method_export_diff(spark, folder)
    some = ["loc", "hvol", "parent", "n_bugs"]
    listed = found.where((F.col("status") != "changed") | F.arrays_overlap("changed_columns", F.array(*map(F.lit, some))))
    columns, rows = run_sql(duck_connection(folder), expected)
    assert_same_rows(listed.select("project", "long_name", "old_record_id", "new_record_id", F.array_contains("changed_columns", "loc").alias("loc")), columns, rows)


def test_active_methods_are_close_and_only_grow_by_new_rows(spark, tmp_path):
    rows = spark.range(60_000).select(
        F.concat(F.lit("p"), F.col("id") % 2).alias("project"), (F.xxhash64("id") % 20_000).cast("string").alias("long_name"),
        F.expr("timestamp'2019-01-31 23:59:59' + make_interval(0, cast(id % 17 as int))").alias("committed_at"))
    for part in (rows.where("id % 3 = 0"), rows.where("id % 3 > 0"), rows.where("id % 5 = 0")):
        periods.add_methods(part, str(tmp_path / "summaries"))
    exact = {(r.project, r.long_name, r.committed_at.year * 12 + r.committed_at.month - 1) for r in rows.collect()}
    found = periods.active_methods(spark, str(tmp_path / "summaries")).collect()
    assert len(found) == 34
    for r in found:
        month = r.month.year * 12 + r.month.month - 1
        for estimate, span in ((r.methods_month, 1), (r.methods_year, 12)):
            true = len({name for project, name, m in exact if project == r.project and month - span < m <= month})
            assert estimate == pytest.approx(true, rel=0.05)


def test_empty_tables(spark, tmp_path):
    for name in ("method_metrics", "commits", "defect_scores"):
        spark.read.parquet(f"{tables_dir('odd')}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (timeline.newest_commit_at_scoring, timeline.nearest_buggy_ancestor, timeline.method_export_diff, timeline.active_methods_by_period,
                timeline.class_defect_dataset):
        assert job(spark, str(tmp_path)).count() == 0
    assert [tuple(r) for r in timeline.bug_totals_with_subtotals(spark, str(tmp_path)).collect()] == [("all", None, None, None, 0, 0, None)]
