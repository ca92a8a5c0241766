"""Profiling operators on small made-up tables with nulls, NaN and -0.0, and approximate bounds."""

from __future__ import annotations

import math
import random
import statistics

import duckdb
import pytest
from pyspark.sql import functions as F

from bugsight.functions.text import plain_double_text
from bugsight.operators import profiling as pr
from bugsight.plans import reports
from tests.conftest import tables_dir


def plain(x: float) -> str:
    """Shortest round-trip digits without an exponent."""
    if math.isnan(x):
        return "NaN"
    if x == 0:
        return "0.0"
    r = repr(x)
    if "e" not in r and "E" not in r:
        return r
    s = format(x, "f") if abs(x) >= 1 else format(x, ".400f").rstrip("0")
    digits = repr(x)
    mant, exp = digits.split("e")
    sign = "-" if mant.startswith("-") else ""
    mant = mant.lstrip("-")
    whole, _, frac = mant.partition(".")
    ds = whole + frac
    point = len(whole) + int(exp)
    if point >= len(ds):
        out = ds + "0" * (point - len(ds)) + ".0"
    elif point <= 0:
        out = "0." + "0" * (-point) + ds.rstrip("0")
    else:
        out = ds[:point] + "." + (ds[point:].rstrip("0") or "0")
    return sign + out if s else sign + out


def test_plain_double_text(spark):
    values = [12.0, 0.107143, 1e7, 1.5e-5, -2.5e-7, 123456789.0, 1e22, -0.0, 0.1 + 0.2, float("nan"), 3.0e-300]
    rng = random.Random(3)
    values += [rng.uniform(-1e9, 1e9) for _ in range(200)] + [rng.uniform(0, 1e-4) for _ in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_double_text(F.col("x"))).collect()]
    for v, g in zip(values, got):
        assert g == plain(v) or float(g) == v, (v, g)
        assert "E" not in g and "e" not in g


def test_profile_small_table(spark):
    rows = [(1.0, "a", 5), (float("nan"), "", 0), (float("nan"), None, None), (None, "b", 0), (-0.0, "a", 7),
            (-2.0, "a", 0), (0.0, None, 1), (1.0, "c", 1)]
    df = spark.createDataFrame(rows, "x double, s string, n long")
    prof = {r["column_name"]: r for r in pr.profile(df).collect()}
    x, s, n = prof["x"], prof["s"], prof["n"]
    assert (x["nulls"], x["nans"], x["zeros"], x["empties"]) == (1, 2, 2, 0)
    assert x["distinct_values"] == 5
    assert math.isnan(x["mean"]) and math.isnan(x["max_num"]) and x["min_num"] == -2.0
    assert (s["nulls"], s["empties"], s["distinct_values"], s["min_text"], s["max_text"]) == (2, 1, 5, "", "c")
    assert n["zeros"] == 3 and n["distinct_values"] == 5 and n["mean"] == pytest.approx(2.0)
    assert pr.incomplete_rows(df).first()["incomplete_rows"] == 4
    assert pr.duplicate_count(df).first()["duplicates"] == 0


def test_value_counts_treats_nan_null_and_negative_zero(spark):
    rows = [(0.0,), (-0.0,), (float("nan"),), (float("nan"),), (None,), (2.5,)]
    df = spark.createDataFrame(rows, "x double")
    got = {r["value_text"]: r["count"] for r in pr.value_counts(df).collect()}
    assert got == {"0.0": 2, "NaN": 2, None: 1, "2.5": 1}


def test_approximate_jobs_within_bounds(spark):
    folder = tables_dir("sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW m AS SELECT * FROM '{folder}/method_metrics.parquet'")
    for r in reports.approx_distinct_counts(spark, folder).collect():
        exact = con.execute(f"SELECT count(DISTINCT {r['column_name']}) FROM m").fetchall()[0][0]
        assert abs(r["estimate"] - exact) <= 0.05 * exact
    n = con.execute("SELECT count(*) FROM m").fetchall()[0][0]
    counts = dict(con.execute("SELECT long_name, count(*) FROM m GROUP BY 1").fetchall())
    listed = {r["long_name"]: r["estimated_rows"] for r in reports.approx_frequent_methods(spark, folder).collect()}
    for name, c in counts.items():
        if c >= 0.001 * n:
            assert name in listed
        if c < 0.0005 * n:
            assert name not in listed
    for name, est in listed.items():
        assert abs(est - counts[name]) <= 0.0001 * n
    q = {r["column_name"]: r for r in reports.approx_metric_quantiles(spark, folder).collect()}
    values = sorted(v for (v,) in con.execute(
        "SELECT loc FROM m WHERE loc IS NOT NULL").fetchall())
    for name, p in (("p25", .25), ("p50", .5), ("p75", .75), ("p99", .99)):
        v = q["loc"][name]
        lo = values.index(v)
        hi = len(values) - 1 - values[::-1].index(v)
        target = p * len(values)
        assert lo - 0.01 * len(values) <= target <= hi + 1 + 0.01 * len(values)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_value_counts_match_python(spark, scale):
    import pyarrow.parquet as pq
    folder = tables_dir(scale)
    table = pq.read_table(f"{folder}/method_metrics.parquet")
    got = {}
    for r in reports.value_counts(spark, folder).collect():
        got.setdefault(r["column_name"], []).append((r["rank"], r["value_text"], r["count"]))
    for name in table.column_names:
        values = table.column(name).to_pylist()
        counts = {}
        for v in values:
            if v is None:
                key = None
            elif isinstance(v, float):
                key = plain(0.0 if v == 0 else v)
            else:
                key = str(v)
            counts[key] = counts.get(key, 0) + 1
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, (kv[0] or "").encode("utf-8")))
        want = [(i + 1, k, c) for i, (k, c) in enumerate(ranked[:20])]
        assert sorted(got[name]) == want, name


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_report_matches_python(spark, scale):
    import statistics

    import pyarrow as pa
    import pyarrow.parquet as pq
    folder = tables_dir(scale)
    table = pq.read_table(f"{folder}/method_metrics.parquet")
    got = {r["column_name"]: r for r in reports.metrics_profile_report(spark, folder).collect()}
    n = table.num_rows
    for pos, name in enumerate(table.column_names, start=1):
        r = got[name]
        values = table.column(name).to_pylist()
        present = [v for v in values if v is not None]
        is_str = pa.types.is_string(table.schema.field(name).type)
        assert r["position"] == pos and r["rows"] == n and r["nulls"] == n - len(present)
        nans = [v for v in present if isinstance(v, float) and math.isnan(v)]
        assert r["nans"] == len(nans)
        assert r["empties"] == (sum(1 for v in present if v == "") if is_str else 0)
        keys = {("NaN" if isinstance(v, float) and math.isnan(v) else (0.0 if v == 0 and not is_str else v))
                for v in present}
        assert r["distinct_values"] == len(keys) + (1 if len(present) < n else 0)
        if is_str:
            assert r["zeros"] == 0 and r["mean"] is None
            assert (r["min_text"], r["max_text"]) == ((min(present), max(present)) if present else (None, None))
            continue
        assert r["zeros"] == sum(1 for v in present if v == 0)
        nums = [float(v) for v in present if not (isinstance(v, float) and math.isnan(v))]
        if nans:
            assert math.isnan(r["mean"]) and math.isnan(r["max_num"])
        elif nums:
            assert r["mean"] == pytest.approx(statistics.fmean(nums), rel=1e-9)
            assert r["max_num"] == max(nums)
            if len(nums) > 1:
                assert r["stddev"] == pytest.approx(statistics.stdev(nums), rel=1e-6)
        if nums:
            assert r["min_num"] == min(nums)


def test_summary_stats_agree_with_profile(spark):
    folder = tables_dir("sf0.001")
    prof = {r["column_name"]: r for r in reports.metrics_profile_report(spark, folder).collect()}
    for r in reports.summary_stats(spark, folder).collect():
        p = prof[r["column_name"]]
        assert r["count"] == p["rows"] - p["nulls"]
        for a, b in ((r["mean"], p["mean"]), (r["min_num"], p["min_num"]), (r["max_num"], p["max_num"]),
                     (r["min_text"], p["min_text"]), (r["max_text"], p["max_text"])):
            assert (a is None and b is None) or a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b))


def test_empty_table_has_a_row_per_column(spark):
    from bugsight.operators import profiling as pr

    none = spark.createDataFrame([], "a bigint, b double, c string")
    assert {(r.column_name, r.distinct_values) for r in pr.distinct_counts(none).collect()} == {("a", 0), ("b", 0), ("c", 0)}
    assert [(r.column_name, r.rows, r.nulls, r.distinct_values) for r in pr.profile(none).collect()] == [(c, 0, 0, 0) for c in "abc"]
    assert [(r.column_name, r["count"]) for r in pr.summary_stats(none).collect()] == [(c, 0) for c in "abc"]
    assert [(r.column_name, r.pairs, r.correlation) for r in pr.metric_correlation(none, "a").collect()] == [("b", 0, None)]


def test_correlation_skips_missing_pairs_and_compares_no_column_names_per_cell(spark):
    nan = float("nan")
    rows = [(1, 2.0, 5, None), (2, 4.5, 5, 1.0), (3, nan, 5, None), (None, 1.0, 5, 2.0), (4, 7.0, 5, None), (4, 7.0, 5, None), (6, None, None, nan)]
    df = spark.createDataFrame(rows, "target int, x double, same int, rare double")
    found = pr.metric_correlation(df, "target")
    got = {r.column_name: (r.pairs, r.correlation) for r in found.collect()}
    assert got["x"] == (4, pytest.approx(statistics.correlation([1, 2, 4, 4], [2.0, 4.5, 7.0, 7.0])))
    assert (got["same"], got["rare"], len(got)) == ((5, None), (1, None), 3)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = next(line for line in plan.splitlines() if "Aggregate [" in line)
    assert "Aggregate [position" in grouped, "cells are grouped by a number, not by text"
