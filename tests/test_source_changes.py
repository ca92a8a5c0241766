"""Saved results follow the tables they come from, and small files change as a whole."""

from __future__ import annotations
from bugsight.plans import reports
from bugsight.session import read_marker, source_tag, write_marker
from bugsight.sources import export_csv


def test_latest_delivery_follows_a_replaced_table(spark, tmp_path):
    row = "'{}' as commit_hash, 'p' as project, timestamp'2020-01-01' as committed_at, timestamp'2020-01-02' as ingested_at, " \
          "'dev' as author_key, 'm' as message, 1 as files_changed, array('x') as parent_hashes"
    path = f"{tmp_path}/commits.parquet"
    spark.sql(f"select {row.format('a')} union all select {row.format('b')}").write.parquet(path)
    before = source_tag(spark, path)
    assert reports.commit_latest_delivery(spark, str(tmp_path)).count() == 2
    spark.sql(f"select {row.format('c')}").write.mode("overwrite").parquet(path)
    assert source_tag(spark, path) != before
    assert [r.commit_hash for r in reports.commit_latest_delivery(spark, str(tmp_path)).collect()] == ["c"]


def test_marker_is_replaced_at_once(spark, tmp_path):
    for text in ("one", "two"):
        write_marker(spark, f"{tmp_path}/marker", text)
        assert read_marker(spark, f"{tmp_path}/marker") == text
    before = source_tag(spark, str(tmp_path))
    write_marker(spark, f"{tmp_path}/part=1/below", "three")
    assert source_tag(spark, str(tmp_path)) != before  # also for files in folders below


def test_long_quoted_field_parses(spark):
    # An export line made up for this test.
    name = "a," * 25_000
    line = f'proj,{"0" * 40},"{name}",Cls,1,1,1,1,1,0.5,1.5,2.5,0,0,3'
    rows = spark.createDataFrame([("f.csv", 1, line)], "file_name string, line_no bigint, line string")
    parsed = export_csv.parsed_rows(export_csv.classify_lines(export_csv.distinct_lines(rows))).collect()
    assert [r.long_name for r in parsed] == [name]
