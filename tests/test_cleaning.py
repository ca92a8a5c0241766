"""Repeated rows are removed without holding a whole file's rows in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugsight.operators import cleaning, profiling
from bugsight.operators import features as fx
from bugsight.plans import reports


def read_rows(spark, folder):
    rows = spark.createDataFrame([(1, "a", 2.5, 0), (1, "a", 2.5, 0), (1, "b", 2.5, 1), (2, "a", None, 1), (2, "a", None, 1)],
                                 "record_id long, project string, cd double, n_bugs long")
    rows.write.parquet(f"{folder}/method_metrics.parquet")
    return spark.read.parquet(f"{folder}/method_metrics.parquet")


def rows_spread_before_compared(frame, capsys) -> bool:
    capsys.readouterr()
    frame.explain()
    spread = capsys.readouterr().out.split("Exchange hashpartitioning(record_id")
    return len(spread) == 2 and "Aggregate" not in spread[1]


def test_cleaning_spreads_rows_before_it_compares_them(spark, tmp_path, capsys):
    cleaned = cleaning.clean_metrics(read_rows(spark, tmp_path)).rows
    assert rows_spread_before_compared(cleaned, capsys)
    assert sorted(map(str, map(tuple, cleaned.collect()))) == ["(1, 'a', 2.5, 0)", "(1, 'b', 2.5, 1)", "(2, 'a', None, 1)"]


def test_balancing_spreads_rows_before_it_compares_them(spark, tmp_path, capsys):
    balanced = cleaning.balance_classes(cleaning.clean_metrics(read_rows(spark, tmp_path)).rows).rows
    assert rows_spread_before_compared(balanced, capsys)
    assert balanced.filter("n_bugs = 0").count() == 1


def test_rows_to_scale_are_spread_before_they_are_compared(spark, tmp_path, capsys):
    read_rows(spark, tmp_path)
    complete = fx.complete_rows(reports.cleaned_metrics(spark, str(tmp_path)), ["cd"])
    assert rows_spread_before_compared(complete, capsys)
    assert complete.count() == 2


def test_rows_to_correlate_are_spread_before_they_are_compared(spark, tmp_path, capsys):
    read_rows(spark, tmp_path)
    distinct = reports.distinct_metrics(spark, str(tmp_path), ["cd", "n_bugs"])
    assert rows_spread_before_compared(distinct, capsys)
    assert distinct.count() == 3


def test_more_rows_to_balance_are_compared_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(profiling, "ROWS_PER_COMPARED_PARTITION", 100)
    rows = spark.range(1_000).select(F.col("id").alias("record_id"), (F.col("id") % 4).alias("n_bugs"))
    for copies, parts in ((1, 10), (3, 30)):
        repeated = reduce(DataFrame.unionByName, [rows] * copies)
        cleaned = cleaning.clean_metrics(repeated).rows
        assert cleaned.rdd.getNumPartitions() == parts
        assert cleaned.count() == 1_000
        assert cleaning.balance_classes(cleaned).sizes_before == {"clean_rows": 250, "buggy_rows": 750}


def test_rows_to_scale_are_not_sorted_in_memory_for_many_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(profiling, "ROWS_PER_COMPARED_PARTITION", 1)
    rows = spark.range(500).select(F.col("id").alias("record_id"), F.col("id").cast("double").alias("cd"))
    rows.unionByName(rows).write.parquet(f"{tmp_path}/method_metrics.parquet")
    complete = fx.complete_rows(reports.cleaned_metrics(spark, str(tmp_path)), ["cd"])
    assert complete.rdd.getNumPartitions() == 200
    assert complete.count() == 500


def test_more_rows_to_correlate_are_compared_in_more_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(profiling, "ROWS_PER_COMPARED_PARTITION", 100)
    rows = spark.range(1_000).select(F.col("id").alias("record_id"), F.col("id").cast("double").alias("cd"), F.lit("a").alias("project"))
    rows.unionByName(rows).write.parquet(f"{tmp_path}/method_metrics.parquet")
    narrowed = reports.distinct_metrics(spark, str(tmp_path), ["cd"])
    assert narrowed.rdd.getNumPartitions() == 20
    assert narrowed.count() == 1_000
