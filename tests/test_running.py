"""Positions and running totals over slices equal those over whole groups."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from bugsight.operators import running

kept = running.written


def test_sliced_totals_equal_a_plain_window(spark, monkeypatch):
    rows = spark.range(3_000).select(F.when(F.col("id") % 3 > 0, "large").otherwise(F.concat(F.lit("g"), F.col("id") % 40)).alias("g"),
                                     F.col("id"), F.when(F.col("id") % 7 > 0, F.col("id") % 11).alias("v"))
    order = [F.col("id").desc()]
    whole = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = rows.select("*", F.count(F.lit(1)).over(whole), F.coalesce(F.sum("v").over(whole), F.lit(0)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    frames = []
    monkeypatch.setattr(running, "written", lambda frame, *parts: frames.append(kept(frame, *parts)) or frames[-1])
    try:
        found = running.running_totals(rows, ["g"], order, {"total": F.col("v")})
        assert sorted(map(str, found.collect())) == sorted(map(str, want.toDF(*found.columns).collect()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    slices = [r["count"] for r in frames[0].groupBy("_slice").count().collect()]
    assert len(slices) > 4 and max(slices) < 1_000
    assert running.running_totals(rows.limit(0), ["g"], order, {"total": F.col("v")}).count() == 0


def test_last_known_facts_carry_over_slices(spark):
    asked = spark.range(2_000).select(F.when(F.col("id") % 4 > 0, "large").otherwise(F.concat(F.lit("g"), F.col("id") % 24)).alias("g"), F.col("id"), (F.col("id") % 500).alias("at"))
    facts = spark.range(60).select(F.when(F.col("id") % 2 > 0, "large").otherwise("g8").alias("g"), (F.col("id") * 13 % 97 * 4).alias("since"),
                                   (F.col("id") * 7 % 10).alias("value"), F.when(F.col("id") % 5 > 0, F.col("id")).alias("tie"))
    rows = [tuple(r) for r in facts.collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = running.last_known(asked, facts, "g", "at", "since", ["value", "tie"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == 2_000
    for r in found:
        known = [(value, -1 if tie is None else tie) for g, since, value, tie in rows if g == r.g and since <= r.at]
        assert ((r.value, -1 if r.tie is None and known else r.tie) == max(known)) if known else r.value is None
