"""Distinct counts over any span of months, from small summaries that merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsight.functions.time import utc_month

#: Binary logarithm of a sketch's size; the estimates' standard error is about 0.8%.
SKETCH_SIZE = 14
SUMMARIES = "project string, month date, methods binary"


def add_methods(dated: DataFrame, out: str) -> None:
    """Summarises dated(project, long_name, committed_at) per project and month, and appends that to ``out``.

    A sketch counts a method once however often it is added, and sketches of one
    month merge on reading.  So new rows cost a summary of their own months, and
    adding rows again changes nothing.
    """
    months = dated.groupBy("project", utc_month(F.col("committed_at")).alias("month"))
    months.agg(F.hll_sketch_agg("long_name", SKETCH_SIZE).alias("methods")).write.mode("append").parquet(out)


def active_methods(spark: SparkSession, out: str, span: int = 12) -> DataFrame:
    """Per project and month with rows: the estimated number of methods in that month, and in the ``span`` months ending with it."""
    months = spark.read.schema(SUMMARIES).parquet(out).groupBy("project", "month").agg(F.hll_union_agg("methods").alias("methods"))
    reached = F.explode(F.sequence("month", F.add_months("month", span - 1), F.expr("interval 1 month")))
    spans = months.select("project", reached.alias("month"), "methods").groupBy("project", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("methods")).cast("double").alias("methods_year"))
    own = months.select("project", "month", F.hll_sketch_estimate("methods").cast("double").alias("methods_month"))
    return own.join(spans, ["project", "month"])
