"""Batch ingest of the raw metric export lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bugsight.sources import export_csv, tables
from bugsight.session import fresh_path, read_marker, write_marker


def ingest_export_lines(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Parse lines and commit the parsed and quarantined rows as a new version under ``out``.

    Each run writes a new version folder, partitioned by the lines' status, and
    then moves ``out/_CURRENT`` to it, so re-running on the same lines replaces
    the current tables instead of adding rows, and nothing written before is
    removed.  Returns the current parsed table.
    """
    version = f"v{uuid.uuid4().hex[:12]}"
    rows = export_csv.kept_lines(export_csv.distinct_lines(lines))
    rows.write.mode("errorifexists").partitionBy("status").parquet(f"{out}/{version}")
    write_marker(spark, f"{out}/_CURRENT", version)
    return parsed(spark, out)


def _current(spark: SparkSession, out: str) -> DataFrame:
    version = read_marker(spark, f"{out}/_CURRENT").strip()
    return spark.read.schema(export_csv.stored_schema(spark)).parquet(f"{out}/{version}")


def parsed(spark: SparkSession, out: str) -> DataFrame:
    return export_csv.parsed_rows(_current(spark, out))


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    return export_csv.quarantine_rows(_current(spark, out))


def metrics_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.export_lines(spark, tables_dir)
    return ingest_export_lines(spark, lines, fresh_path(spark, "ingest", "metric_exports"))
