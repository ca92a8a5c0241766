"""Table readers.

Every table lives as one Parquet dataset ``<tables_dir>/<name>.parquet``.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

METHOD_METRICS = "method_metrics"
COMMITS = "commits"
EXPORT_LINES = "metric_export_lines"
DEFECT_SCORES = "defect_scores"
PROJECTS = "projects"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def method_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, METHOD_METRICS)


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COMMITS)


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPORT_LINES)


def defect_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DEFECT_SCORES)


def projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROJECTS)


def csv_scan(spark: SparkSession, path: str, schema=None, missing_tokens=("NA", "N/A", "nan", "NULL", "None")) -> DataFrame:
    """Distributed scan of CSV files with a header row.

    Quoted fields may hold commas, and a doubled quote inside stands for one
    quote.  Empty fields and ``missing_tokens`` become null.  With a schema
    the columns are cast to it; without one, every column is read as text
    and typed by one aggregate pass: a column whose present values all parse
    as integers becomes bigint, else as numbers double, else it stays string.
    """
    from pyspark.sql import functions as F

    raw = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
           .option("inferSchema", False).csv(path))
    tokens = list(missing_tokens)
    cleaned = raw.select(*[F.when(~F.col(f"`{c}`").isin(*tokens), F.col(f"`{c}`")).alias(c) for c in raw.columns])
    if schema is not None:
        return cleaned.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    checks = []
    for i, c in enumerate(cleaned.columns):
        col = F.col(f"`{c}`")
        checks += [F.count(col).alias(f"_n{i}"),
                   F.count(col.try_cast("bigint")).alias(f"_i{i}"),
                   F.count(col.try_cast("double")).alias(f"_d{i}")]
    if not checks:
        return cleaned
    row = cleaned.agg(*checks).first()
    typed = []
    for i, c in enumerate(cleaned.columns):
        n, ints, nums = row[f"_n{i}"], row[f"_i{i}"], row[f"_d{i}"]
        kind = "string" if n == 0 or nums < n else ("bigint" if ints == n else "double")
        typed.append(F.col(f"`{c}`").cast(kind).alias(c) if kind != "string" else F.col(f"`{c}`"))
    return cleaned.select(*typed)
