"""Parsing raw lines of the metric CSV exports into typed rows, on the JVM.

Each line is handled on its own (no shuffle): a trailing carriage return is
removed, line 0 of a file and any later copy of the header are skipped, and
the rest is split into fields with one regular expression that honours
double-quoted fields with doubled quotes inside.  A line is valid when it
has exactly the header's field count, non-empty Project and Hash, and every
numeric field empty, a missing-value token, or a number of its type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The header the export tool writes, and each column's output name and type.
EXPORT_HEADER = ("Project,Hash,LongName,Parent,LOC,LLOC,McCC,NOS,NUMPAR,CD,HVOL,MI,"
                 "WarningBlocker,Android Rules,Number of Bugs")
EXPORT_COLUMNS = [
    ("Project", "project", "string"),
    ("Hash", "commit_hash", "string"),
    ("LongName", "long_name", "string"),
    ("Parent", "parent", "string"),
    ("LOC", "loc", "bigint"),
    ("LLOC", "lloc", "bigint"),
    ("McCC", "mccc", "bigint"),
    ("NOS", "nos", "bigint"),
    ("NUMPAR", "numpar", "bigint"),
    ("CD", "cd", "double"),
    ("HVOL", "hvol", "double"),
    ("MI", "mi", "double"),
    ("WarningBlocker", "warning_blocker", "bigint"),
    ("Android Rules", "android_rules", "bigint"),
    ("Number of Bugs", "n_bugs", "bigint"),
]
# Texts the export writes for a missing value (compared with exact case).
MISSING_TOKENS = ["NA", "N/A", "nan", "NULL", "None"]

BYTE_ORDER_MARK = "﻿"
_FIELD = r',(?:"(?:[^"]|"")*+"|[^,]*)'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

PARSED_COLUMNS = ["file_name", "line_no"] + [name for _, name, _ in EXPORT_COLUMNS]


def _unquote(field: Column) -> Column:
    quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def _is_missing(v: Column) -> Column:
    return (v == "") | v.isin(*MISSING_TOKENS)


def _parses(v: Column, kind: str) -> Column:
    if kind == "bigint":
        return F.regexp_like(v, F.lit(_INTEGER)) & v.try_cast("bigint").isNotNull()
    return F.regexp_like(v, F.lit(_DECIMAL))


def classify_lines(lines: DataFrame, header: str = EXPORT_HEADER, columns=EXPORT_COLUMNS) -> DataFrame:
    """Adds ``status`` ('valid', 'invalid', 'skipped'), ``reason`` and the typed columns.

    Expects ``file_name``, ``line_no`` and ``line``.  Typed columns are set
    for valid lines only; empty fields and missing tokens become null, other
    text is kept exactly.
    """
    n = len(columns)
    text = F.regexp_replace(F.col("line"), "\r$", "")
    text = F.when(F.col("line_no") == 0, F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")).otherwise(text)
    staged = lines.withColumn("_text", text)
    padded = F.concat(F.lit(","), F.col("_text"))
    staged = staged.withColumn("_whole", F.regexp_extract_all(padded, F.lit(_FIELD), 0))
    consumed = F.aggregate(F.col("_whole"), F.lit(0), lambda acc, x: acc + F.length(x))
    staged = staged.withColumn("_f", F.transform(F.col("_whole"), lambda x: _unquote(F.substring(x, F.lit(2), F.length(x))))) \
        .withColumn("_tiled", consumed == F.length(padded))

    f = F.col("_f")
    problems = [
        F.when(F.size(f) != n, F.concat(F.lit("field_count:"), F.size(f).cast("string"))),
        F.when(~F.col("_tiled"), F.lit("malformed_quotes")),
    ]
    key_checks = [F.when(F.size(f) == n, F.when(F.get(f, i) == "", F.lit(f"empty_{name}")))
                  for i, (_, name, _) in enumerate(columns) if name in ("project", "commit_hash")]
    type_checks = [
        F.when((F.size(f) == n) & ~_is_missing(F.get(f, i)) & ~_parses(F.get(f, i), kind), F.lit(f"bad_{name}"))
        for i, (_, name, kind) in enumerate(columns) if kind != "string"
    ]
    reason = F.coalesce(*problems, *key_checks, *type_checks)
    skipped = (F.col("line_no") == 0) | (F.col("_text") == header) | (F.col("_text") == "")
    status = F.when(skipped, F.lit("skipped")).when(reason.isNull(), F.lit("valid")).otherwise(F.lit("invalid"))
    staged = staged.withColumn("status", status) \
        .withColumn("reason", F.when(F.col("status") == "invalid", reason))

    valid = F.col("status") == "valid"
    typed = []
    for i, (_, name, kind) in enumerate(columns):
        v = F.get(f, i)
        value = F.when(valid & ~_is_missing(v), v if kind == "string" else v.cast(kind))
        typed.append(value.alias(name))
    return staged.select("file_name", "line_no", "line", "status", "reason", *typed)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Exact re-sent copies of a (file_name, line_no) count once."""
    return lines.select("file_name", "line_no", "line").distinct()


def kept_lines(lines: DataFrame) -> DataFrame:
    """Classified lines as an ingest stores them, partitioned by status: only rejected ones keep their raw text."""
    return classify_lines(lines).withColumn("line", F.when(F.col("status") == "invalid", F.col("line")))


def stored_schema(spark: SparkSession) -> StructType:
    return kept_lines(spark.createDataFrame([], "file_name string, line_no long, line string")).schema


def parsed_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") == "valid").select(*PARSED_COLUMNS)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") == "invalid").select("file_name", "line_no", "reason", "line")


def line_quality(classified: DataFrame) -> DataFrame:
    """Per file: valid, invalid and skipped lines."""
    return classified.groupBy("file_name").agg(
        F.count_if(F.col("status") == "valid").cast("long").alias("valid_lines"),
        F.count_if(F.col("status") == "invalid").cast("long").alias("invalid_lines"),
        F.count_if(F.col("status") == "skipped").cast("long").alias("skipped_lines"),
    )
