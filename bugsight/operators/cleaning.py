"""Cleaning and class balancing of the metrics table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugsight.functions.columns import qcol
from bugsight.functions.draws import bernoulli
from bugsight.operators.profiling import drop_duplicates

# Rule categories that the static-analysis export leaves at zero for every
# method, plus the commit column, removed before modelling.
ALWAYS_ZERO_RULE_COLUMNS = [
    "warning_blocker", "warning_info", "android_rules", "code_size_rules", "finalizer_rules",
    "comment_rules", "coupling_rules", "javabean_rules", "migrating_to_junit4_rules",
    "migration13_rules", "migration14_rules", "migration15_rules", "vulnerability_rules",
]
CLEANING_DROPS = ["commit_hash", *ALWAYS_ZERO_RULE_COLUMNS]


@dataclass
class Cleaned:
    """Cleaned rows plus a lazy one-row report of what cleaning removed."""

    rows: DataFrame
    report: DataFrame
    dropped_columns: list[str]


def clean_metrics(df: DataFrame, drop=CLEANING_DROPS, id_col: str = "record_id") -> Cleaned:
    """Remove repeated rows, then the listed columns (absent names are ignored).

    Deduplication happens first, so rows that differ only in a dropped column
    both stay.
    """
    present = [c for c in drop if c in df.columns]
    deduped = drop_duplicates(df, id_col)
    rows = deduped.drop(*present)
    report = (
        df.select(F.lit(1).alias("_side"))
        .unionByName(rows.select(F.lit(2).alias("_side")))
        .agg(
            F.count_if(F.col("_side") == 1).cast("long").alias("rows_before"),
            F.count_if(F.col("_side") == 2).cast("long").alias("rows_after"),
        )
        .withColumn("columns_before", F.lit(len(df.columns)))
        .withColumn("columns_removed", F.lit(len(present)))
        .withColumn("columns_after", F.lit(len(rows.columns)))
    )
    return Cleaned(rows=rows, report=report, dropped_columns=present)


def class_counts(df: DataFrame, target: str = "n_bugs") -> DataFrame:
    """Clean rows (target = 0), buggy rows (target not 0), unknown (null), and the smaller class."""
    t = qcol(target)
    counted = df.agg(
        F.count_if(t == 0).cast("long").alias("clean_rows"),
        F.count_if(t != 0).cast("long").alias("buggy_rows"),
        F.count_if(t.isNull()).cast("long").alias("unknown_rows"),
    )
    return counted.withColumn("minority_rows", F.least("clean_rows", "buggy_rows"))


class EmptyClassError(ValueError):
    """Balancing needs rows in both classes."""


@dataclass
class Balanced:
    rows: DataFrame
    sizes_before: dict
    report: DataFrame


def balance_classes(df: DataFrame, target: str = "n_bugs", id_col: str = "record_id",
                    seed: int = 13) -> Balanced:
    """Keep every row of the smaller class and each larger-class row with probability m/M.

    Classes are target = 0 and target not 0; rows with a null target are
    dropped.  The draw is a hash of (seed, id), so the same input and seed
    keep the same rows whatever the partitioning.  The class sizes are one
    small aggregate; an empty class raises :class:`EmptyClassError`.
    """
    t = qcol(target)
    known = df.filter(t.isNotNull())
    sizes = class_counts(known, target).first()
    clean, buggy = int(sizes["clean_rows"]), int(sizes["buggy_rows"])
    if clean == 0 or buggy == 0:
        raise EmptyClassError(
            f"cannot balance classes of {target!r}: clean rows {clean}, buggy rows {buggy}")
    m, big = min(clean, buggy), max(clean, buggy)
    frac = m / big
    larger_is_clean = clean > buggy
    in_larger = (t == 0) if larger_is_clean else (t != 0)
    if clean == buggy:
        kept = known
    else:
        kept = known.filter(~in_larger | bernoulli(frac, "balance", seed, qcol(id_col)))
    report = kept.agg(
        F.lit(clean).cast("long").alias("clean_before"),
        F.lit(buggy).cast("long").alias("buggy_before"),
        F.count_if(t == 0).cast("long").alias("clean_after"),
        F.count_if(t != 0).cast("long").alias("buggy_after"),
    )
    return Balanced(rows=kept, sizes_before={"clean_rows": clean, "buggy_rows": buggy}, report=report)


def class_balance_by(df: DataFrame, group: str = "project", target: str = "n_bugs") -> DataFrame:
    """Per group: clean (= 0), buggy (> 0), invalid (null or negative) rows and the buggy share."""
    t = qcol(target)
    per = df.groupBy(qcol(group)).agg(
        F.count_if(t == 0).cast("long").alias("clean_rows"),
        F.count_if(t > 0).cast("long").alias("buggy_rows"),
        F.count_if(t.isNull() | (t < 0)).cast("long").alias("invalid_rows"),
    )
    total = F.col("clean_rows") + F.col("buggy_rows")
    return per.withColumn("buggy_share", F.when(total > 0, F.col("buggy_rows") / total))


def binarize(df: DataFrame, col: str = "n_bugs", threshold: float = 0.0,
             out: str = "label") -> DataFrame:
    """1.0 where ``col`` is strictly above the threshold, else 0.0 (null gives 0.0)."""
    return df.withColumn(out, F.when(qcol(col) > threshold, F.lit(1.0)).otherwise(F.lit(0.0)))
