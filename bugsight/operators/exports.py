"""Differences between two exports of the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_diff(old: DataFrame, new: DataFrame, keys: list[str], id_col: str, compared: list[str]) -> DataFrame:
    """Rows added, removed or changed from ``old`` to ``new``: keys, status, the ids of both rows and changed_columns.

    Each export has a row per key.  Null equals null, NaN equals NaN and 0.0
    equals -0.0.  Rows that differ in none of the compared columns are left out.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*keys, F.struct(F.col(id_col).alias("id"), *compared).alias(name))

    both = side(old, "old").join(side(new, "new"), keys, "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared]))
    status = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    changed = F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), differing).otherwise(F.array().cast("array<string>"))
    return both.select(*keys, status.alias("status"), F.col("old.id").alias(f"old_{id_col}"), F.col("new.id").alias(f"new_{id_col}"),
                       changed.alias("changed_columns")).where("status is not null")
