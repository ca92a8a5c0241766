"""Positions, running totals and last known values in ordered groups of any size.

A window over a whole group sorts it in one task.  Here the rows are first
cut into slices of even size along the order, wherever the groups begin and
end, and written.  Windows then run inside a group's part of each slice, and
each part adds the totals of the parts before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugsight.session import written


def _sliced(df: DataFrame, groups: list[str], order: list[Column]) -> DataFrame:
    """The rows, written in slices of even size along the order; column _slice numbers them."""
    sliced = df.repartitionByRange(*[F.col(g) for g in groups], *order).withColumn("_slice", F.spark_partition_id())
    return written(sliced, "ordered")


def running_totals(df: DataFrame, groups: list[str], order: list[Column], totals: dict[str, Column],
                   position: str = "position") -> DataFrame:
    """Adds each row's position in its group, from 1, and the running ``totals`` up to and including it.

    ``order`` must tell any two rows of a group apart; groups are never null.
    A total of nulls alone is 0.  The table of slice totals has a row per
    slice and group boundary, so it is broadcast while groups are few.
    """
    keys = [F.col(g) for g in groups]
    rows = _sliced(df, groups, order)

    steps = {position: F.lit(1), **totals}
    inside = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)

    def total(value: Column, window) -> Column:
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    parts = rows.groupBy(*keys, "_slice").agg(*[F.sum(v).alias(f"_before_{n}") for n, v in steps.items()])
    parts = parts.select(*keys, "_slice", *[total(F.col(f"_before_{n}"), before).alias(f"_before_{n}") for n in steps])
    summed = rows.select("*", *[total(v, inside).alias(f"_inside_{n}") for n, v in steps.items()])
    return summed.join(F.broadcast(parts), [*groups, "_slice"]).select(
        *df.columns, *[(F.col(f"_before_{n}") + F.col(f"_inside_{n}")).alias(n) for n in steps])


def last_known(asked: DataFrame, facts: DataFrame, group: str, asked_at: str, known_at: str, best: list[str]) -> DataFrame:
    """Adds to each row of ``asked`` the greatest ``best`` columns of its group's facts known by then.

    A fact counts from ``known_at`` on, also for rows asked at that very time.
    Columns of ``best`` are compared in order; they are null where nothing was
    known.  Both sides share one order, cut into slices, and each slice starts from
    the greatest facts of the slices before.
    """
    fact = F.struct(*[F.col(c) for c in best])
    rows = asked.select(F.col(group).alias("_group"), F.col(asked_at).alias("_at"), F.lit(1).alias("_asks"), F.struct("*").alias("_row"))
    known = facts.select(F.col(group).alias("_group"), F.col(known_at).alias("_at"), F.lit(0).alias("_asks"), fact.alias("_fact"))
    both = _sliced(rows.unionByName(known, allowMissingColumns=True), ["_group"], [F.col("_at"), F.col("_asks")])
    inside = Window.partitionBy("_group", "_slice").orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    parts = both.groupBy("_group", "_slice").agg(F.max("_fact").alias("_part"))
    parts = parts.select("_group", "_slice", F.max("_part").over(before).alias("_before"))
    found = both.withColumn("_inside", F.max("_fact").over(inside)).where("_asks = 1").join(F.broadcast(parts), ["_group", "_slice"])
    return found.select("_row.*", F.greatest("_inside", "_before").alias("_known")).select(*asked.columns, *[F.col("_known")[c].alias(c) for c in best])
