"""Things that change together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugsight.operators.running import running_totals
from bugsight.session import written

LARGE_EVENT = 1_000
PAIRS_AT_ONCE = 2_000_000


def _counted(table: pa.Table) -> pa.Table:
    """How often each pair (a, one of its others) occurs, where that is at least what a needs."""
    a, needs, others = (table[c].combine_chunks() for c in ("a", "needs", "others"))
    a, lengths = a.to_numpy().astype(np.int64), others.value_lengths().to_numpy()
    pairs, times = np.unique(np.repeat(a, lengths) << 32 | others.flatten().to_numpy(), return_counts=True)
    items, first = np.unique(a, return_index=True)
    enough = times >= needs.to_numpy()[first][np.searchsorted(items, pairs >> 32)]
    pairs, times = pairs[enough], times[enough]
    return pa.table({"a": (pairs >> 32).astype(np.int32), "b": (pairs & 0xFFFFFFFF).astype(np.int32), "times": times.astype(np.int64)})


def changed_together(changes: DataFrame, scope: str, item: str, event: str, least: int = 5, large: int = LARGE_EVENT) -> DataFrame:
    """Pairs of items of one scope that change in at least ``least`` common events.

    Columns: the scope, a and b (a first), common, and the events of each in
    events_a and events_b.  Repeated changes count once; rows with a null are
    left out.

    Items are numbered, and each change travels with the numbers of the later
    items of its event, so that pairs are counted where they arrive.  An item's
    ``least - 1`` largest events stay out of this if they have more than
    ``large`` items.  A pair with enough common events has others too; those
    left out are added for the pairs that can still reach ``least``.
    """
    once = written(changes.select(F.col(scope).alias("scope"), F.col(item).alias("item"), F.col(event).alias("event")).na.drop().distinct(), "changes")
    often = once.groupBy("scope", "item").agg(F.count("*").alias("events")).where(F.col("events") >= least).withColumn("all", F.lit(0))
    items = written(running_totals(often, ["all"], [F.col("scope"), F.col("item")], {}, "id").withColumn("id", F.col("id").cast("int")).drop("all"), "items")
    numbered = once.join(items, ["scope", "item"]).select("scope", "event", "id")
    sizes = numbered.groupBy("scope", "event").agg(F.count("*").alias("size"))
    of_item = Window.partitionBy("id")
    sized = written(numbered.join(sizes, ["scope", "event"]).select(
        "scope", "event", "id", (F.col("size") > large).alias("large"),
        F.row_number().over(of_item.orderBy(F.desc("size"), "event")).alias("nth"),
        F.greatest(F.lit(1), least - F.count_if(F.col("size") > large).over(of_item)).cast("int").alias("needs")), "changes")
    left_out = F.col("large") & (F.col("nth") < least)

    together = sized.where(~left_out).groupBy("scope", "event").agg(F.sort_array(F.collect_list(F.struct("id", "needs"))).alias("items"))
    together = written(together.select("items"), "events")
    pairs = together.agg(F.sum(F.size("items").cast("long") * (F.size("items") - 1) / 2)).first()[0] or 0
    later = together.select(F.col("items.id").alias("ids"), F.posexplode("items").alias("at", "item")).where(F.col("at") < F.size("ids") - 1).select(
        F.col("item.id").alias("a"), F.col("item.needs").alias("needs"), F.slice("ids", F.col("at") + 2, F.size("ids")).alias("others"))
    found = later.groupBy(F.pmod(F.hash("a"), F.lit(int(pairs // PAIRS_AT_ONCE) + 1)).alias("part")).applyInArrow(_counted, "a int, b int, times long")

    huge = sized.where("large").groupBy("id").agg(F.collect_list("event").alias("huge"), F.collect_list(F.when(left_out, F.col("event"))).alias("out"))
    named = items.join(huge, "id", "left")
    none = F.array().cast(huge.schema["huge"].dataType)
    of_a, of_b = (named.select(F.col("id").alias(x), F.col("scope").alias(f"scope_{x}"), F.col("item").alias(f"item_{x}"), F.col("events").alias(f"events_{x}"),
                               *[F.coalesce(c, none).alias(f"{c}_{x}") for c in ("huge", "out")]) for x in "ab")
    added = F.size(F.array_union(F.array_intersect("out_a", "huge_b"), F.array_intersect("huge_a", "out_b")))
    return (found.join(of_a, "a").join(of_b, "b").withColumn("common", F.col("times") + added).where(F.col("common") >= least)
            .select(F.col("scope_a").alias(scope), F.col("item_a").alias("a"), F.col("item_b").alias("b"), "common", "events_a", "events_b"))
