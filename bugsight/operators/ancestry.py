"""The nearest marked ancestor of every node of a history, such as the last commit with bugs before each commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugsight.session import written


def nearest_marked_ancestor(links: DataFrame, marked: DataFrame) -> DataFrame:
    """For each node of links(node, parent): the ancestor in marked(node) the fewest steps away, and steps.

    Ties go to the smallest ancestor.  Nodes without a marked ancestor have no
    row.  A node is never its own ancestor, also where links run in a circle.

    Straight stretches of history, where nothing is marked and nothing merges, are
    first bridged by doubling the steps taken.  Then the marks spread from parents
    to children, each node keeping the nearest two, of which one can be itself.
    """
    links = written(links.where("node is not null and parent is not null and node != parent").select("node", "parent").distinct(), "ancestry")
    marked = written(marked.select("node").where("node is not null").distinct(), "ancestry")
    bridges = _bridges(links, marked).select(F.col("node").alias("parent"), "end", F.col("steps").alias("more"))
    hops = links.join(bridges, "parent", "left").select(
        "node", F.coalesce("end", "parent").alias("parent"), (1 + F.coalesce("more", F.lit(0))).alias("steps"))
    hops = written(hops.groupBy("node", "parent").agg(F.min("steps").alias("steps")).where("node != parent"), "ancestry")

    own = marked.select("node", F.col("node").alias("ancestor"), F.lit(0).cast("long").alias("steps"))
    near, before = own, None
    nearest = Window.partitionBy("node").orderBy("steps", "ancestor")
    while True:
        spread = near.withColumnsRenamed({"node": "parent", "steps": "more"}).join(hops, "parent").select(
            "node", "ancestor", (F.col("steps") + F.col("more")).alias("steps"))
        both = own.union(spread).groupBy("node", "ancestor").agg(F.min("steps").alias("steps"))
        near = written(both.withColumn("place", F.row_number().over(nearest)).where("place <= 2").drop("place"), "ancestry")
        now = near.agg(F.count("*"), F.sum(F.xxhash64("node", "ancestor", "steps").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    others = near.where("node != ancestor").groupBy("node").agg(F.min(F.struct("steps", "ancestor")).alias("best"))
    return others.join(links.select("node").distinct(), "node", "left_semi").select("node", "best.ancestor", "best.steps")


def _bridges(links: DataFrame, marked: DataFrame) -> DataFrame:
    """For each unmarked node with one parent: where its straight stretch ends, and how many steps away.

    Nodes of a circle, or leading into one, find no end and are left out.
    """
    single = links.groupBy("node").agg(F.min("parent").alias("end"), F.count("*").alias("n")).where("n = 1")
    bridges = written(single.join(marked, "node", "left_anti").select("node", "end", F.lit(1).cast("long").alias("steps")), "ancestry")
    longest = bridges.count()
    while True:
        on = bridges.select(F.col("node").alias("end"), F.col("end").alias("further"), F.col("steps").alias("more"))
        further = written(bridges.join(on, "end", "left").select(
            "node", F.coalesce("further", "end").alias("end"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("further").isNotNull().alias("moved")).where(F.col("steps") <= longest), "ancestry")
        bridges = further.drop("moved")
        if further.where("moved").isEmpty():
            return bridges
