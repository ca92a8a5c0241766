"""Connected components of a link table, by joins and map-side combined minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugsight.session import fresh_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written once to the session's shared checkpoint folder and read back."""
    path = fresh_path(frame.sparkSession, "llm", name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """For each node of links(a long, b long), the smallest node it is connected with: (node, root).

    Every round hooks each node's larger neighbours, then its smaller ones, onto
    its smallest neighbour (the large-star and small-star steps).  Rounds are
    written to shared storage and grow with the logarithm of a component's size.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.join(least, both.a == least.n).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.where("n > m").select("n", "m")).where("a != b").distinct())
        least = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        edges = stored(large.join(least, large.a == least.n).select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(least.select("n", "m")).where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = now
