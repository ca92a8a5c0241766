"""Mixes documents so that sources reach target shares of the words, and deals the mix out to shards.

A document's place in its source is a hash of its id.  The places of a source
are cut into blocks, whose word counts are the only thing that is added up over
all documents.  From them follow, for each source, its target, the whole passes
over it and the blocks of the last, partial pass.  What then is missing comes
from single documents of the next few blocks, large ones first and small ones
into the gaps, so the words taken meet the target closely.  They are chosen by
size and place alone; texts are read to count their words and to return them.

The number of shards follows from the words of all documents, and there are
several blocks of each source for every shard, so neither shards nor blocks
grow with the table.

A splitting tree deals the blocks to shards.  At each node the blocks are halved
and the number that each source gives to the left half is drawn from the
multivariate hypergeometric distribution, which is what shuffling all blocks
would give.  So each shard's quotas are exact and sum up to the source's, and
each shard can draw its own disjoint blocks and shuffle them by itself.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugsight.llm.components import stored
from bugsight.llm.rows import packed, unpacked

#: Least number of a source's blocks, least number of them for each shard, and blocks from which single documents fill up the last pass.
BLOCKS = 8_192
SHARD_BLOCKS = 4
SINGLE_BLOCKS = 32
#: Words of a shard, about 25 MB of text.
SHARD_WORDS = 4_000_000
#: Levels of the splitting tree after which its nodes are spread over tasks anew.
SPREAD_LEVELS = 6


def word_count(text: str | Column) -> Column:
    """Number of words (runs of other than ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights: tuple[int, ...] = (5, 2, 1), most_passes: int = 3, shard_words: int = SHARD_WORDS, seed: int = 17) -> DataFrame:
    """Every row of docs with the part it has in the mix.

    Added columns: size (its words), source_size, target (words that the mix
    wants of its source), taken (words that the mix takes of the row, repeats
    counted) and draws, the shard and the order within the shard of each copy.
    See `drawn` for the mix itself.

    Sources take the weights in turn, in the order of their names, null last.
    Targets share out the words of all documents by weight; none is above
    most_passes times its source's size, and what is cut off goes to the others.
    A null or blank text has size 0.  Rows with the same id share a place.  A
    shard has at most about shard_words words.  The result depends on the rows,
    the seed and shard_words alone.
    """
    table = packed(docs, id_col, text_col)
    sized = table.select("text", "row", word_count("text").alias("size"), F.col("row").getField(source_col).cast("string").alias("from"),
                         F.xxhash64(F.lit(seed), "id").alias("place"))
    sizes = stored(sized.select("from", "place", "size"), "sizes")
    levels = math.ceil(math.log2(max(1.0, (sizes.agg(F.sum("size")).first()[0] or 0) / shard_words)))
    block = F.pmod(F.shiftrightunsigned("place", 20), F.lit(max(BLOCKS, SHARD_BLOCKS << levels))).cast("int").alias("block")
    blocks = stored(sizes.groupBy("from", block).agg(F.sum("size").alias("words")), "blocks")
    quotas = stored(_quotas(blocks, weights, most_passes), "quotas")
    copies = _dealt(quotas, levels, seed)
    plan = stored(quotas.join(copies, quotas["from"].eqNullSafe(copies["from_"]) & (quotas["block"] == copies["block_"]), "left")
                  .select(F.col("from").alias("from_"), F.col("block").alias("block_"), "source_size", "target", "room", "passes", "shards"), "plan")
    in_plan = lambda rows: rows.join(plan, rows["from"].eqNullSafe(plan["from_"]) & (rows["block"] == plan["block_"]))
    joined = in_plan(sized.withColumn("block", block))
    filling = _filling(in_plan(sizes.withColumn("block", block)).where("room is not null"))
    open_rows = joined.where("room is not null")
    single = open_rows.join(filling, open_rows["from"].eqNullSafe(filling["from_f"]) & (open_rows["place"] == filling["place_f"])
                            & (open_rows["size"] == filling["size_f"]), "left").select(*joined.columns, F.col("place_f").isNotNull().alias("last"))
    whole = joined.where("room is null").withColumn("last", F.lit(True))
    draw = F.transform(F.slice("shards", 1, F.col("passes") - F.when(F.col("last"), 0).otherwise(1)), lambda shard, i: F.struct(
        shard.alias("shard"), F.xxhash64(F.lit(seed), shard, i, "place").alias("order")))
    result = (whole.union(single).withColumn("draws", F.coalesce(draw, F.array().cast("array<struct<shard:int,order:bigint>>")))
              .withColumn("taken", F.col("size") * F.size("draws")))
    return unpacked(result, docs.columns, text_col, ["size", "source_size", "target", "taken", "draws"])


def drawn(mix: DataFrame) -> DataFrame:
    """The mix itself: one row per copy of a document that it takes, with its shard, shuffled within the shard."""
    own = [c for c in mix.columns if c not in ("draws", "shard")]
    rows = mix.select(*own, F.explode("draws").alias("draw")).select(*own, F.col("draw.shard").alias("shard"), "draw.order")
    return rows.repartition("shard").sortWithinPartitions("shard", "order").drop("order")


def _filling(sizes: DataFrame) -> DataFrame:
    """Source, place and size of the documents that fill up each source's room: in each round, the largest that fit together.

    Rows alike in all three go together.
    """
    source = Window.partitionBy("from")
    so_far = source.orderBy(F.col("words").desc(), "place", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (sizes.groupBy("from", "place", "size").agg(F.sum("size").alias("words"), F.first("room").alias("gap"))
            .withColumn("last", F.lit(False)))
    for _ in range(4):
        fits = ~F.col("last") & (F.col("words") <= F.col("gap"))
        rows = rows.withColumn("now", fits & (F.sum(F.when(fits, F.col("words")).otherwise(0)).over(so_far) <= F.col("gap")))
        rows = (rows.withColumn("gap", F.col("gap") - F.sum(F.when(F.col("now"), F.col("words")).otherwise(0)).over(source))
                .withColumn("last", F.col("last") | F.col("now")))
    return rows.where("last").select(F.col("from").alias("from_f"), F.col("place").alias("place_f"), F.col("size").alias("size_f"))


def _quotas(blocks: DataFrame, weights: tuple[int, ...], most_passes: int) -> DataFrame:
    """For each block: its source's size and target, its number of passes, and for the blocks that fill up the last pass the words missing there."""
    sources = blocks.groupBy("from").agg(F.sum("words").alias("source_size"))
    by_name = Window.orderBy(F.col("from").asc_nulls_last())
    weighed = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
               .withColumn("most", most_passes * F.col("source_size"))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    # Sources fill up in the order of full_at; the rest share what is left at one level of words per weight.
    rest = Window.orderBy("full_at", F.col("from").asc_nulls_last()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = Window.orderBy("full_at", F.col("from").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(filled), F.lit(0))) / F.sum("weight").over(rest)
    shared = (weighed.withColumn("level", level)
              .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(all_rows)["level"])
              .select(F.col("from").alias("name"), "source_size",
                      F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target")))
    size = F.greatest("source_size", F.lit(1))
    source = Window.partitionBy("from")
    so_far = source.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passes = F.floor(F.col("target") / size)
    rest = F.col("target") - passes * size
    return (blocks.join(shared, blocks["from"].eqNullSafe(shared["name"]))
            .withColumn("beyond", F.sum("words").over(so_far) > rest)
            .withColumn("nth", F.sum(F.col("beyond").cast("int")).over(so_far))
            .withColumn("room", rest - F.sum(F.when(~F.col("beyond"), F.col("words")).otherwise(0)).over(source))
            .withColumn("single", F.col("beyond") & (F.col("nth") <= SINGLE_BLOCKS) & (F.col("room") > 0))
            .select("from", "block", "source_size", "target", F.when(F.col("single"), F.col("room")).alias("room"),
                    (passes + F.when(F.col("single") | ~F.col("beyond"), 1).otherwise(0)).cast("int").alias("passes")))


def _dealt(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """For each block, the shard of each of its copies."""
    copies = quotas.select("from", "block", F.explode(F.expr("sequence(1, passes)")).alias("pass")).where("passes > 0")
    permuted = Window.partitionBy("from").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "pass", "block")
    ranked = copies.withColumn("rank", F.row_number().over(permuted))
    nodes = (copies.groupBy("from").agg(F.count("*").cast("int").alias("n"))
             .agg(F.array_sort(F.collect_list(F.struct("from", "n"))).alias("counts")).withColumn("node", F.lit(0)))
    for level in range(levels):
        left = _hypergeometric(F.lit(seed + level))
        halves = nodes.withColumn("left", left).select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.zip_with("counts", "left", lambda c, n: F.struct(c["from"].alias("from"), n.alias("n"))).alias("counts")),
            F.struct((F.col("node") * 2 + 1).alias("node"), F.zip_with("counts", "left", lambda c, n: F.struct(c["from"].alias("from"), (c["n"] - n).alias("n"))).alias("counts")),
        )).alias("half"))
        nodes = halves.select("half.node", "half.counts")
        if level % SPREAD_LEVELS == SPREAD_LEVELS - 1:
            nodes = nodes.repartition("node")
    up_to = Window.partitionBy("from").orderBy("node")
    ranges = (nodes.select("node", F.inline("counts")).withColumn("upto", F.sum("n").over(up_to)).where("n > 0")
              .select(F.col("from").alias("f"), F.col("node").cast("int").alias("shard"), F.explode(F.expr("sequence(upto - n + 1, upto)")).alias("r")))
    return (ranked.join(ranges, ranked["from"].eqNullSafe(ranges["f"]) & (ranked["rank"] == ranges["r"]))
            .groupBy(F.col("from").alias("from_"), F.col("block").alias("block_"))
            .agg(F.array_sort(F.collect_list(F.struct("pass", "shard"))).alias("dealt"))
            .withColumn("shards", F.col("dealt.shard")))


def _hypergeometric(seed: Column) -> Column:
    """How many blocks each source in counts gives to a half of the node's blocks, drawn without replacement.

    Block by block, the chance to go left is the places left there over the blocks left.
    """
    total = F.aggregate("counts", F.lit(0), lambda s, c: s + c["n"])

    def one_block(state: Column, i: Column, source: Column) -> Column:
        chance = F.pmod(F.xxhash64(seed, "node", source, i), F.lit(1 << 40)) / float(1 << 40)
        left = F.when(chance * state["blocks"] < state["places"], 1).otherwise(0)
        return F.struct((state["blocks"] - 1).alias("blocks"), (state["places"] - left).alias("places"), (state["n"] + left).alias("n"))

    def one_source(state: Column, count: Column) -> Column:
        start = F.struct(state["blocks"].alias("blocks"), state["places"].alias("places"), F.lit(0).alias("n"))
        numbers = F.when(count["n"] > 0, F.sequence(F.lit(1), count["n"])).otherwise(F.array().cast("array<int>"))
        end = F.aggregate(numbers, start, lambda s, i: one_block(s, i, count["from"]))
        return F.transform(F.array(end), lambda e: F.struct(e["blocks"].alias("blocks"), e["places"].alias("places"),
                                                            F.concat(state["lefts"], F.array(e["n"])).alias("lefts")))[0]

    start = F.struct(total.alias("blocks"), F.ceil(total / 2).cast("int").alias("places"), F.array().cast("array<int>").alias("lefts"))
    return F.aggregate("counts", start, one_source, lambda s: s["lefts"])
