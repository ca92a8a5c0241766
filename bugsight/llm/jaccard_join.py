"""Finds near-duplicate documents: a similarity join on word shingles by parity sketches.

A document is the set of its distinct five-word shingles.  Two documents link if
their sets' Jaccard similarity is at least `percent` / 100; documents connected
by links form a component.

A parity sketch deals a set's hashed shingles out to parts and keeps the XOR of
each part.  A shingle that only one of two sets has changes one part of one
sketch, so the number of parts that differ is a lower bound of the symmetric
difference.  Similar sets have close sizes and a small difference, which leaves
some part equal (the pigeonhole principle).  So, per size band:

1. Join sketches on equal parts.  Each part's group proposes its smallest
   member as a centre, which makes one proposal per member and not all pairs.
2. Around each centre, drop members that the Hamming distance of bit sketches
   tells apart from all others, and compare the rest exactly, skipping what is
   connected already.  All members of a part's group meet around one centre, so
   no link is lost.  Centres with many members are compared in blocks of bounded
   size.
3. Turn the links into components.

Identical sets count as one member from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugsight.llm.blocks import dealt, gathered, runs
from bugsight.llm.components import components, stored
from bugsight.llm.hashing import mix, sequence_hashes, word_hashes
from bugsight.llm.rows import slices

SHINGLE_WORDS = 5
#: Sketch entries that a block of documents gathers, members that are compared in one go, and text bytes per part of the join.
BLOCK_ENTRIES = 1_000_000
BLOCK_MEMBERS = 4_000
#: Documents to compare exactly up to which their ids are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
PART_BYTES = 6_000_000


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per row of docs: doc_id, n_shingles and component_id.

    component_id is the smallest id reachable by links, the row's own included.
    A-Z count as lower case.  A text of fewer than five words is one shingle; a
    null text or one without words has none and links with nothing.  Rows with
    the same id are judged by their own texts.  A row with a null id gives no id
    to its component.  percent may be 50 to 100.  An empty table gives an empty
    result.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be between 50 and 100")
    spark = docs.sparkSession
    texts = docs.select(docs[f"`{id_col}`"].cast("long").alias("id"), docs[f"`{text_col}`"].cast("string").alias("text"))
    sets = stored(texts.mapInArrow(_sizes, "id long, n_shingles long, node long, bits binary"), "sets")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    near = (texts.select("text").where("text is not null")
            .mapInArrow(lambda batches: _sketched(batches, percent, parts), "part int, owners binary, counts binary, values binary")
            .groupBy("part").applyInArrow(_proposals, "center long, node long").distinct())
    links = _links(texts, sets, stored(near, "proposals"), percent)
    roots = components(links)
    named = sets.drop("bits").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.where("n_shingles > 0").groupBy(F.col("root").alias("r")).agg(F.min("id").alias("component_id"))
    return (named.join(least, named.root == least.r, "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def shingles(text: bytes | None) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = word_hashes(text or b"", fold_case=True)
    return np.unique(sequence_hashes(words, max(1, min(SHINGLE_WORDS, len(words)))))


def _node(tokens: np.ndarray) -> int:
    """A number for the set itself: documents with equal sets share it."""
    return int(mix(np.array([tokens.sum(dtype=np.uint64) ^ np.uint64(len(tokens))], np.uint64)).view(np.int64)[0])


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [shingles(t.as_py()) for t in batch.column(1).cast(pa.large_binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_node, sets), pa.int64()),
                                          pa.array([bit_sketch(s).tobytes() for s in sets], pa.binary())], names=["id", "n_shingles", "node", "bits"])


@lru_cache(maxsize=None)
def bands(percent: int) -> list[tuple[int, int, int]]:
    """Size bands: smallest set, largest difference of a linked pair whose smaller set is in the band, and number of parts.

    A linked pair's sizes are in one band or in neighbouring ones.  The number of
    parts is the smallest that keeps more parts filled than can differ, with a
    margin of five standard deviations.
    """
    found, low = [], 1
    while low < 1 << 40:
        high = low * 100 // percent
        differ = high * (100 - percent) // percent
        parts = differ + 1
        while parts < 8 * low:
            load = low / parts
            empty = np.exp(-load)
            if parts * (1 - empty) >= differ + 1 + 5 * np.sqrt(parts * empty * (1 - (1 + load) * empty)):
                break
            parts += 1 + parts // 50
        found.append((low, differ, parts))
        low = high + 1
    return found


def sketch(tokens: np.ndarray, band: int, percent: int) -> np.ndarray:
    """The set's sketch for a size band: a hash for each filled part.

    If as many filled parts could differ as there are, the empty parts count too.
    """
    _, differ, parts = bands(percent)[band]
    part = ((tokens >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    starts = runs(part)[:, 0]
    filled = part[starts]
    values = np.bitwise_xor.reduceat(tokens, starts)
    if len(filled) <= differ:
        empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), filled)
        filled, values = np.concatenate([filled, empty]), np.concatenate([values, np.zeros(len(empty), np.uint64)])
    return mix(values ^ mix(filled + np.uint64((band + 1) << 40)))


def _sketched(batches: Iterator[pa.RecordBatch], percent: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The sketches of blocks of documents, each set once a block, dealt out by sketch value."""
    lows = np.array([low for low, _, _ in bands(percent)])
    held: dict[int, np.ndarray] = {}
    entries = 0

    def block() -> pa.RecordBatch:
        owners = np.repeat(np.fromiter(held, np.int64, len(held)), [len(v) for v in held.values()])
        values = np.concatenate(list(held.values()))
        return dealt((values >> np.uint64(20)) % np.uint64(parts), owners, values=values)

    for batch in slices(batches):
        for text in batch.column(0).cast(pa.large_binary()):
            tokens = shingles(text.as_py())
            if not len(tokens) or (node := _node(tokens)) in held:
                continue
            band = int(np.searchsorted(lows, len(tokens), side="right")) - 1
            held[node] = np.concatenate([sketch(tokens, b, percent) for b in (band - 1, band) if b >= 0])
            entries += len(held[node])
            if entries >= BLOCK_ENTRIES:
                yield block()
                held, entries = {}, 0
    if held:
        yield block()


def _proposals(part: pa.Table) -> pa.Table:
    """For each value that several sets have: each of them with the smallest."""
    node, value = gathered(part, values=np.uint64)
    order = np.lexsort((node, value))
    node, value = node[order], value[order]
    same = runs(value)
    center = np.repeat(node[same[:, 0]], same[:, 1] - same[:, 0])
    pairs = np.unique(np.stack([center, node], axis=1)[center != node], axis=0)
    return pa.table({"center": pa.array(pairs[:, 0].copy()), "node": pa.array(pairs[:, 1].copy())})


def _links(texts: DataFrame, sets: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all proposed sets that are connected by pairs around a common centre."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = near.select("node").union(near.select("center")).distinct()
    nodes = stored(sets.join(wanted, "node", "left_semi").groupBy("node")
                   .agg(F.min("id").alias("id"), F.first("n_shingles").alias("size"), F.first("bits").alias("bits")), "nodes")
    small = F.pmod(F.xxhash64("center"), F.lit(16 * parts))
    members, _ = _in_blocks(near)
    close = (members.where("blocks = 1").withColumn("task", small).join(nodes, "node").select("task", "center", "node", "size", "bits")
             .groupBy("task").applyInArrow(lambda table: _close(table, percent), "center long, node long"))
    near = stored(close.union(members.where("blocks > 1 and node != center").select("center", "node")).distinct(), "proposals")
    members, centers = _in_blocks(near)
    chosen = nodes.join(near.select("node").union(near.select("center")).distinct(), "node", "left_semi").select("node", "id")
    if near.count() <= BROADCAST_IDS // 2:
        chosen = F.broadcast(chosen)
    tokens = stored(texts.join(chosen, "id").select("node", "text").mapInArrow(_with_tokens, "node long, tokens binary"), "tokens")
    schema = "center long, a long, b long, blocks int"

    def compared(rows: DataFrame, *keys: str) -> DataFrame:
        """Small centres share tasks; a block of a large one is a task."""
        task = F.when(F.col("blocks") > 1, F.xxhash64(*keys)).otherwise(small)
        return (rows.withColumn("task", task).join(tokens, "node").select("task", *keys, "blocks", "node", "tokens")
                .groupBy("task").applyInArrow(lambda table: _compared(table, list(keys), percent), schema))

    first = stored(compared(members, "center", "block"), "around")
    large = members.where("blocks > 1")
    strays = first.where("blocks > 1 and b != center").select("center", F.col("a").alias("node"))
    if strays.isEmpty():
        return first.select("a", "b")
    counts = strays.groupBy("center").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("chunks"))
    strays = strays.join(counts, "center").withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    again = (large.join(counts, "center").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("center", "block", "chunk", "node", "blocks")
             .union(strays.join(centers, "center").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                    .select("center", "block", "chunk", "node", "blocks")).distinct())
    return first.select("a", "b").union(compared(again, "center", "block", "chunk").select("a", "b"))


def _in_blocks(near: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of each centre, itself included, dealt out to blocks (center, node, block, blocks); and the centres' numbers of blocks."""
    centers = near.groupBy("center").agg(F.ceil((F.count("*") + 1) / BLOCK_MEMBERS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (near.join(centers, "center").select("center", "node", block.alias("block"), "blocks")
            .union(centers.select("center", F.col("center").alias("node"),
                                  F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "blocks"))), centers


def _close(table: pa.Table, percent: int) -> pa.Table:
    """Members that bit sketches don't tell apart, each with the first of its group as the new centre."""
    rows, bits, found = table.select(["center", "node", "size"]).to_pandas(), table.column("bits"), []
    for _, own in rows.groupby("center"):
        own = own.drop_duplicates("node").sort_values("node")
        sketches = aligned([np.frombuffer(bits[i].as_py(), np.uint64) for i in own.index])
        nodes = own["node"].to_numpy()
        centers = nodes[connected(own["size"].to_numpy(), sketches, percent)]
        found.append(np.stack([centers, nodes], axis=1)[centers != nodes])
    pairs = np.concatenate(found)
    return pa.table({"center": pa.array(pairs[:, 0].copy()), "node": pa.array(pairs[:, 1].copy())})


def _with_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [shingles(t.as_py()) for t in batch.column(1).cast(pa.large_binary())]
        nodes = [_node(s) for s in sets]
        kept = [i for i, n in enumerate(batch.column(0).to_pylist()) if n == nodes[i]]
        yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in kept], pa.int64()),
                                          pa.array([sets[i].tobytes() for i in kept], pa.binary())], names=["node", "tokens"])


def _compared(table: pa.Table, keys: list[str], percent: int) -> pa.Table:
    """Each member with the member that stands for its group, the centre where it can: (center, a, b, blocks)."""
    found = []
    rows = table.select([*keys, "node", "blocks"]).to_pandas()
    tokens = table.column("tokens")
    for key, own in rows.groupby(keys):
        own = own.drop_duplicates("node")
        own = own.iloc[np.argsort(own["node"].to_numpy() != key[0], kind="stable")]
        sets = [np.frombuffer(tokens[i].as_py(), np.uint64) for i in own.index]
        label = connected(np.array([len(s) for s in sets]), aligned([bit_sketch(s) for s in sets]), percent,
                          lambda i, j, sets=sets: similar(sets[i], sets[j], percent))
        nodes = own["node"].to_numpy()
        found.append(pd.DataFrame({"center": key[0], "a": nodes, "b": nodes[label], "blocks": own["blocks"].to_numpy()})[1:])
    return pa.Table.from_pandas(pd.concat(found), preserve_index=False)


def connected(sizes: np.ndarray, bits: np.ndarray, percent: int, linked: Callable[[int, int], bool] | None = None) -> np.ndarray:
    """For each set, the first one it is connected with by links among these sets.

    Without `linked` for an exact test, every pair links that the sketches don't tell apart.
    """
    label = np.arange(len(sizes))
    for i in range(len(sizes)):
        others = np.flatnonzero(label != label[i])
        if not len(others):
            break
        others = others[others > i]
        apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
        near = ((100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[i]))
        near &= 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
        for j in others[near]:
            if label[j] != label[i] and (linked is None or linked(i, j)):
                low, high = sorted((label[i], label[j]))
                label[label == high] = low
    return label


def bit_sketch(tokens: np.ndarray) -> np.ndarray:
    """Bits of which each shingle flips one: two sketches differ in no more bits than their sets in shingles."""
    width = max(64, 1 << (2 * len(tokens)).bit_length())
    flips = np.bincount((tokens % np.uint64(width)).astype(np.int64), minlength=width)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64)


def aligned(sketches: list[np.ndarray]) -> np.ndarray:
    """Sketches as rows of the smallest one's width; wider ones are folded, which keeps what they bound."""
    width = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(s.reshape(-1, width), axis=0) for s in sketches])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets is at least percent / 100."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)
