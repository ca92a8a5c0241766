"""Finds phrases whose words occur together far more often than by chance, per language.

Phrases grow word by word.  A phrase can only be frequent if its parts are, so
each round counts pairs of neighbouring frequent items: first words, then the
frequent pairs of the round before, which overlap, and so on.

Pairs are counted in tiles.  Items are ranked by frequency, and the most frequent
ones address the cells of dense tiles directly: a tile with many pairs is counted
by one `bincount`.  Pairs in thinly filled tiles, and those of rarer items, are
sorted and counted as coordinates.  Spark adds up the counts of all blocks of
text.  Which items are frequent travels to the tasks as a bit table of fixed size;
where it errs, it lets a rare pair through, which the final count removes.

Items are told apart by 64-bit hashes of their language and words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugsight.llm.components import stored
from bugsight.llm.hashing import lower_case, mix, run_hashes
from bugsight.llm.rows import slices

#: Text bytes whose pairs are counted at once.
BLOCK_BYTES = 1 << 21
#: Items that tiles hold, items on a tile's side, and pairs from which a tile counts as dense.
RANKED, TILE, DENSE = 2_048, 512, 1 << 15
#: Bits of the table of frequent items.
TABLE_BITS = 1 << 26

_BREAK = re.compile(rb"[.,;:!?\x0a-\x0d]")
_BREAKS = np.isin(np.arange(256), list(b".,;:!?\x0a\x0b\x0c\x0d"))
_BETWEEN = _BREAKS | np.isin(np.arange(256), list(b"\x20\x09"))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = 5, least_count: int = 100,
                 top: int = 2_000) -> DataFrame:
    """The top phrases of each language: lang, rank (from 1), phrase, a, l, r, n and score.

    Texts are split into words at spaces and tabs, A-Z in lower case; phrases
    don't reach across . , ; : ! ? or line ends.  A phrase has two to most_words
    words and occurs a times, least_count or more.  Cut in two, its parts occur l
    and r times, and n words make up the language: score is the whole part of
    1000 * a * n / (l * r), for the cut where that is lowest, the first of several.
    Phrases that occur only within one longer phrase are left out.  Equal scores go
    by a, then by phrase.  Null texts are empty; a null language is "und".
    """
    texts = docs.select(F.coalesce(docs[f"`{lang_col}`"].cast("string"), F.lit("und")).alias("lang"), docs[f"`{text_col}`"].cast("string").alias("text"))
    texts = texts.where("text is not null")
    words = stored(texts.mapInArrow(_words, "lang string, id long, word string, n long").groupBy("lang", "id").agg(
        F.min("word").alias("word"), F.sum("n").alias("n")), "words")
    none = F.array().cast("array<long>")
    level = words.where(F.col("n") >= least_count).select("lang", "id", F.array("word").alias("words"), "n", none.alias("heads"), none.alias("tails"))
    candidates, covered = [], []
    for length in range(2, most_words + 1):
        frequent = Frequent.of(level)
        pairs = _counted(texts, length, frequent).where(F.col("n") >= least_count).mapInArrow(_identified, "id long, left long, right long, n long")
        level = stored(_grown(pairs, level), f"phrases-{length}")
        candidates.append(level)
        covered += [level.where(f"n = {part}_n").select(F.col(part).alias("id")) for part in ("left", "right")]
    found = _union(candidates).join(_union(covered).distinct(), "id", "left_anti")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_scored(found.join(totals, "lang")).withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.union(frame)
    return whole


def _grown(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Phrases with their words, and how often their first and last 1, 2, ... words occur, from their two overlapping parts."""
    left = parts.select("lang", F.col("id").alias("left"), F.col("words").alias("first"), "heads", F.col("n").alias("left_n"))
    right = parts.select(F.col("id").alias("right"), F.element_at("words", -1).alias("last"), "tails", F.col("n").alias("right_n"))
    return pairs.join(left, "left").join(right, "right").select(
        "lang", "id", F.concat("first", F.array("last")).alias("words"), "n", F.concat("heads", F.array("left_n")).alias("heads"),
        F.concat("tails", F.array("right_n")).alias("tails"), "left", "left_n", "right", "right_n")


def _scored(phrases: DataFrame) -> DataFrame:
    """The lowest-scoring cut of each phrase, in whole numbers of up to 38 digits."""
    cuts = F.expr("""transform(heads, (l, at) -> transform(array(element_at(tails, size(tails) - at)), r -> struct(
        cast(1000 * n as decimal(19)) * cast(total as decimal(19)) div (cast(l as decimal(19)) * cast(r as decimal(19))) as score,
        at, l, r))[0])""")
    return phrases.withColumn("cut", F.array_min(cuts)).select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


@dataclass
class Frequent:
    """The frequent items of one length: a bit table of all of them, and the hashes of the most frequent by rank."""

    table: np.ndarray
    ranked: np.ndarray

    @classmethod
    def of(cls, items: DataFrame) -> Frequent:
        bit = F.col("id").bitwiseAND(TABLE_BITS - 1)
        parts = items.select((bit / 64).cast("int").alias("at"), F.expr("shiftleft(1L, cast(id & 63 as int))").alias("bits"))
        rows = parts.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
        table = np.zeros(TABLE_BITS // 64, np.int64)
        table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
        top = items.select("id", "n").orderBy(F.desc("n"), "id").limit(RANKED).toArrow()
        return cls(table.view(np.uint64), top["id"].to_numpy().view(np.uint64))

    def has(self, ids: np.ndarray) -> np.ndarray:
        at = ids & np.uint64(TABLE_BITS - 1)
        return (self.table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    def ranks(self, ids: np.ndarray) -> np.ndarray:
        """Each item's rank from 0; -1 for those that tiles don't hold."""
        if not len(self.ranked):
            return np.full(len(ids), -1)
        order = np.argsort(self.ranked)
        at = np.minimum(np.searchsorted(self.ranked, ids, sorter=order), len(order) - 1)
        return np.where(self.ranked[order[at]] == ids, order[at], -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language at a time, joined by line ends into blocks; long texts are cut where phrases end."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in slices(batches):
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
            text, start = text.as_py(), 0
            while start < len(text):
                cut = _BREAK.search(text, start + BLOCK_BYTES)
                end = cut.end() if cut else len(text)
                held.setdefault(lang, []).append(text[start:end])
                sizes[lang] = sizes.get(lang, 0) + end - start
                start = end
                if sizes[lang] >= BLOCK_BYTES:
                    yield lang, b"\n".join(held.pop(lang))
                    del sizes[lang]
    for lang, texts in held.items():
        yield lang, b"\n".join(texts)


def words_of(lang: str, block: bytes) -> tuple[np.ndarray, ...]:
    """For each word of a block: its hash, the number of the piece that it is in, and its start and end."""
    codes = lower_case(block)
    edges = np.flatnonzero(np.diff(_BETWEEN[codes], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    seed = mix(np.array([zlib.crc32(lang.encode())], np.uint64))
    return mix(run_hashes(codes, starts, ends) ^ seed), np.cumsum(_BREAKS[codes])[starts], starts, ends


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of the phrases made of two that overlap but for one word."""
    return mix(left * _FACTOR + right)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a block."""
    for lang, block in _blocks(batches):
        ids, _, starts, ends = words_of(lang, block)
        ids, first, counts = np.unique(ids, return_index=True, return_counts=True)
        text = lower_case(block).tobytes()
        words = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(ids), pa.string()), pa.array(ids.view(np.int64)), pa.array(words, pa.binary()).cast(pa.string()),
                                          pa.array(counts)], names=["lang", "id", "word", "n"])


def _counted(texts: DataFrame, length: int, frequent: Frequent) -> DataFrame:
    """How often each phrase of so many words occurs whose two parts are frequent: left, right, n."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    pairs = texts.mapInArrow(_pairs_of(length, lambda: shared.value), "left long, right long, n long")
    return pairs.groupBy("left", "right").agg(F.sum("n").alias("n"))


def _identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the hash of each counted phrase."""
    for batch in batches:
        left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
        yield pa.RecordBatch.from_arrays([pa.array(joined(left, right).view(np.int64)), *batch.columns], names=["id", *batch.schema.names])


def _pairs_of(length: int, frequent: Callable[[], Frequent]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches):
            items, piece, *_ = words_of(lang, block)
            if len(items) < length:
                continue
            for _ in range(length - 2):
                items = joined(items[:-1], items[1:])
            known = frequent().has(items)
            at = np.flatnonzero(known[:-1] & known[1:] & (piece[length - 1 :] == piece[: len(piece) - length + 1]))
            for left, right, n in counted_pairs(items[at], items[at + 1], frequent()):
                yield pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n)], names=["left", "right", "n"])
    return run


def counted_pairs(left: np.ndarray, right: np.ndarray, frequent: Frequent) -> Iterator[tuple[np.ndarray, ...]]:
    """Distinct pairs with their counts, tile by tile, then those that no dense tile holds."""
    side = RANKED // TILE
    row, column = frequent.ranks(left), frequent.ranks(right)
    tile = np.where((row >= 0) & (column >= 0), row // TILE * side + column // TILE, side * side)
    filled = np.bincount(tile, minlength=side * side + 1)[:-1]
    for dense in np.flatnonzero(filled >= DENSE):
        here = tile == dense
        cells = np.bincount(row[here] % TILE * TILE + column[here] % TILE, minlength=TILE * TILE)
        used = np.flatnonzero(cells)
        yield frequent.ranked[dense // side * TILE + used // TILE], frequent.ranked[dense % side * TILE + used % TILE], cells[used]
    thin = np.append(filled < DENSE, True)[tile]
    left, right = left[thin], right[thin]
    _, first, counts = np.unique(joined(left, right), return_index=True, return_counts=True)
    yield left[first], right[first], counts
