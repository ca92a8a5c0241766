"""Removes passages that an earlier document holds already, by relative Lempel-Ziv parsing.

Documents are cut up by factoring them against the documents before them.  The
reference is indexed by phrase, a run of `phrase_words` consecutive words:

1. Blocks of documents list their distinct phrases with the smallest document
   that has each.  The lists are dealt out by phrase hash and merged, which
   gives every phrase its source, the first document of the whole table with it.
   Each block combines its own repeats first, so a passage that a third of the
   documents share adds one entry per block.
2. Each document is parsed from left to right.  Where a phrase has an earlier
   source, a factor starts and runs on as long as the same source supplies the
   following phrases.  At a factor's end the next phrase is looked up anew, also
   inside the last words of the factor, so no repeat that straddles two factors
   is missed.  Factors are at least one phrase long and become removed spans.

Phrases are compared by hashes of 56 bits and more, up to 64 as the parts of the
index grow: among 10^13 phrases, one in a million is taken for a repeat wrongly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bugsight.llm.blocks import dealt, gathered, runs
from bugsight.llm.hashing import mix, sequence_hashes, word_hashes
from bugsight.llm.rows import packed, slices, unpacked

#: Text bytes whose phrases one part of the index holds, and phrases that a block of documents gathers.
PART_BYTES = 6_000_000
BLOCK_PHRASES = 1_000_000

#: A word with the white space after it, and before the first one.
_SPACED_WORD = re.compile(rb"(?:\A[\x09-\x0d ]+)?[^\x09-\x0d ]+[\x09-\x0d ]*")

_INDEX = "part int, owners binary, counts binary, phrases binary, behind binary"
_FOUND = "found_id long, phrases binary, sources binary"
_ADDED = ("n_words long, n_removed long, kept_text string, "
          "factors array<struct<first_word:long,n_words:long,source:long>>")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrase_words: int = 13,
                   keep_layout: bool = False) -> DataFrame:
    """Every row of docs with what is left of its text.

    Added columns: n_words, n_removed, kept_text (the words left, joined by
    single spaces, or with keep_layout each with the white space that followed
    it) and factors (first word, length and source of each repeated
    stretch).  A null text has no words.  Rows with a null id lose nothing and
    are nobody's source.  Rows with the same id don't count as repeats of each
    other.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    table = packed(docs, id_col, text_col)
    size = table.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    index = (table.where("id is not null and text is not null").select("id", "text")
             .mapInArrow(lambda batches: _listed(batches, phrase_words, parts), _INDEX))
    found = (index.groupBy("part").applyInArrow(lambda part: _with_earlier_source(part, parts), _INDEX)
             .groupBy("part").applyInArrow(_by_document, _FOUND))
    joined = table.join(found, table.id == found.found_id, "left").select("text", "row", "phrases", "sources")
    added = T._parse_datatype_string(_ADDED)
    schema = T.StructType([*joined.schema.fields[:2], *added.fields])
    parsed = joined.mapInArrow(lambda batches: _parsed(batches, phrase_words, keep_layout, schema.names), schema)
    return unpacked(parsed, docs.columns, text_col, added.names)


def _listed(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The distinct phrases of blocks of documents, dealt out to the parts of the index."""
    ids: list[int] = []
    phrases: list[np.ndarray] = []
    held = 0
    for batch in slices(batches):
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
            own = np.unique(sequence_hashes(word_hashes(text.as_py()), length))
            if len(own):
                ids.append(doc)
                phrases.append(own)
                held += len(own)
            if held >= BLOCK_PHRASES:
                yield from _block(ids, phrases, parts)
                ids, phrases, held = [], [], 0
    if held:
        yield from _block(ids, phrases, parts)


def _block(ids: list[int], phrases: list[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """A block's list: its first holders go by phrase, its repeats, whose source is known, by document."""
    owner = np.repeat(np.array(ids, np.int64), [len(p) for p in phrases])
    phrase = np.concatenate(phrases)
    source = _first_holder(phrase, owner)
    key = np.where(source < owner, mix(owner.view(np.uint64)), phrase)
    yield dealt(key % np.uint64(parts), owner, phrases=seven_bytes(phrase), behind=owner - source)


def seven_bytes(phrases: np.ndarray) -> np.ndarray:
    """Phrase hashes without their low byte, which the part they are dealt to stands for."""
    return np.ascontiguousarray(phrases >> np.uint64(8)).view(np.uint8).reshape(-1, 8)[:, :7]


def from_seven_bytes(packed_hashes: np.ndarray) -> np.ndarray:
    whole = np.zeros((len(packed_hashes) // 7, 8), np.uint8)
    whole[:, :7] = packed_hashes.reshape(-1, 7)
    return whole.view(np.uint64).ravel()


def _first_holder(phrase: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each entry, the smallest owner of the same phrase."""
    if not len(phrase):
        return owner
    order = np.argsort(phrase)
    same = runs(phrase[order])
    source = np.empty_like(owner)
    source[order] = np.repeat(np.minimum.reduceat(owner[order], same[:, 0]), same[:, 1] - same[:, 0])
    return source


def _with_earlier_source(part: pa.Table, parts: int) -> pa.Table:
    """A part of the index: the phrases that an earlier document has, dealt out by the document that repeats them."""
    owner, phrase, behind = gathered(part, phrases=np.uint8, behind=np.int64)
    phrase = from_seven_bytes(phrase)
    source, first = owner - behind, behind == 0
    source[first] = _first_holder(phrase[first], owner[first])
    late = np.flatnonzero(source < owner)
    late = late[np.argsort(owner[late], kind="stable")]
    owner = owner[late]
    return pa.Table.from_batches([dealt(mix(owner.view(np.uint64)) % np.uint64(parts), owner, phrases=seven_bytes(phrase[late] << np.uint64(8)), behind=owner - source[late])])


def _by_document(part: pa.Table) -> pa.Table:
    """For each document its repeated phrases and their sources."""
    owner, phrase, behind = gathered(part, phrases=np.uint8, behind=np.int64)
    phrase = from_seven_bytes(phrase)
    order = np.argsort(owner, kind="stable")
    owner, phrase, source = owner[order], phrase[order], owner[order] - behind[order]
    same = runs(owner)
    return pa.table({"found_id": pa.array(owner[same[:, 0]], pa.int64()),
                     "phrases": pa.array([phrase[a:b].tobytes() for a, b in same], pa.binary()),
                     "sources": pa.array([source[a:b].tobytes() for a, b in same], pa.binary())})


def factors(phrases: np.ndarray, known: np.ndarray, sources: np.ndarray, length: int) -> np.ndarray:
    """First word, number of words and source of each factor of one document.

    known holds the phrases that earlier documents have, and sources where.
    """
    if not len(known) or not len(phrases):
        return np.empty((0, 3), np.int64)
    order = np.argsort(known)
    known, sources = known[order], sources[order]
    at = np.minimum(np.searchsorted(known, phrases), len(known) - 1)
    hits = np.flatnonzero(known[at] == phrases)
    if not len(hits):
        return np.empty((0, 3), np.int64)
    source = sources[at[hits]]
    breaks = np.flatnonzero((np.diff(hits) != 1) | (np.diff(source) != 0)) + 1
    first, last = np.concatenate(([0], breaks)), np.concatenate((breaks, [len(hits)])) - 1
    return np.stack([hits[first], hits[last] - hits[first] + length, source[first]], axis=1)


def _parsed(batches: Iterator[pa.RecordBatch], length: int, keep_layout: bool, names: list[str]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("source", pa.int64())]))
    for batch in slices(batches):
        n_words, n_removed, kept, found = [], [], [], []
        for text, phrases, sources in zip(batch.column(0).cast(pa.large_binary()), batch.column(2), batch.column(3), strict=True):
            text = text.as_py() or b""
            words = text.split()
            spans_here = np.empty((0, 3), np.int64)
            if phrases.is_valid:
                known = np.frombuffer(phrases.as_py(), np.uint64)
                spans_here = factors(sequence_hashes(word_hashes(text), length) >> np.uint64(8), known,
                                     np.frombuffer(sources.as_py(), np.int64), length)
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, spans_here[:, 0], 1)
            np.subtract.at(depth, spans_here[:, 0] + spans_here[:, 1], 1)
            keep = np.cumsum(depth[:-1]) == 0
            n_words.append(len(words))
            n_removed.append(len(words) - int(keep.sum()))
            kept.append(b"".join(compress(_SPACED_WORD.findall(text), keep)) if keep_layout else b" ".join(compress(words, keep)))
            found.append([dict(zip(("first_word", "n_words", "source"), s, strict=True)) for s in spans_here.tolist()])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string()), pa.array(found, spans)], names=names)
