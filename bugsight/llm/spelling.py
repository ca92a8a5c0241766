"""Groups spelling variants: finds the usual form of words that one wrong letter sets apart from it.

Two words are near if inserting, deleting or replacing one character turns one
into the other.  Such pairs are found by pivotal grams.  Each word has two
disjoint bigrams, its pivots, of which a single edit leaves at least one alone.
They are chosen by dynamic programming among the word's rarest bigrams, its
prefix, so that few other words share them.  Of two near words, the one whose
prefix ends first in the order of rarity has a pivot within the other's prefix.

A bigram that an edit leaves alone also keeps its distance from the word's start
or end, with all text in between.  Pivots and prefixes meet by that text, not by
the bigram alone, which leaves few pairs to verify.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugsight.llm.components import stored
from bugsight.llm.rows import slices

#: Buckets in which bigrams are counted, which bounds the table of their frequencies.
BUCKETS = 1 << 16
_HASHED = (1 << 61) - 1


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per run of Latin letters (A-Z, a-z and U+00C0 to U+00FF) of every text: doc_id and word, with A-Z in lower case.

    A null text has none.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.split(F.translate(docs[f"`{text_col}`"].cast("string"), capitals, capitals.lower()), "[^a-zÀ-ÿ]+")
    return docs.select(docs[f"`{id_col}`"].alias("doc_id"), F.explode(runs).alias("word")).where("word != ''")


def spelling_variants(words: DataFrame, word_col: str = "word", least_length: int = 5, least_count: int = 3,
                      times_as_frequent: int = 2) -> DataFrame:
    """One row per distinct word of words, which has a row per occurrence.

    Columns: word, form, root, n (occurrences), n_near (near words) and form_n.
    form is the most frequent near word, the smallest of several, if it is at
    least times_as_frequent as the word, else null; form_n are its occurrences.
    Following forms from word to word ends at root, the word itself if it has no
    form.  Words shorter than least_length characters (4 at least) or rarer than
    least_count are left out, also as forms.  Null words are skipped.
    """
    if least_length < 4:
        raise ValueError("words need at least four characters to have two disjoint bigrams among their three rarest")
    word = words[f"`{word_col}`"].cast("string")
    counted = stored(words.select(word.alias("word")).where(F.length("word") >= least_length)
                     .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "words")
    near = near_words(counted)
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("word")))
    forms = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.col("n_near").isNotNull() & (-F.col("best.minus_n") >= times_as_frequent * F.col("n"))
    found = stored(counted.join(forms, "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """The last word that links(word, root) lead to.  Each round doubles the steps taken, and forms get ever more frequent, so a few rounds do."""
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(links.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def near_words(counted: DataFrame) -> DataFrame:
    """For each of the distinct words in counted(word, n): every near word (near) and its n (near_n)."""
    rarity = _rarity(counted)
    signed = stored(counted.mapInArrow(lambda batches: _signed(batches, rarity), "key long, pivot boolean, last long, letters long, word string, n long"), "pivots")
    pivots = signed.where("pivot").select("key", F.col("last").alias("a_last"), F.col("letters").alias("a_letters"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    prefixes = signed.where("not pivot").select("key", "last", "letters", F.col("word").alias("b"), F.col("n").alias("b_n"))
    # One edit adds or removes at most one letter of the alphabet, or does both, which is cheaper to see than the edit itself.
    pairs = (pivots.join(prefixes, "key").where("a_last <= last and bit_count(a_letters ^ letters) <= 2 and a != b").where(F.levenshtein("a", "b", 1) == 1)
             .select(F.explode(F.array(_pair("a", "b"), _pair("b", "a"))).alias("pair")))
    return pairs.select("pair.*").distinct()


def _pair(word: str, near: str) -> Column:
    return F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(f"{near}_n").alias("near_n"))


def _buckets(codes: np.ndarray) -> np.ndarray:
    """The bucket of each bigram of a word's code points."""
    return (codes[:-1] * 8_191 + codes[1:]) % BUCKETS


def _codes(word: str) -> np.ndarray:
    return np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


def _rarity(counted: DataFrame) -> np.ndarray:
    """For each bucket, how many bigrams of distinct words fall into it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            found = [_buckets(_codes(word)) for word in batch.column(0).to_pylist()]
            total += np.bincount(np.concatenate(found), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = counted.select("word").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    rarity = np.zeros(BUCKETS, np.int64)
    for row in rows:
        rarity[row.bucket] = row.n
    return rarity


def _signed(batches: Iterator[pa.RecordBatch], rarity: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The keys by which each word's pivots, and the bigrams of its prefix, meet those of near words.

    last tells where the word's prefix ends in the order of all bigrams.
    """
    rank = np.empty(BUCKETS, np.int64)
    rank[np.argsort(rarity, kind="stable")] = np.arange(BUCKETS)
    for batch in slices(batches):
        rows: list[tuple] = []
        for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            codes = _codes(word)
            buckets = _buckets(codes)
            order = (rank[buckets] << 42 | codes[:-1] << 21 | codes[1:]).tolist()
            last = sorted(order)[2]
            prefix = [at for at, gram in enumerate(order) if gram <= last]
            letters = sum(1 << letter for letter in set((codes % 63).tolist()))
            before, after = _hashes(codes.tolist()), _hashes(codes[::-1].tolist())[::-1]
            for at in chosen_pivots(prefix, rarity[buckets].tolist()):
                rows += [(_key(side, text, len(codes)), True, last, letters, word, n) for side, text in ((0, before[at + 2]), (1, after[at]))]
            for at in prefix:
                rows += [(_key(side, text, length), False, last, letters, word, n) for side, text in ((0, before[at + 2]), (1, after[at]))
                         for length in range(len(codes) - 1, len(codes) + 2)]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names=["key", "pivot", "last", "letters", "word", "n"])


def chosen_pivots(prefix: list[int], cost: list[int]) -> tuple[int, int]:
    """The two bigrams of prefix (ascending places in the word) that don't overlap and cost the least together.

    One pass from left to right: for each second pivot, the best first one is the
    cheapest of those that end before it.
    """
    best, first, waiting = None, None, 0
    for at in prefix:
        while prefix[waiting] < at - 1:
            if first is None or cost[prefix[waiting]] < cost[first]:
                first = prefix[waiting]
            waiting += 1
        if first is not None and (best is None or cost[first] + cost[at] < cost[best[0]] + cost[best[1]]):
            best = (first, at)
    return best


def _hashes(codes: list[int]) -> list[int]:
    """A hash of the first 0, 1, 2, ... characters."""
    return list(accumulate(codes, lambda total, code: (total * 1_000_003 + code + 1) % _HASHED, initial=0))


def _key(side: int, text: int, length: int) -> int:
    return ((text * 2 + side) * 1_000_003 + length) % _HASHED
