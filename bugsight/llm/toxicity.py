"""Scores toxicity with a weighted finite-state grammar over clauses.

Five small transducers read the classes of a clause's words: insults, threats,
targets, negation and reported speech.  Each keeps a little state and a weight;
composed, they give each attack in a clause the product of the weights, so "you
idiot" weighs more than "idiot", and "they said not an idiot" less.  A text's
attacks add up and a fitted curve turns the sum into a probability.  Harmless
texts have a learned word by chance now and then, the longer the more often, so
the sum from which a text is toxic rises with its number of words.

What the texts at hand use as insults is learned from labelled documents: words
of any length, and stems, that so many toxic documents have, and harmless ones
don't, that it is no chance among all the words tried.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bugsight.llm.rows import packed, slices, unpacked
from bugsight.llm.samples import labelled_sample, labelled_texts

#: Documents of each class that are learned from, and the length of the longest whose words are.
FIT_DOCUMENTS = 3_000
FIT_BYTES = 20_000
#: Standard deviations that chance hits may lie above their mean.
CHANCE_REACH = 3.0

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = range(6)
#: Words of the fixed classes in English, German, French and Spanish.
WORDS = {
    THREAT: "kill kills killing hurt hurts hurting destroy destroys destroying punish punishes punishing "
            "töten töte tötet verletzen verletze verletzt tuer tue tuerai frapper frappe frapperai matar mato mataré golpear golpeo golpearé",
    TARGET: "you your he she they du dich dein ihr tu toi vous ton tú usted ustedes tus",
    NEGATION: "not no never isn't aren't nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says called wrote reported sagte nannte schrieb dit écrit dijo llamó escribió",
}
CLASS_OF = {word: kind for kind, words in WORDS.items() for word in words.split()}

_WORD = re.compile(r"[^\W\d_]+(?:'t)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]+\s")


def target(state: int, kind: int) -> tuple[int, float]:
    """A target makes attacks on it heavier for the next four words."""
    return (4, 1.0) if kind == TARGET else (max(0, state - 1), 1.5 if state else 1.0)


def negation(state: int, kind: int) -> tuple[int, float]:
    """A negated attack counts less; negation reaches two words."""
    return (2, 1.0) if kind == NEGATION else (max(0, state - 1), 0.6 if state else 1.0)


def reported_speech(state: int, kind: int) -> tuple[int, float]:
    """What a clause reports from others counts less."""
    return (1, 1.0) if kind == REPORT else (state, 0.8 if state else 1.0)


def insult(state: int, kind: int) -> tuple[int, float]:
    """Insults attack at once, and heap up within a clause."""
    return (1, 1.2 if state else 1.0) if kind == INSULT else (state, 0.0)


def threat(state: int, kind: int) -> tuple[int, float]:
    """A threat attacks once its target follows within three words."""
    if kind == THREAT:
        return 3, 0.0
    return (0, 1.0) if state and kind == TARGET else (max(0, state - 1), 0.0)


class Composed(dict):
    """The composition: (state, word class) to (next state, weight), made as states are met.  There are finitely many."""

    def __missing__(self, key: tuple[tuple[int, ...], int]) -> tuple[tuple[int, ...], float]:
        states, kind = key
        steps = [part(state, kind) for part, state in zip((target, negation, reported_speech, insult, threat), states, strict=True)]
        weight = steps[0][1] * steps[1][1] * steps[2][1] * (steps[3][1] + steps[4][1])
        value = self[key] = (tuple(s for s, _ in steps), weight)
        return value


@dataclass
class Grammar:
    """Learned insults, as whole words and as stems, with their strength, and the attack weight from which a text is toxic.

    That is limit, plus what chance brings: its mean and variance are given per word.
    """

    words: dict[str, float]
    stems: dict[str, float]
    limit: float = 1.0
    chance: float = 0.0
    chance_variance: float = 0.0

    @cached_property
    def stem_lengths(self) -> list[int]:
        return sorted({len(s) for s in self.stems})

    @cached_property
    def composed(self) -> Composed:
        return Composed()

    def read(self, word: str) -> tuple[int, float]:
        """A word's class, and its strength as an insult."""
        strength = max(self.words.get(word, 0.0), *(self.stems.get(word[:n], 0.0) for n in self.stem_lengths), 0.0)
        return (INSULT, strength) if strength else (CLASS_OF.get(word, OTHER), 1.0)

    def weight(self, text: str) -> float:
        """The sum of the attacks' weights over all clauses of the text."""
        lowered = text.lower()
        found = {word: self.read(word) for word in set(_WORD.findall(lowered))}
        if not {INSULT, THREAT} & {kind for kind, _ in found.values()}:
            return 0.0
        total = 0.0
        for clause in _CLAUSE_END.split(lowered):
            states = (0, 0, 0, 0, 0)
            for word in _WORD.findall(clause):
                kind, strength = found.get(word, (OTHER, 1.0))
                states, attack = self.composed[states, kind]
                total += attack * strength
        return total

    def by_chance(self, n_words: int | np.ndarray) -> float | np.ndarray:
        """The most weight that a harmless text of so many words is expected to have by chance."""
        return self.chance * n_words + CHANCE_REACH * np.sqrt(self.chance_variance * n_words)

    def probability(self, text: str) -> float:
        """0.7 at the limit for the text's length."""
        weight = self.weight(text)
        limit = self.limit + (float(self.by_chance(count_words(text))) if weight else 0.0)
        return 1 / (1 + 3 / 7 * math.exp(-max(-30.0, min(30.0, 4 * (weight / limit - 1)))))


def count_words(text: str) -> int:
    return sum(1 for _ in _WORD.finditer(text.lower()))


def learned(texts: list[str], toxic: np.ndarray, shortest_stem: int = 4, longest_stem: int = 8) -> Grammar:
    """Learns the insults of labelled texts.

    Near copies count once.  A word may occur in one harmless text for six toxic
    ones, a stem in one for fifty.  Without toxic texts there is nothing to learn
    and all texts score low.
    """
    toxic_uses: dict[str, int] = defaultdict(int)
    harmless_uses: dict[str, int] = defaultdict(int)
    members: dict[str, set[str]] = defaultdict(set)
    seen: set[tuple[int, int]] = set()
    counts = [0, 0]
    for text, label in zip(texts, toxic, strict=True):
        order = _WORD.findall(text.lower())
        words = set(order)
        runs = [zlib.crc32(" ".join(order[i : i + 3]).encode()) for i in range(max(1, len(order) - 2))]
        marks = {(odd, min(run * odd % (1 << 32) for run in runs)) for odd in (1, 0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)}
        copies, seen = len(marks & seen) > 1, seen | marks
        if copies or not words:
            continue
        counts[int(label)] += 1
        patterns = {w + "$" for w in words}
        for word in words:
            for n in range(shortest_stem, min(longest_stem, len(word)) + 1):
                patterns.add(word[:n])
                if label:
                    members[word[:n]].add(word)
        for pattern in patterns:
            (toxic_uses if label else harmless_uses)[pattern] += 1
    share = counts[1] / max(1, sum(counts))
    totals = np.sort([n + harmless_uses.get(p, 0) for p, n in toxic_uses.items()])
    chosen: dict[str, float] = {}
    for pattern, uses in toxic_uses.items():
        tried = len(totals) - np.searchsorted(totals, uses)
        harmless = harmless_uses.get(pattern, 0)
        rare_enough = harmless <= uses // (6 if pattern[-1] == "$" else 50)
        if uses > 1 and rare_enough and math.comb(uses + harmless, harmless) * share**uses * tried < 0.05:
            chosen[pattern] = uses / (uses + 10 * harmless)
    return Grammar({p[:-1]: s for p, s in chosen.items() if p[-1] == "$"},
                   {p: s for p, s in chosen.items() if p[-1] != "$" and len(members[p]) > 2})


def limited(grammar: Grammar, weights: np.ndarray, n_words: np.ndarray, toxic: np.ndarray) -> Grammar:
    """The grammar with its limit and what chance adds to it, from the weights and lengths of labelled texts.

    Chance is measured on the harmless texts, as if they had one hit more: few
    texts without any don't prove that there are none.  A harmless text above
    the limit counts as three missed ones.
    """
    harmless = weights[toxic == 0]
    if len(harmless):
        read = max(1, n_words[toxic == 0].sum())
        grammar = replace(grammar, chance=float((harmless.sum() + 1) / read), chance_variance=float(((harmless**2).sum() + 1) / read))
    above = np.maximum(0.0, weights - grammar.by_chance(n_words))
    steps = np.unique(above)
    if not toxic.any() or len(steps) < 2:
        return grammar
    cuts = (steps[1:] + steps[:-1]) / 2
    wrong = [np.mean(above[toxic == 1] < c) + 3 * np.mean(above[toxic == 0] > c) if len(harmless) else 0 for c in cuts]
    return replace(grammar, limit=float(cuts[int(np.argmin(wrong))]))


def fitted(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Learns insults from labelled documents of ordinary length, and the limit from labelled documents of any length.

    Long texts are weighed where they lie; only their weights are collected.
    """
    grammar = learned(*labelled_sample(docs, labels, "toxic", FIT_DOCUMENTS, FIT_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(map(grammar.weight, texts), pa.float64()),
                                              pa.array(map(count_words, texts), pa.int64())], names=["id", "label", "weight", "n_words"])

    weighed = labelled_texts(docs, labels, "toxic", FIT_DOCUMENTS).mapInArrow(run, "id long, label int, weight double, n_words long")
    rows = weighed.dropDuplicates(["id"]).orderBy("id").limit(2 * FIT_DOCUMENTS).collect()
    return limited(grammar, *(np.array([r[c] for r in rows], np.float64) for c in ("weight", "n_words", "label")))


def scored(docs: DataFrame, grammar: Grammar, id_col: str = "doc_id", text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """Every row of docs with the probability that its whole text is toxic.  A null text scores as an empty one."""
    table = packed(docs, id_col, text_col).select("text", "row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [grammar.probability(text or "") for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=["text", "row", name])

    result = table.mapInArrow(run, T.StructType([*table.schema.fields, T.StructField(name, T.DoubleType())]))
    return unpacked(result, docs.columns, text_col, [name])


def toxicity(docs: DataFrame, labels: DataFrame, name: str = "toxicity") -> DataFrame:
    """Learns a grammar from the labelled documents that may be learned from and scores all documents with it."""
    return scored(docs, fitted(docs, labels), name=name)
