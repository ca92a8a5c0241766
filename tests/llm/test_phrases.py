"""Phrase mining against brute force, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from bugsight.llm import phrases
from bugsight.llm.phrases import collocations

CAPITALS = {c: c + 32 for c in range(65, 91)}


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(CAPITALS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        within = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        ranked = []
        for p, a in candidates.items():
            if p not in within:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, rank, phrase.decode(), -a, l, r, n, -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def test_phrases_match_brute_force(spark):
    draw = random.Random(4)
    words = ["the", "The", "a", "Ä", "new", "york", "times", "x", " ", "\U0001f600", "of", "day"]
    rows: list[tuple] = [(None, "en"), ("", None), (" \t ", "en"), (". , the", "de"), ("word " * 500, "fr"), ("new york times a day " * 30, None)]
    for i in range(200):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for _ in range(draw.randint(1, 80)))
        rows.append((text + " new york times", ["en", "de"][i % 2]))
    rows += rows[-5:]
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, n long, id string").repartition(3)
    for top in (2_000, 7):
        found = sorted(tuple(r) for r in collocations(table, least_count=12, top=top).collect())
        assert found == expected(rows, 12, top) and len(found) > 10


def test_blocks_cut_texts_only_where_phrases_end(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 20)
    texts = ["one two three four five six seven, eight nine. ten", "", "eleven! twelve", "no end " * 9]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 4, "text": texts})
    pieces = lambda text: [p.strip() for p in re.split(r"[.,!\n]", text) if p.strip()]
    blocks = [block.decode() for _, block in phrases._blocks(iter([batch]))]
    assert len(blocks) > 2 and [p for b in blocks for p in pieces(b)] == [p for t in texts for p in pieces(t)]


def test_tiles_count_like_coordinates(monkeypatch):
    draw = np.random.default_rng(2)
    ids = draw.integers(1, 1 << 63, 3_000).astype(np.uint64)
    frequent = phrases.Frequent(np.zeros(1, np.uint64), ids[: phrases.RANKED])
    left, right = (ids[(draw.random(60_000) ** 3 * 3_000).astype(int)] for _ in range(2))
    for dense in (100, 1 << 30):
        monkeypatch.setattr(phrases, "DENSE", dense)
        parts = list(phrases.counted_pairs(left, right, frequent))
        found = {(a, b): n for part in parts for a, b, n in zip(*map(np.ndarray.tolist, part), strict=True)}
        assert found == Counter(zip(left.tolist(), right.tolist(), strict=True)) and (len(parts) > 1) == (dense == 100)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
