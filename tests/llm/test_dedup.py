"""Substring and near-duplicate removal against brute force, on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from bugsight.llm import jaccard_join
from bugsight.llm.jaccard_join import near_duplicates
from bugsight.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, part int, N_Words string"


def made_up_rows(seed: int) -> list[tuple]:
    """Texts that share passages and near copies, with odd rows: null, blank, short, repeated and without an id."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = [" ".join(draw.choices(words, k=draw.randint(8, 60))) for _ in range(5)]
    rows: list[tuple] = [(900, None), (901, ""), (902, " \t\n "), (903, "Two words"), (904, "two  WORDS"), (None, passage[0])]
    for i in range(80):
        text = " ".join(draw.choices(words, k=draw.randint(1, 150)))
        if i % 3 == 0:
            text += "\n" + draw.choice(passage) + " " + draw.choice(passage)
        if i % 4 == 0 and i:
            own = rows[-1][1].split()
            for _ in range(draw.randint(0, 4)):
                own[draw.randrange(len(own))] = "changed"
            text = " ".join(own)
        rows.append((i * 7 % 80, text))
    rows += [rows[10], rows[10]]
    return [(i, text, 1, "clash") for i, text in rows]


def split(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]


@pytest.mark.parametrize("seed", [1, 2])
def test_repeats_match_brute_force(spark, seed):
    rows = made_up_rows(seed)
    first: dict[tuple, int] = {}
    for i, text, *_ in rows:
        words = split(text)
        for at in range(len(words) - 12):
            if i is not None:
                first[tuple(words[at : at + 13])] = min(i, first.get(tuple(words[at : at + 13]), i))
    want = []
    for i, text, *_ in rows:
        words, gone = split(text), set()
        for at in range(len(words) - 12):
            if i is not None and first[tuple(words[at : at + 13])] < i:
                gone.update(range(at, at + 13))
        want.append((i is None, i, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    result = remove_repeats(spark.createDataFrame(rows, SCHEMA))
    assert result.columns == ["doc_id", "text", "part", "n_words", "n_removed", "kept_text", "factors"]
    found = result.collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.doc_id is None, r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found), key=key) == sorted(want, key=key)
    assert any(r.n_removed for r in found) and all(f.source < r.doc_id and f.n_words >= 13 for r in found for f in r.factors)


def test_layout_of_kept_text_stays(spark):
    shared = " ".join(f"s{i}" for i in range(20))
    rows = spark.createDataFrame([(1, shared), (2, f" one\n two  {shared}\nthree\n")], "doc_id long, text string")
    assert {r.doc_id: r.kept_text for r in remove_repeats(rows, keep_layout=True).collect()}[2] == " one\n two  three\n"


@pytest.mark.parametrize("members", [4_000, 3])
def test_near_duplicates_match_brute_force(spark, monkeypatch, members):
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", members)  # small blocks take the path of very large groups
    rows = [r for r in made_up_rows(3) if r[0] is not None]
    sets = []
    for _, text, *_ in rows:
        words = [w.lower() for w in split(text)]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    want = sorted((r[0], len(s), min(q[0] for q, k in zip(rows, root, strict=True) if k == c)) for r, s, c in zip(rows, sets, root, strict=True))
    assert sorted(tuple(r) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()) == want
    assert len({c for _, _, c in want}) < len({i for i, _, _ in want})


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(none).count() == 0 and near_duplicates(none).count() == 0
