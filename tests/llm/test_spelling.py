"""Spelling variants against brute force, on words made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from bugsight.llm.spelling import chosen_pivots, letter_runs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(occurrences: list[str]) -> list[tuple]:
    counts = {w: n for w, n in Counter(occurrences).items() if w is not None and len(w) >= 5 and n >= 3}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root] is not None:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(rows)


@pytest.mark.parametrize("letters", ["ab", "abcdé", "×xyz\U0001f600"])
def test_variants_match_brute_force(spark, letters):
    draw = random.Random(len(letters))
    occurrences: list[str | None] = [None, "", "four", "z" * 3_000] + ["y" * 3_000] * 3 + ["y" * 2_999] * 7
    occurrences += ["chain"] * 50 + ["chaim"] * 20 + ["chaimm"] * 5  # forms of forms
    for _ in range(250):
        word = "".join(draw.choices(letters, k=draw.randint(4, 9)))
        occurrences += [word] * draw.choice([1, 2, 3, 4, 7, 15, 40])
    draw.shuffle(occurrences)
    table = spark.createDataFrame([(w, 1, "clash") for w in occurrences], "word string, n long, key string")
    found = sorted(tuple(r) for r in spelling_variants(table).collect())
    assert found == expected(occurrences)
    assert any(root not in (word, form) for word, form, root, *_ in found)


def test_pivots_are_the_cheapest_disjoint_pair():
    draw = random.Random(5)
    for _ in range(300):
        cost = [draw.randint(0, 9) for _ in range(12)]
        prefix = sorted(draw.sample(range(12), draw.randint(3, 8)))
        a, b = chosen_pivots(prefix, cost)
        assert b - a > 1 and cost[a] + cost[b] == min(cost[i] + cost[j] for i in prefix for j in prefix if j - i > 1)


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "État d'ÉTAT, x_y2Z"), (2, None), (3, ""), (4, "12 œuvre")], "doc_id long, text string")
    found = [tuple(r) for r in letter_runs(docs).collect()]
    assert found == [(1, "État"), (1, "d"), (1, "État"), (1, "x"), (1, "y"), (1, "z"), (4, "uvre")]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
