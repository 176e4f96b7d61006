"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lendwise.llm import spelling
from lendwise.llm.spelling import spelling_variants


def differ_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts: dict[str, int], dominance: int) -> set[tuple]:
    near = {w: [v for v in counts if differ_by_one(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= dominance * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def vocabulary() -> Counter:
    """Invented words over few letters, so that many are near, with repeated letters, other scripts and a long word."""
    pick = random.Random(11)
    counts = Counter({"".join(pick.choices("aabé", k=pick.randint(1, 7))): pick.choice([1, 2, 3, 30, 400]) for _ in range(500)})
    counts.update({"letters": 4000, "leters": 300, "lters": 20, "ltters": 2, "b" * 3000: 2, "b" * 3001: 30, "語語": 5, "語": 60, "😀a": 7, "😀": 2})
    return counts


@pytest.mark.parametrize("group_words", [50_000, 20])
def test_variants_match_a_comparison_of_all_words(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    monkeypatch.setattr(spelling, "BUCKET_ROWS", 300)
    counts = vocabulary()
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)] * 9 + [("", 1)] * 9
    found = spelling_variants(spark.createDataFrame(rows, "word string, n int"), min_length=1, min_count=2, dominance=5)
    assert {tuple(r) for r in found.collect()} == expected({w: n for w, n in counts.items() if n > 1}, 5)


def test_short_and_rare_words_do_not_count(spark):
    rows = [("garden",)] * 3 + [("gardens",)] * 2 + [("gardenz",)]
    assert [tuple(r) for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()] == [("gardens", None, "gardens", 2, 0, None)]
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
