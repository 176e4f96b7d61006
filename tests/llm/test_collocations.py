"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from corpus import LOWER

from lendwise.llm.collocations import chunk_dictionary, mine_collocations


def documents() -> list[tuple]:
    """Invented texts over few words: phrases that repeat, copies, odd separators, nulls and a long text."""
    pick = random.Random(4)
    vocabulary = ["es", "en", "Ä", "new", "york", "city", "hall", "of", "the", *(f"w{k}" for k in range(60))]
    weights = [9, 9, 5, 2, 2, 2, 2, 20, 30] + [1] * 60
    rows = []
    for k in range(300):
        words = pick.choices(vocabulary, weights, k=pick.randint(0, 60))
        if k % 3:
            words[len(words) // 2 : len(words) // 2] = "New York City Hall".split()[: k % 5]
        text = "".join(w + pick.choice([" ", " ", " ", "\t ", ". ", "\n", ",", " \r"]) for w in words)
        rows += [(text, pick.choice(["en", "es", None, "und"]))] * pick.choice([1, 1, 1, 4])
    rows += [(None, "en"), ("", "en"), (" .. ", "fr"), ("a" * 70_000, "fr"), ("the the " * 20_000, "de")]
    return [(text, lang, "x", 1) for text, lang in rows]


def expected(rows: list[tuple], min_count: int, top: int) -> set[tuple]:
    f, n = Counter(), Counter()
    for text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[k : k + size])) for size in range(1, 5) for k in range(len(words) - size + 1))
    found = {key: a for key, a in f.items() if a >= min_count and len(key[1]) > 1}
    around = Counter()
    for (lang, words), a in found.items():
        for size in range(2, len(words)):
            for k in range(len(words) - size + 1):
                around[lang, words[k : k + size]] = max(around[lang, words[k : k + size]], a)
    ranked = defaultdict(list)
    for (lang, words), a in found.items():
        if 100 * around[lang, words] < 80 * a:
            cuts = [(f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // sum(c), k, *c) for k, c in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
        for lang, own in ranked.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)
    }


def test_phrases_match_a_plain_count(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, "text string, lang string, chunk string, n int").repartition(3)
    found = mine_collocations(docs, min_count=12, top=40)
    want = expected(rows, 12, 40)
    assert {tuple(r) for r in found.collect()} == want and len(want) > 60
    assert mine_collocations(docs.where("false")).count() == 0


def test_copies_of_a_passage_share_their_chunks(spark):
    # Invented passage, after texts of different lengths.
    passage = " ".join(f"word{k}" for k in range(400))
    docs = spark.createDataFrame([("x " * k + passage, "en") for k in range(50)], "text string, lang string")
    chunks = chunk_dictionary(docs)
    assert chunks.count() < 200 and chunks.where("copies >= 50").count() > 30
