"""Reading suggestions: what comparing books costs, and books with very many readers."""

from __future__ import annotations

import os
import random
import uuid

from builders import D, books_frame, loans_frame
from lendwise.operators import catalog as cat
from lendwise.operators import usage


def _shuffle_files(spark) -> dict[str, int]:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    paths = [blocks.apply(k).getPath() for k in range(blocks.size())]
    return {p: os.path.getsize(p) for p in paths if p.endswith(".data") and os.path.exists(p)}


def _loans(spark, readers: int, each: int, books: int):
    """Made-up loans: every reader borrows ``each`` books by chance and the first one."""
    rng = random.Random(7)
    ids = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(books)]
    return loans_frame(spark, [{"user_id": f"u{u}", "book_id": b, "borrow_date": D(2024, 1, 1)} for u in range(readers) for b in {ids[0], *rng.sample(ids, each)}])


def test_comparing_two_books_takes_few_bytes(spark):
    loans, catalog = _loans(spark, 300, 40, 5000), cat.dedupe_catalog(books_frame(spark, [{"book_id": "x", "book_title": "T"}]))
    before = _shuffle_files(spark)
    found = usage.also_borrowed(loans, catalog)
    assert found.count() > 4000
    written = sum(size for path, size in _shuffle_files(spark).items() if path not in before)
    assert written < 12 * 300 * 40 * 39 / 2


def test_books_with_very_many_readers_are_ranked_alike(spark, monkeypatch):
    loans, catalog = _loans(spark, 60, 12, 80), cat.dedupe_catalog(books_frame(spark, [{"book_id": "x", "book_title": "T"}]))
    whole = sorted(map(tuple, usage.also_borrowed(loans, catalog).fillna("").collect()))
    monkeypatch.setattr(usage, "COMPARED_PAIRS", 150)
    assert sorted(map(tuple, usage.also_borrowed(loans, catalog).fillna("").collect())) == whole and whole
