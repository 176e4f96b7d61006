"""Seeded stratified train/test split with exact per-class test counts.

Every row gets a seeded 64-bit hash of its id. Within each class the test
rows are the ``quota`` rows with the smallest (hash, id) pairs, so the choice
depends only on the seed and the ids - never on partitioning or row order.

The class quotas follow the largest-remainder rule: the test set has
``ceil(f * N)`` rows, each class gets ``floor(f * N_class)``, and the rows
still missing go one each to the classes with the largest fractional part.

Finding each class's cut-off is a distributed selection: a histogram of the
top hash bits (at most 4,096 buckets per class) locates the bucket holding
the cut-off, and the search narrows into that bucket until it holds only a
few rows, which are then ranked. No window over a whole class, no global
sort and no row-level data reach the driver; the final flag is a narrow
comparison with the per-class cut-off.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.params import SPLIT_SEED, TEST_FRACTION

# Bits of the hash resolved per refinement step (4,096 buckets).
BUCKET_BITS = 12

# A bucket this small is ranked directly.
MAX_RANKED_ROWS = 200_000

HASH_COL = "_split_hash"


def class_quotas(counts: dict, test_fraction: float) -> dict:
    """Test rows per class by the largest-remainder rule.

    Ties between equal remainders go to the smaller class value.
    """
    frac = Fraction(str(test_fraction))
    target = math.ceil(frac * sum(counts.values()))
    exact = {label: frac * n for label, n in counts.items()}
    quotas = {label: math.floor(value) for label, value in exact.items()}
    missing = target - sum(quotas.values())
    order = sorted(counts, key=lambda label: (-(exact[label] - quotas[label]), label))
    for label in order[:missing]:
        quotas[label] += 1
    return quotas


def _bucket(level: int):
    shift = max(64 - BUCKET_BITS * level, 0)
    return F.shiftright(F.col(HASH_COL), shift)


def _histogram(rows: DataFrame, label: str, level: int, scope=None) -> dict:
    """Row counts per class and hash bucket at ``level``: {class: [(bucket, n), ...]}."""
    if scope is not None:
        rows = rows.where(scope)
    hist = (
        rows.groupBy(F.col(label).alias("c"), _bucket(level).alias("b"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    by_class: dict = {}
    for r in hist:
        by_class.setdefault(r["c"], []).append((r["b"], r["n"]))
    return by_class


def _cutoffs(
    rows: DataFrame, label: str, id_col: str, quotas: dict, sizes: dict, first: dict
) -> dict:
    """The (hash, id) of each class's last test row, for classes needing a cut.

    ``first`` is the level-1 histogram, already computed with the class sizes.
    """
    pending = {c: q for c, q in quotas.items() if 0 < q < sizes[c]}
    found: dict = {}
    narrowed = {c: [] for c in pending}  # per class: bucket chosen at each level
    level = 0
    while pending:
        level += 1
        last_level = BUCKET_BITS * level >= 64

        def in_range(c):
            cond = F.col(label) == F.lit(c)
            for lvl, b in enumerate(narrowed[c], start=1):
                cond = cond & (_bucket(lvl) == F.lit(b))
            return cond

        if level == 1:
            by_class = first
        else:
            scope = None
            for c in pending:
                scope = in_range(c) if scope is None else scope | in_range(c)
            by_class = _histogram(rows, label, level, scope)
        ranked = {}
        for c in list(pending):
            need = pending[c]
            for b, n in sorted(by_class.get(c, [])):
                if need <= n:
                    narrowed[c].append(b)
                    if n <= MAX_RANKED_ROWS or last_level:
                        ranked[c] = need
                    else:
                        pending[c] = need
                    break
                need -= n
        if ranked:
            scope = None
            for c in ranked:
                cond = in_range(c)
                scope = cond if scope is None else scope | cond
            order = Window.partitionBy(label).orderBy(HASH_COL, id_col)
            picks = (
                rows.where(scope)
                .select(label, HASH_COL, id_col, F.row_number().over(order).alias("_rn"))
                .where(
                    F.coalesce(
                        *[
                            F.when(F.col(label) == F.lit(c), F.col("_rn") == F.lit(k))
                            for c, k in ranked.items()
                        ],
                        F.lit(False),
                    )
                )
                .collect()
            )
            for r in picks:
                found[r[label]] = (r[HASH_COL], r[id_col])
            for c in ranked:
                pending.pop(c)
    return found


def stratified_split(
    df: DataFrame,
    label: str,
    id_col: str = "loan_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add ``is_test``: a seeded, class-balanced choice of test rows.

    ``df`` must hold one row per id and no null labels.
    """
    hashed = df.withColumn(HASH_COL, F.xxhash64(F.lit(seed), F.col(id_col)))
    first = _histogram(hashed, label, 1)
    sizes = {c: sum(n for _, n in buckets) for c, buckets in first.items()}
    quotas = class_quotas(sizes, test_fraction)
    cuts = _cutoffs(hashed, label, id_col, quotas, sizes, first)
    is_test = F.lit(False)
    for c, q in quotas.items():
        if q == 0:
            continue
        if q >= sizes[c]:
            chosen = F.lit(True)
        else:
            cut_hash, cut_id = cuts[c]
            chosen = (F.col(HASH_COL) < F.lit(cut_hash)) | (
                (F.col(HASH_COL) == F.lit(cut_hash)) & (F.col(id_col) <= F.lit(cut_id))
            )
        is_test = F.when(F.col(label) == F.lit(c), chosen).otherwise(is_test)
    return hashed.withColumn("is_test", is_test).drop(HASH_COL)
