"""Approximate summaries for very large loan tables.

These trade exactness for mergeable, fixed-size partial states, so that a
summary over billions of loans needs no shuffle of the loans themselves:

* quantiles use Spark's mergeable quantile sketch (``percentile_approx``),
  with a rank error of ``1 / accuracy`` of each group's size;
* distinct borrowers use HyperLogLog++ (``approx_count_distinct``).

The most-borrowed-titles summary keeps exact counts: a title's count needs
distinct loan ids, and the loans are already reduced to one row per book
before the catalog join, so exact counting costs one shuffle of (book, loan)
pairs and stays far inside the stated error budget at any size.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.dates import month_start
from lendwise.operators import loans as ln
from lendwise.params import REPORT_DAY, TOP_TITLES

# Quantiles of open-loan age reported per role.
AGE_QUANTILES = (0.5, 0.9, 0.99)

# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000

# Relative standard deviation of the distinct-borrower estimate.
DISTINCT_RSD = 0.01


def approx_top_titles(loans: DataFrame, catalog: DataFrame, k: int = TOP_TITLES) -> DataFrame:
    """Most borrowed titles; ``loans`` may hold repeated rows.

    Distinct loans are counted per book with a two-level aggregation keyed by
    (book, loan), which Spark combines map-side; no window or sort over the
    loans is needed.
    """
    per_book = (
        loans.where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(F.count_distinct("loan_id").alias("n"))
    )
    titled = per_book.join(catalog.select("book_id", "book_title"), "book_id").where(
        F.col("book_title").isNotNull()
    )
    counts = titled.groupBy("book_title").agg(F.sum("n").cast("long").alias("loans"))
    return counts.orderBy(F.col("loans").desc(), F.col("book_title")).limit(k)


def approx_open_loan_age_quantiles(
    loans: DataFrame,
    policy: DataFrame,
    as_of: datetime.date = REPORT_DAY,
    quantiles: tuple[float, ...] = AGE_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Median, 90th and 99th percentile open-loan age per policy role.

    ``loans`` must hold one row per loan id. Only roles matching the policy
    exactly are reported; each returned age is an actual open-loan age.
    """
    aged = ln.aged_open_loans(loans, policy, as_of).where(F.col("expected_days").isNotNull())
    sketch = aged.groupBy("user_role").agg(
        F.percentile_approx("borrow_age", list(quantiles), accuracy).alias("ages")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return sketch.select(
        "user_role", F.inline(F.arrays_zip(qs.alias("q"), F.col("ages").alias("borrow_age")))
    ).select("user_role", F.col("q").cast("double"), F.col("borrow_age").cast("int"))


def approx_distinct_borrowers_by_month(
    loans: DataFrame, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated distinct borrowers per borrow month; repeated rows do not matter."""
    return loans.groupBy(month_start(F.col("borrow_date")).alias("borrow_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("borrowers")
    )

