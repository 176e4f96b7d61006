"""Approximate summaries as named jobs over a folder of lending tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators import approx
from lendwise.operators import catalog as cat
from lendwise.operators import loans as ln
from lendwise.plans.circulation import TOP_TITLES_SQL
from lendwise.sources.tables import read_books, read_loans, read_policy


def approx_top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most borrowed titles, built for very large loan tables."""
    return approx.approx_top_titles(
        read_loans(spark, tables_dir), cat.dedupe_catalog(read_books(spark, tables_dir))
    )


def approx_open_loan_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile open-loan age per policy role."""
    return approx.approx_open_loan_age_quantiles(
        ln.distinct_open_loans(read_loans(spark, tables_dir)), read_policy(spark, tables_dir)
    )


def approx_distinct_borrowers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct borrowers per borrow month."""
    return approx.approx_distinct_borrowers_by_month(read_loans(spark, tables_dir))


# The approximate titles summary counts exactly, so its result is stated by
# the exact top-titles statement; the other summaries are estimates.
APPROX_TOP_TITLES_SQL = TOP_TITLES_SQL
