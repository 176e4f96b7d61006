"""Planning jobs: stock to buy or withdraw, loan periods, availability in the weeks ahead."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.dates import date_lit
from lendwise.operators import catalog as cat
from lendwise.operators import loans as ln
from lendwise.operators import series as ser
from lendwise.operators import stock
from lendwise.operators.holt_winters import forecast_ahead
from lendwise.params import LOST_THRESHOLD_DAYS, REPORT_DAY
from lendwise.plans.circulation import CATALOG_ENTRIES_SQL, DISTINCT_LOANS_SQL
from lendwise.session import materialize
from lendwise.sources.tables import read_books, read_loans, read_policy


def stock_review(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime.date = REPORT_DAY,
    threshold_days: int = LOST_THRESHOLD_DAYS,
) -> DataFrame:
    """Copies that each book has to spare or is short of, for purchases and withdrawals."""
    loans = ln.distinct_loans(read_loans(spark, tables_dir))
    catalog = cat.dedupe_catalog(read_books(spark, tables_dir))
    return stock.stock_review(loans, catalog, read_policy(spark, tables_dir), as_of, threshold_days)


def return_curve_by_role(spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY) -> DataFrame:
    """Share of each role's loans still out after any number of days."""
    return stock.return_curve_by_role(
        ln.distinct_loans(read_loans(spark, tables_dir)), read_policy(spark, tables_dir), as_of
    )


def availability_forecast_ahead(
    spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY, horizon_days: int = 28
) -> DataFrame:
    """Copies of each category expected on the shelf on each of the next days."""
    keys = ("book_category",)
    loans = ln.distinct_loans_with(read_loans(spark, tables_dir), *keys)
    daily = ser.availability_series(loans, cat.dedupe_catalog(read_books(spark, tables_dir)), keys)
    known = daily.where(F.col("date") < date_lit(as_of)).select(*keys, "date", "available_books")
    return forecast_ahead(materialize(known, "availability-series"), keys, "available_books", as_of, horizon_days)


STOCK_REVIEW_SQL = f"""
WITH l AS (
  SELECT d.*, return_date IS NULL AND DATE '2026-04-13' - borrow_date > expected_days + 14 AS lost
  FROM ({DISTINCT_LOANS_SQL} WHERE book_id IS NOT NULL) d LEFT JOIN loan_policy p USING (user_role)),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-04-13', DATE '2026-04-12', INTERVAL 1 DAY)) AS DATE) AS day),
o AS (SELECT book_id, day, count(*) AS n FROM l JOIN d
        ON borrow_date <= day AND (return_date IS NULL OR return_date > day)
      WHERE lost IS NOT TRUE GROUP BY ALL),
p AS (SELECT book_id, max(n) AS peak FROM o GROUP BY 1),
b AS (SELECT book_id, count(*) FILTER (lost) AS lost FROM l GROUP BY 1),
c AS (SELECT * FROM ({CATALOG_ENTRIES_SQL}) WHERE book_id IS NOT NULL)
SELECT book_id, book_title, coalesce(total_copies, 0) AS total_copies, coalesce(lost, 0) AS lost_copies,
       coalesce(peak, 0) AS peak_loans, coalesce(total_copies, 0) - coalesce(lost, 0) - coalesce(peak, 0) AS spare_copies
FROM b FULL JOIN c USING (book_id) LEFT JOIN p USING (book_id)
"""

RETURN_CURVE_BY_ROLE_SQL = f"""
WITH l AS (
  SELECT user_role, coalesce(return_date, DATE '2026-04-13') - borrow_date AS days_kept, return_date
  FROM ({DISTINCT_LOANS_SQL}) JOIN loan_policy USING (user_role)),
r AS (SELECT user_role, days_kept, count(*) AS returned FROM l
      WHERE days_kept >= 0 AND return_date IS NOT NULL GROUP BY ALL),
a AS (SELECT r.user_role, r.days_kept, any_value(returned) AS returned, count(*) AS at_risk
      FROM r JOIN l ON l.user_role = r.user_role AND l.days_kept >= r.days_kept GROUP BY ALL)
SELECT a.user_role, CAST(a.days_kept AS INTEGER) AS days_kept, a.at_risk, a.returned,
       (SELECT product(1 - e.returned / e.at_risk) FROM a e
        WHERE e.user_role = a.user_role AND e.days_kept <= a.days_kept) AS still_out
FROM a
"""
