"""Circulation reports as named jobs over a folder of lending tables.

Each job takes a session and the folder holding ``loans``, ``books`` and
``loan_policy`` (one Parquet table each), and returns a lazy DataFrame; the
caller decides whether to collect, show or write it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators import catalog as cat
from lendwise.operators import loans as ln
from lendwise.operators import series as ser
from lendwise.operators import usage
from lendwise.params import LOST_THRESHOLD_DAYS, OPENING_HOURS, REPORT_DAY
from lendwise.sources.tables import LOAN_COLUMNS, read_books, read_loans, read_policy

LOST_LOAN_COLUMNS = [
    "loan_id",
    "user_id",
    "book_id",
    "book_title",
    "borrow_date",
    "borrow_age",
    "expected_days",
    "book_category",
]


def _loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.distinct_loans(read_loans(spark, tables_dir))


def _keyed_loans(spark: SparkSession, tables_dir: str, *keys: str) -> DataFrame:
    return ln.distinct_loans_with(read_loans(spark, tables_dir), *keys)


def _open_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.distinct_open_loans(read_loans(spark, tables_dir))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.dedupe_catalog(read_books(spark, tables_dir))


def loan_backlog_by_month(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime.date = REPORT_DAY,
    threshold_days: int = LOST_THRESHOLD_DAYS,
) -> DataFrame:
    """Loans out, overdue and lost at the end of every month, as reported on that day."""
    return ln.loan_backlog_by_month(
        _loans(spark, tables_dir), read_policy(spark, tables_dir), as_of, threshold_days
    )


def overdue_notices(
    spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY
) -> DataFrame:
    """One reminder per borrower with overdue loans still out."""
    return ln.overdue_notices(
        _open_loans(spark, tables_dir), _catalog(spark, tables_dir), read_policy(spark, tables_dir), as_of
    )


def also_borrowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five suggestions per book: what its borrowers also borrow."""
    return usage.also_borrowed(read_loans(spark, tables_dir), _catalog(spark, tables_dir))


def with_titles(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``book_title`` from each row's catalog entry (null when none)."""
    return df.join(catalog.select("book_id", "book_title"), on="book_id", how="left")


def lost_loans_report(
    loans: DataFrame,
    catalog: DataFrame,
    policy: DataFrame,
    as_of: datetime.date = REPORT_DAY,
    threshold_days: int = LOST_THRESHOLD_DAYS,
) -> DataFrame:
    """Lost loans with their catalog title, in the report's columns."""
    lost = ln.lost_loans(loans, policy, as_of, threshold_days)
    return with_titles(lost, catalog).select(*LOST_LOAN_COLUMNS)


# --- loan-level jobs -------------------------------------------------------


def open_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans still out (no return date), one row per loan."""
    return _open_loans(spark, tables_dir).select(*LOAN_COLUMNS)


def apply_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's allowed loan period from the role policy."""
    loans = _loans(spark, tables_dir)
    return ln.apply_policy(loans, read_policy(spark, tables_dir)).select(
        "loan_id", "user_role", "expected_days"
    )


def flag_overdue(
    spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY
) -> DataFrame:
    """Recomputed overdue flag beside the stored one."""
    return ln.flag_overdue(_loans(spark, tables_dir), read_policy(spark, tables_dir), as_of)


def violation_features(
    spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY
) -> DataFrame:
    """Per-loan inputs of the late-return model."""
    features = ln.violation_features(
        _loans(spark, tables_dir), read_policy(spark, tables_dir), as_of
    )
    return features.select(
        "loan_id",
        "days_borrowed",
        "expected_days",
        "days_since_due",
        "reservation",
        "user_role",
        "book_category",
        "violation_label",
    )


def lost_loans(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime.date = REPORT_DAY,
    threshold_days: int = LOST_THRESHOLD_DAYS,
) -> DataFrame:
    """Open loans past their allowance plus a threshold, oldest first."""
    report = lost_loans_report(
        _open_loans(spark, tables_dir),
        _catalog(spark, tables_dir),
        read_policy(spark, tables_dir),
        as_of,
        threshold_days,
    )
    return report.orderBy(F.col("borrow_age").desc(), F.col("loan_id"))


def top_lost_loans(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime.date = REPORT_DAY,
    threshold_days: int = LOST_THRESHOLD_DAYS,
) -> DataFrame:
    """The twenty oldest lost loans."""
    lost = ln.lost_loans(_open_loans(spark, tables_dir), read_policy(spark, tables_dir), as_of,
                         threshold_days)
    top = usage.top_lost_loans(lost)
    return with_titles(top, _catalog(spark, tables_dir)).select(
        "loan_id", "user_id", "book_title", "borrow_date", "borrow_age", "book_category"
    )


def lost_by_category(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime.date = REPORT_DAY,
    threshold_days: int = LOST_THRESHOLD_DAYS,
) -> DataFrame:
    """Lost loans per loan category, largest first."""
    lost = ln.lost_loans(_open_loans(spark, tables_dir), read_policy(spark, tables_dir), as_of,
                         threshold_days)
    return usage.lost_by_category(lost)


def lost_loans_threshold_sweep(
    spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY
) -> DataFrame:
    """Lost-loan counts for every threshold offered to users."""
    return ln.lost_loans_threshold_sweep(
        _open_loans(spark, tables_dir), read_policy(spark, tables_dir), as_of
    )


def risk_counts(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime.date = REPORT_DAY,
    threshold_days: int = LOST_THRESHOLD_DAYS,
) -> DataFrame:
    """Headline counts: open loans scored for risk, and lost loans."""
    return ln.risk_counts(
        _open_loans(spark, tables_dir), read_policy(spark, tables_dir), as_of, threshold_days
    )


def overdue_summary_by_role(
    spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY
) -> DataFrame:
    """Loans, overdue loans and unjudged loans per role as keyed."""
    return ln.overdue_summary_by_role(
        _loans(spark, tables_dir), read_policy(spark, tables_dir), as_of
    )


def overdue_share_by_month(
    spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY
) -> DataFrame:
    """Share of loans kept past the allowance, per role and borrow month."""
    return ln.overdue_share_by_month(
        _loans(spark, tables_dir), read_policy(spark, tables_dir), as_of
    )


# --- catalog jobs ----------------------------------------------------------


def dedupe_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog row per book id, the earliest listing."""
    return _catalog(spark, tables_dir)


def enrich_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans with their catalog title and copy count."""
    return cat.enrich_loans(_loans(spark, tables_dir), _catalog(spark, tables_dir))


def backfill_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog plus a placeholder row for every uncatalogued borrowed book."""
    return cat.backfill_catalog(read_books(spark, tables_dir), read_loans(spark, tables_dir))


def catalog_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books borrowed but never catalogued, or catalogued more than once."""
    return cat.catalog_issues(read_books(spark, tables_dir), read_loans(spark, tables_dir))


def total_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies owned per catalog category."""
    return cat.total_capacity(_catalog(spark, tables_dir))


# --- usage jobs ------------------------------------------------------------


def hourly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans per checkout hour 8 to 20, zero-filled.

    Loans outside opening hours never count, so they are dropped before
    de-duplicating (copies are identical, so this is exact) and the hour
    filter reaches the scan.
    """
    first, last = OPENING_HOURS
    in_hours = read_loans(spark, tables_dir).where(F.col("checkout_hour").between(first, last))
    return usage.hourly_usage(ln.distinct_loans(in_hours))


def hourly_usage_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans per checkout hour 8 to 20 for each role as keyed, zero-filled."""
    return usage.hourly_usage(_keyed_loans(spark, tables_dir, "user_role"), keys=("user_role",))


def top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most borrowed titles."""
    return usage.top_titles(_loans(spark, tables_dir), _catalog(spark, tables_dir))


def top_titles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most borrowed titles within each loan category."""
    return usage.top_titles(
        _keyed_loans(spark, tables_dir, "book_category", "book_id"),
        _catalog(spark, tables_dir),
        keys=("book_category",),
    ).select("book_category", "book_title", "loans")


# --- series jobs -----------------------------------------------------------


def activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day of circulation activity."""
    return ser.activity_span(read_loans(spark, tables_dir))


def daily_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkouts and returns per day."""
    return ser.daily_flows(_loans(spark, tables_dir))


def fill_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily checkouts per loan category, zero-filled between its first and last borrow."""
    return ser.daily_checkouts(_keyed_loans(spark, tables_dir, "book_category"), ("book_category",)).select(
        "book_category", "date", "checkouts"
    )


def monthly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans per calendar month, zero-filled."""
    return ser.monthly_demand(_loans(spark, tables_dir)).select("borrow_date", "actual_demand")


def monthly_demand_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans per calendar month for each loan category, zero-filled."""
    return ser.monthly_demand(
        _keyed_loans(spark, tables_dir, "book_category"), ("book_category",)
    ).select(
        "book_category", "borrow_date", "actual_demand"
    )


def demand_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly demand with month index and yearly harmonic terms."""
    monthly = ser.demand_features(ser.monthly_demand(_loans(spark, tables_dir)))
    return monthly.select(
        F.col("borrow_date").alias("month_start"),
        "actual_demand",
        "time_idx",
        "month",
        "month_sin",
        "month_cos",
    )


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test months of the monthly demand series."""
    monthly = ser.chronological_split(ser.monthly_demand(_loans(spark, tables_dir)))
    return monthly.select("borrow_date", "time_idx", "is_train")


def availability_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall copies on the shelf each day."""
    return ser.availability_series(
        _loans(spark, tables_dir), _catalog(spark, tables_dir)
    ).select("date", "checkouts", "returns", "available_books")


def availability_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily availability with day index, weekday and month."""
    series = ser.availability_features(
        ser.availability_series(_loans(spark, tables_dir), _catalog(spark, tables_dir))
    )
    return series.select(
        "date", "checkouts", "returns", "available_books", "time_idx", "dow", "month"
    )


def availability_series_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily shelf availability per loan category."""
    return ser.availability_series(
        _keyed_loans(spark, tables_dir, "book_category"),
        _catalog(spark, tables_dir),
        ("book_category",),
    ).select("book_category", "date", "checkouts", "returns", "available_books")


def availability_series_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-book availability after every day with a checkout or return."""
    return ser.availability_by_book(
        _keyed_loans(spark, tables_dir, "book_id"), _catalog(spark, tables_dir)
    )


def stockout_days_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of each book's active span with no copy on the shelf."""
    return ser.stockout_days_by_book(
        ser.availability_by_book(
            _keyed_loans(spark, tables_dir, "book_id"), _catalog(spark, tables_dir)
        )
    )


# --- SQL statements of what the jobs return --------------------------------
#
# Plain SQL over views named after the tables (loans, books, loan_policy),
# stating each job's result independently of the DataFrame code; the tests run
# them on another engine and compare. The report day is 2026-04-13 and the
# lost-loan threshold 14 days.

DISTINCT_LOANS_SQL = "SELECT DISTINCT * FROM loans"

CATALOG_ENTRIES_SQL = "SELECT DISTINCT ON (book_id) * FROM books ORDER BY book_id, listed_at"

AGED_OPEN_LOANS_SQL = f"""
SELECT l.*, p.expected_days, CAST(DATE '2026-04-13' - l.borrow_date AS INTEGER) AS borrow_age
FROM ({DISTINCT_LOANS_SQL}) l LEFT JOIN loan_policy p ON l.user_role = p.user_role
WHERE l.return_date IS NULL
"""

LOST_LOANS_SQL = f"""
WITH lost AS (SELECT * FROM ({AGED_OPEN_LOANS_SQL}) WHERE borrow_age > expected_days + 14),
c AS ({CATALOG_ENTRIES_SQL})
SELECT lost.loan_id, lost.user_id, lost.book_id, c.book_title, lost.borrow_date,
       lost.borrow_age, lost.expected_days, lost.book_category
FROM lost LEFT JOIN c ON lost.book_id = c.book_id
"""

TOP_LOST_LOANS_SQL = f"""
SELECT loan_id, user_id, book_title, borrow_date, borrow_age, book_category
FROM ({LOST_LOANS_SQL}) ORDER BY borrow_age DESC, loan_id LIMIT 20
"""

LOST_BY_CATEGORY_SQL = f"""
SELECT book_category, CAST(count(*) AS BIGINT) AS lost_loans
FROM ({LOST_LOANS_SQL}) WHERE book_category IS NOT NULL GROUP BY book_category
"""

RISK_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS scored_loans,
       CAST(count(*) FILTER (WHERE borrow_age > expected_days + 14) AS BIGINT) AS lost_loans
FROM ({AGED_OPEN_LOANS_SQL})
"""

LOST_LOANS_THRESHOLD_SWEEP_SQL = f"""
WITH a AS ({AGED_OPEN_LOANS_SQL}), t AS (SELECT CAST(range AS INTEGER) AS threshold_days FROM range(7, 46))
SELECT t.threshold_days, CAST(count(a.loan_id) AS BIGINT) AS lost_loans
FROM t LEFT JOIN a ON a.borrow_age > a.expected_days + t.threshold_days
GROUP BY t.threshold_days
"""

OPEN_LOANS_SQL = f"SELECT * FROM ({DISTINCT_LOANS_SQL}) WHERE return_date IS NULL"

APPLY_POLICY_SQL = f"""
SELECT l.loan_id, l.user_role, p.expected_days
FROM ({DISTINCT_LOANS_SQL}) l LEFT JOIN loan_policy p ON l.user_role = p.user_role
"""

FLAG_OVERDUE_SQL = f"""
SELECT l.loan_id, l.user_role, l.borrow_date, l.return_date, p.expected_days,
       CASE WHEN p.expected_days IS NULL THEN NULL
            ELSE CAST(coalesce(l.return_date, DATE '2026-04-13') > l.borrow_date + p.expected_days
                      AS INTEGER) END AS overdue_flag,
       l.overdue_status AS stored_overdue_status
FROM ({DISTINCT_LOANS_SQL}) l LEFT JOIN loan_policy p ON l.user_role = p.user_role
"""

OVERDUE_SUMMARY_BY_ROLE_SQL = f"""
SELECT user_role, CAST(count(*) AS BIGINT) AS loans,
       CAST(count(*) FILTER (WHERE overdue_flag = 1) AS BIGINT) AS overdue,
       CAST(count(*) FILTER (WHERE overdue_flag IS NULL) AS BIGINT) AS unjudged
FROM ({FLAG_OVERDUE_SQL}) GROUP BY user_role
"""

VIOLATION_FEATURES_SQL = f"""
WITH f AS (
  SELECT l.*, p.expected_days,
         CAST(coalesce(l.return_date, DATE '2026-04-13') - l.borrow_date AS INTEGER) AS days_borrowed
  FROM ({DISTINCT_LOANS_SQL}) l LEFT JOIN loan_policy p ON l.user_role = p.user_role)
SELECT loan_id, days_borrowed, expected_days,
       CASE WHEN expected_days IS NULL THEN NULL
            WHEN days_borrowed - expected_days > 0 THEN days_borrowed - expected_days
            ELSE 0 END AS days_since_due,
       CAST(reservation_status AS INTEGER) AS reservation, user_role, book_category,
       overdue_status AS violation_label
FROM f
"""

DEDUPE_CATALOG_SQL = CATALOG_ENTRIES_SQL

ENRICH_LOANS_SQL = f"""
SELECT l.*, c.book_title, c.total_copies
FROM ({DISTINCT_LOANS_SQL}) l LEFT JOIN ({CATALOG_ENTRIES_SQL}) c ON l.book_id = c.book_id
"""

BACKFILL_CATALOG_SQL = """
WITH first_loan AS (
  SELECT book_id, book_category FROM (
    SELECT book_id, book_category,
           row_number() OVER (PARTITION BY book_id ORDER BY borrow_date, loan_id) AS rn
    FROM loans WHERE book_id IS NOT NULL) WHERE rn = 1),
missing AS (
  SELECT * FROM first_loan f WHERE NOT EXISTS (SELECT 1 FROM books b WHERE b.book_id = f.book_id))
SELECT book_id, book_title, book_category, total_copies, false AS backfilled FROM books
UNION ALL
SELECT book_id, 'Reference Book ' || substr(book_id, 1, 8), book_category, 2, true FROM missing
"""

CATALOG_ISSUES_SQL = """
WITH listed AS (SELECT book_id, count(*) AS catalog_rows FROM books GROUP BY book_id),
borrowed AS (SELECT book_id, count(DISTINCT loan_id) AS loans FROM loans
             WHERE book_id IS NOT NULL GROUP BY book_id)
SELECT l.book_id, 'repeated' AS issue, CAST(l.catalog_rows AS BIGINT) AS catalog_rows,
       CAST(coalesce(b.loans, 0) AS BIGINT) AS loans
FROM listed l LEFT JOIN borrowed b ON l.book_id = b.book_id WHERE l.catalog_rows >= 2
UNION ALL
SELECT b.book_id, 'missing', CAST(0 AS BIGINT), CAST(b.loans AS BIGINT)
FROM borrowed b WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.book_id = b.book_id)
"""

TOTAL_CAPACITY_SQL = f"""
SELECT book_category, CAST(coalesce(sum(total_copies), 0) AS BIGINT) AS total_copies
FROM ({CATALOG_ENTRIES_SQL}) GROUP BY book_category
"""

HOURLY_USAGE_SQL = f"""
WITH l AS ({DISTINCT_LOANS_SQL}), h AS (SELECT range AS checkout_hour FROM range(8, 21))
SELECT CAST(h.checkout_hour AS INTEGER) AS checkout_hour, CAST(count(l.loan_id) AS BIGINT) AS loans
FROM h LEFT JOIN l ON l.checkout_hour = h.checkout_hour GROUP BY h.checkout_hour
"""

HOURLY_USAGE_BY_ROLE_SQL = f"""
WITH l AS ({DISTINCT_LOANS_SQL}),
g AS (SELECT r.user_role, h.range AS checkout_hour
      FROM (SELECT DISTINCT user_role FROM l WHERE user_role IS NOT NULL) r, range(8, 21) h)
SELECT g.user_role, CAST(g.checkout_hour AS INTEGER) AS checkout_hour,
       CAST(count(l.loan_id) AS BIGINT) AS loans
FROM g LEFT JOIN l ON l.user_role = g.user_role AND l.checkout_hour = g.checkout_hour
GROUP BY g.user_role, g.checkout_hour
"""

TITLE_COUNTS_SQL = f"""
SELECT l.book_category, c.book_title, count(*) AS loans
FROM ({DISTINCT_LOANS_SQL}) l JOIN ({CATALOG_ENTRIES_SQL}) c ON l.book_id = c.book_id
WHERE c.book_title IS NOT NULL GROUP BY l.book_category, c.book_title
"""

TOP_TITLES_SQL = f"""
SELECT book_title, CAST(sum(loans) AS BIGINT) AS loans FROM ({TITLE_COUNTS_SQL})
GROUP BY book_title ORDER BY loans DESC, book_title LIMIT 10
"""

TOP_TITLES_BY_CATEGORY_SQL = f"""
SELECT book_category, book_title, CAST(loans AS BIGINT) AS loans FROM (
  SELECT *, row_number() OVER (PARTITION BY book_category ORDER BY loans DESC, book_title) AS rn
  FROM ({TITLE_COUNTS_SQL}) WHERE book_category IS NOT NULL) WHERE rn <= 10
"""

ACTIVITY_SPAN_SQL = """
SELECT min(borrow_date) AS start_date, greatest(max(borrow_date), max(return_date)) AS end_date
FROM loans
"""

FLOWS_BY_CATEGORY_SQL = f"""
WITH l AS ({DISTINCT_LOANS_SQL})
SELECT book_category, date, CAST(sum(c) AS BIGINT) AS checkouts, CAST(sum(r) AS BIGINT) AS returns
FROM (SELECT book_category, borrow_date AS date, 1 AS c, 0 AS r FROM l
      UNION ALL
      SELECT book_category, return_date, 0, 1 FROM l WHERE return_date IS NOT NULL)
GROUP BY book_category, date
"""

DAILY_FLOWS_SQL = f"""
SELECT date, CAST(sum(checkouts) AS BIGINT) AS checkouts, CAST(sum(returns) AS BIGINT) AS returns
FROM ({FLOWS_BY_CATEGORY_SQL}) GROUP BY date
"""

FILL_CALENDAR_SQL = f"""
WITH l AS ({DISTINCT_LOANS_SQL} WHERE book_category IS NOT NULL),
b AS (SELECT book_category, min(borrow_date) AS s, max(borrow_date) AS e FROM l GROUP BY 1),
cal AS (SELECT book_category,
               CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
n AS (SELECT book_category, borrow_date AS date, count(*) AS n FROM l GROUP BY 1, 2)
SELECT cal.book_category, cal.date, CAST(coalesce(n.n, 0) AS BIGINT) AS checkouts
FROM cal LEFT JOIN n ON cal.book_category = n.book_category AND cal.date = n.date
"""

MONTHLY_DEMAND_BY_CATEGORY_SQL = f"""
WITH m AS (SELECT book_category, CAST(date_trunc('month', borrow_date) AS DATE) AS month,
                  count(*) AS n
           FROM ({DISTINCT_LOANS_SQL}) WHERE book_category IS NOT NULL GROUP BY 1, 2),
b AS (SELECT book_category, min(month) AS s, max(month) AS e FROM m GROUP BY 1),
cal AS (SELECT book_category,
               CAST(unnest(generate_series(s, e, INTERVAL 1 MONTH)) AS DATE) AS month FROM b)
SELECT cal.book_category, cal.month AS borrow_date, CAST(coalesce(m.n, 0) AS BIGINT) AS actual_demand
FROM cal LEFT JOIN m ON cal.book_category = m.book_category AND cal.month = m.month
"""

MONTHLY_SERIES_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', borrow_date) AS DATE) AS month, count(*) AS n
           FROM ({DISTINCT_LOANS_SQL}) GROUP BY 1),
b AS (SELECT min(month) AS s, max(month) AS e FROM m),
cal AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 MONTH)) AS DATE) AS month FROM b)
SELECT cal.month AS borrow_date, CAST(coalesce(m.n, 0) AS BIGINT) AS actual_demand,
       CAST(datediff('month', (SELECT s FROM b), cal.month) AS INTEGER) AS time_idx,
       count(*) OVER () AS n_periods
FROM cal LEFT JOIN m ON cal.month = m.month
"""

MONTHLY_DEMAND_SQL = f"SELECT borrow_date, actual_demand FROM ({MONTHLY_SERIES_SQL})"

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT borrow_date, time_idx, time_idx < floor(n_periods * 0.8) AS is_train
FROM ({MONTHLY_SERIES_SQL})
"""

DEMAND_FEATURES_SQL = f"""
SELECT borrow_date AS month_start, actual_demand, time_idx,
       CAST(month(borrow_date) AS INTEGER) AS month,
       sin(2 * pi() * month(borrow_date) / 12) AS month_sin,
       cos(2 * pi() * month(borrow_date) / 12) AS month_cos
FROM ({MONTHLY_SERIES_SQL})
"""

AVAILABILITY_SERIES_SQL = f"""
WITH l AS ({DISTINCT_LOANS_SQL}),
f AS ({DAILY_FLOWS_SQL}),
b AS (SELECT min(borrow_date) AS s, greatest(max(borrow_date), max(return_date)) AS e FROM l),
cal AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
cap AS (SELECT coalesce(sum(total_copies), 0) AS capacity FROM ({CATALOG_ENTRIES_SQL})),
s AS (SELECT cal.date, coalesce(f.checkouts, 0) AS checkouts, coalesce(f.returns, 0) AS returns
      FROM cal LEFT JOIN f ON cal.date = f.date)
SELECT s.date, CAST(s.checkouts AS BIGINT) AS checkouts, CAST(s.returns AS BIGINT) AS returns,
       CAST(greatest(cap.capacity - sum(s.checkouts - s.returns) OVER (
           ORDER BY s.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT)
         AS available_books
FROM s, cap
"""

AVAILABILITY_FEATURES_SQL = f"""
SELECT date, checkouts, returns, available_books,
       CAST(date - min(date) OVER () AS INTEGER) AS time_idx,
       CAST(isodow(date) - 1 AS INTEGER) AS dow, CAST(month(date) AS INTEGER) AS month
FROM ({AVAILABILITY_SERIES_SQL})
"""

AVAILABILITY_SERIES_BY_CATEGORY_SQL = f"""
WITH l AS ({DISTINCT_LOANS_SQL} WHERE book_category IS NOT NULL),
f AS ({FLOWS_BY_CATEGORY_SQL}),
b AS (SELECT book_category, min(borrow_date) AS s,
             greatest(max(borrow_date), max(return_date)) AS e FROM l GROUP BY 1),
cal AS (SELECT book_category,
               CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
cap AS (SELECT book_category, sum(total_copies) AS capacity FROM ({CATALOG_ENTRIES_SQL})
        GROUP BY 1),
s AS (SELECT cal.book_category, cal.date, coalesce(f.checkouts, 0) AS checkouts,
             coalesce(f.returns, 0) AS returns
      FROM cal LEFT JOIN f ON cal.book_category = f.book_category AND cal.date = f.date)
SELECT s.book_category, s.date, CAST(s.checkouts AS BIGINT) AS checkouts,
       CAST(s.returns AS BIGINT) AS returns,
       CAST(greatest(coalesce(cap.capacity, 0) - sum(s.checkouts - s.returns) OVER (
           PARTITION BY s.book_category ORDER BY s.date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS available_books
FROM s LEFT JOIN cap ON s.book_category = cap.book_category
"""

BOOK_SERIES_SQL = f"""
WITH l AS ({DISTINCT_LOANS_SQL} WHERE book_id IS NOT NULL),
f AS (SELECT book_id, date, sum(c) AS checkouts, sum(r) AS returns
      FROM (SELECT book_id, borrow_date AS date, 1 AS c, 0 AS r FROM l
            UNION ALL SELECT book_id, return_date, 0, 1 FROM l WHERE return_date IS NOT NULL)
      GROUP BY 1, 2),
c AS ({CATALOG_ENTRIES_SQL})
SELECT f.book_id, f.date, CAST(f.checkouts AS BIGINT) AS checkouts, CAST(f.returns AS BIGINT) AS returns,
       CAST(greatest(coalesce(c.total_copies, 0) - sum(f.checkouts - f.returns) OVER (
           PARTITION BY f.book_id ORDER BY f.date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS available_books
FROM f LEFT JOIN c ON f.book_id = c.book_id
"""

AVAILABILITY_SERIES_BY_BOOK_SQL = BOOK_SERIES_SQL

STOCKOUT_DAYS_BY_BOOK_SQL = f"""
WITH l AS ({DISTINCT_LOANS_SQL} WHERE book_id IS NOT NULL),
span AS (SELECT book_id, min(borrow_date) AS s,
                greatest(max(borrow_date), max(return_date)) AS e FROM l GROUP BY 1),
ev AS ({BOOK_SERIES_SQL}),
cal AS (SELECT book_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day
        FROM span),
daily AS (SELECT cal.book_id, cal.day,
                 last_value(ev.available_books IGNORE NULLS) OVER (
                     PARTITION BY cal.book_id ORDER BY cal.day
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS available
          FROM cal LEFT JOIN ev ON cal.book_id = ev.book_id AND cal.day = ev.date)
SELECT book_id, CAST(count(*) AS INTEGER) AS active_days,
       CAST(count(*) FILTER (WHERE available = 0) AS INTEGER) AS stockout_days
FROM daily GROUP BY book_id
"""

LOAN_BACKLOG_BY_MONTH_SQL = f"""
WITH l AS (SELECT d.*, p.expected_days AS allowed
           FROM ({DISTINCT_LOANS_SQL}) d LEFT JOIN loan_policy p ON d.user_role = p.user_role),
m AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(borrow_date)),
             TIMESTAMP '2026-04-13', INTERVAL 1 MONTH)) AS DATE)) AS report_day FROM l)
SELECT report_day, count(loan_id) AS open_loans,
       count(*) FILTER (WHERE report_day - borrow_date > allowed) AS overdue_loans,
       count(*) FILTER (WHERE report_day - borrow_date > allowed + 14) AS lost_loans
FROM m LEFT JOIN l ON borrow_date <= report_day AND (return_date IS NULL OR return_date > report_day)
WHERE report_day < DATE '2026-04-13' GROUP BY report_day
"""

ALSO_BORROWED_SQL = """
WITH b AS (SELECT DISTINCT user_id, book_id FROM loans WHERE book_id IS NOT NULL),
n AS (SELECT book_id, count(*) AS borrowers FROM b GROUP BY ALL),
s AS (
  SELECT x.book_id, y.book_id AS also_book_id, count(*) AS shared_borrowers
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.book_id <> y.book_id
  GROUP BY ALL HAVING count(*) >= 2),
r AS (
  SELECT s.*, shared_borrowers / (n.borrowers + m.borrowers - shared_borrowers) AS similarity
  FROM s JOIN n ON n.book_id = s.book_id JOIN n m ON m.book_id = s.also_book_id),
k AS (
  SELECT *, row_number() OVER (
    PARTITION BY book_id ORDER BY similarity DESC, shared_borrowers DESC, also_book_id) AS suggestion_rank
  FROM r),
c AS (SELECT DISTINCT ON (book_id) book_id, book_title FROM books ORDER BY book_id, listed_at)
SELECT k.book_id, suggestion_rank, also_book_id, c.book_title AS also_title, shared_borrowers, similarity
FROM k LEFT JOIN c ON c.book_id = k.also_book_id WHERE suggestion_rank <= 5
"""
