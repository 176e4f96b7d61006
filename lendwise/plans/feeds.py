"""Batch jobs over the raw loan feeds: ingestion, quarantine, export, appends.

Jobs that must write tables put them in a fresh run folder under the
session's checkpoint folder and return the written table read back, so the
returned rows are exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators import changes
from lendwise.operators import loans as ln
from lendwise.operators.catalog import PLACEHOLDER_ID_CHARS, PLACEHOLDER_TITLE_PREFIX, dedupe_catalog
from lendwise.session import new_run_dir
from lendwise.sources import export, records
from lendwise.sources.tables import LOAN_COLUMNS, read_books, read_loan_records, read_loan_updates, read_loans


def run_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[str, str]:
    """Ingest the raw loan records into ``out_dir``; returns (loans, quarantine) paths."""
    loans_path, quarantine_path = f"{out_dir}/loans", f"{out_dir}/quarantine"
    records.write_ingest(read_loan_records(spark, tables_dir), loans_path, quarantine_path)
    return loans_path, quarantine_path


def ingest_loan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed loans from the valid raw records (the quarantine is written beside them)."""
    loans_path, _ = run_ingest(spark, tables_dir, new_run_dir(spark, "ingest"))
    return spark.read.parquet(loans_path)


def reject_loan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined raw records with the first failing field."""
    _, quarantine_path = run_ingest(spark, tables_dir, new_run_dir(spark, "ingest"))
    return spark.read.parquet(quarantine_path)


def export_loans_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the distinct loans as a day-first CSV; returns the file read back as text."""
    path = f"{new_run_dir(spark, 'export')}/loans_csv"
    export.write_loans_csv(ln.distinct_loans(read_loans(spark, tables_dir)), path)
    return export.read_loans_csv(spark, path)


def restore_loans_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the distinct loans as CSV and read the file back as typed loans with new ids."""
    return export.restore_loans(export_loans_csv(spark, tables_dir))


def upsert_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every change-fed loan, computed in one batch."""
    return changes.latest_state(read_loan_updates(spark, tables_dir))


def append_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loans table plus the current state of every change-fed loan."""
    state = changes.latest_state(read_loan_updates(spark, tables_dir))
    return changes.append_loans(read_loans(spark, tables_dir), state)


def nightly_loan_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one loans table that reports run on, merged from all three sources.

    Loans of the loans table, the current state of the change feed and the valid raw
    records, each with its source and catalog title. A record sent again is the same loan, under
    its smallest record number. The merged table and the quarantine of rejected
    records are written beside each other; the same inputs always give the same tables.
    """
    out = new_run_dir(spark, "loan-load")
    typed_path, _ = run_ingest(spark, tables_dir, out)
    typed = spark.read.parquet(typed_path)
    fields = [c for c in typed.columns if c != "record_id"]
    raw = typed.groupBy(*fields).agg(F.min("record_id").cast("string").alias("loan_id")).withColumn("checkout_hour", F.lit(None).cast("int"))
    sources = {
        "loans": ln.distinct_loans(read_loans(spark, tables_dir)),
        "updates": changes.latest_state(read_loan_updates(spark, tables_dir)),
        "records": raw,
    }
    parts = [df.select(F.lit(name).alias("source"), *LOAN_COLUMNS) for name, df in sources.items()]
    merged = parts[0].unionByName(parts[1]).unionByName(parts[2])
    entries = dedupe_catalog(read_books(spark, tables_dir)).select("book_id", "book_title", F.lit(True).alias("listed"))
    placeholder = F.concat(F.lit(PLACEHOLDER_TITLE_PREFIX), F.substring("book_id", 1, PLACEHOLDER_ID_CHARS))
    titled = merged.join(entries, "book_id", "left").select(
        "source", *LOAN_COLUMNS, F.when(F.col("listed"), F.col("book_title")).otherwise(placeholder).alias("book_title")
    )
    titled.write.parquet(f"{out}/merged")
    return spark.read.parquet(f"{out}/merged")


# --- SQL statements of what the jobs return --------------------------------
#
# Plain SQL over views named after the tables, stating each job's result
# independently of the DataFrame code; the tests run them on another engine.

VALIDATED_RECORDS_SQL = r"""
WITH r AS (
  SELECT *,
         regexp_replace(borrow_date, '^\s+|\s+$', '', 'g') AS b_t,
         regexp_replace(return_date, '^\s+|\s+$', '', 'g') AS r_t,
         lower(regexp_replace(reservation_status, '^\s+|\s+$', '', 'g')) AS s_t,
         regexp_replace(overdue_status, '^\s+|\s+$', '', 'g') AS o_t
  FROM loan_records),
p AS (
  SELECT *,
         CASE WHEN regexp_full_match(b_t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              THEN CAST(try_strptime(b_t, '%d-%m-%Y') AS DATE) END AS b_d,
         CASE WHEN regexp_full_match(r_t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              THEN CAST(try_strptime(r_t, '%d-%m-%Y') AS DATE) END AS r_d
  FROM r)
SELECT *,
       CASE WHEN b_d IS NULL THEN 'borrow_date'
            WHEN r_t <> '' AND r_d IS NULL THEN 'return_date'
            WHEN s_t NOT IN ('true', 'false') THEN 'reservation_status'
            WHEN o_t NOT IN ('0', '1') THEN 'overdue_status' END AS reason
FROM p
"""

INGEST_LOAN_RECORDS_SQL = f"""
SELECT record_id, nullif(user_id, '') AS user_id, nullif(book_id, '') AS book_id,
       b_d AS borrow_date, r_d AS return_date, s_t = 'true' AS reservation_status,
       CAST(o_t AS INTEGER) AS overdue_status, nullif(user_role, '') AS user_role,
       nullif(book_category, '') AS book_category
FROM ({VALIDATED_RECORDS_SQL}) WHERE reason IS NULL
"""

REJECT_LOAN_RECORDS_SQL = f"""
SELECT record_id, borrow_date, return_date, reservation_status, overdue_status,
       user_id, book_id, user_role, book_category, reason
FROM ({VALIDATED_RECORDS_SQL}) WHERE reason IS NOT NULL
"""

EXPORT_LOANS_CSV_SQL = """
SELECT coalesce(user_id, '') AS user_id, coalesce(book_id, '') AS book_id,
       coalesce(strftime(borrow_date, '%d-%m-%Y'), '') AS borrow_date,
       coalesce(strftime(return_date, '%d-%m-%Y'), '') AS return_date,
       CASE WHEN reservation_status THEN 'TRUE' WHEN NOT reservation_status THEN 'FALSE'
            ELSE '' END AS reservation_status,
       coalesce(CAST(overdue_status AS VARCHAR), '') AS overdue_status,
       coalesce(user_role, '') AS user_role, coalesce(book_category, '') AS book_category
FROM (SELECT DISTINCT * FROM loans)
"""

# The restored loans without their new ids.
RESTORED_LOANS_SQL = """
SELECT nullif(user_id, '') AS user_id, nullif(book_id, '') AS book_id, borrow_date, return_date,
       reservation_status, overdue_status, nullif(user_role, '') AS user_role,
       nullif(book_category, '') AS book_category
FROM (SELECT DISTINCT * FROM loans)
"""

LOAN_STATE_SQL = """
SELECT DISTINCT ON (loan_id) loan_id, user_id, book_id, borrow_date, return_date,
       reservation_status, overdue_status, user_role, book_category, checkout_hour, updated_at
FROM loan_updates ORDER BY loan_id, updated_at DESC
"""

APPEND_LOANS_SQL = f"""
SELECT loan_id, user_id, book_id, borrow_date, return_date, reservation_status,
       overdue_status, user_role, book_category, checkout_hour FROM loans
UNION ALL
SELECT loan_id, user_id, book_id, borrow_date, return_date, reservation_status,
       overdue_status, user_role, book_category, checkout_hour FROM ({LOAN_STATE_SQL})
"""

NIGHTLY_LOAN_LOAD_SQL = f"""
WITH r AS (SELECT * EXCLUDE (record_id), CAST(min(record_id) AS VARCHAR) AS loan_id
           FROM ({INGEST_LOAN_RECORDS_SQL}) GROUP BY ALL),
m AS (SELECT 'loans' AS source, * FROM (SELECT DISTINCT * FROM loans)
      UNION ALL BY NAME SELECT 'updates' AS source, * EXCLUDE (updated_at) FROM ({LOAN_STATE_SQL})
      UNION ALL BY NAME SELECT 'records' AS source, * FROM r),
c AS (SELECT DISTINCT ON (book_id) book_id, book_title, true AS listed FROM books ORDER BY book_id, listed_at)
SELECT source, loan_id, user_id, m.book_id, borrow_date, return_date, reservation_status, overdue_status,
       user_role, book_category, checkout_hour,
       CASE WHEN listed THEN book_title ELSE 'Reference Book ' || m.book_id[:8] END AS book_title
FROM m LEFT JOIN c ON m.book_id = c.book_id
"""
