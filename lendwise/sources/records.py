"""Ingestion of the raw day-first text feed of loan records.

Every field of every record is validated with built-in column expressions;
valid records become typed loans and the rest go to a quarantine table with
the name of the first failing field. The same transformation serves the
batch job and the streaming job, so both accept and reject exactly the same
records.

Rules (after trimming white space from date, boolean and integer fields):

* ``borrow_date``: a real calendar date written day-month-year, one- or
  two-digit day and month, four-digit year, joined by ``-``.
* ``return_date``: empty for an open loan, otherwise as ``borrow_date``.
* ``reservation_status``: ``true`` or ``false``, case ignored.
* ``overdue_status``: ``0`` or ``1``.
* Text fields keep their text exactly; an empty field becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.functions.dates import parse_day_first, strip_blanks

# Fields checked in this order; a rejected record names the first failure.
CHECKED_FIELDS = ["borrow_date", "return_date", "reservation_status", "overdue_status"]

TEXT_FIELDS = ["user_id", "book_id", "user_role", "book_category"]

TYPED_COLUMNS = [
    "record_id",
    "user_id",
    "book_id",
    "borrow_date",
    "return_date",
    "reservation_status",
    "overdue_status",
    "user_role",
    "book_category",
]

QUARANTINE_COLUMNS = [
    "record_id",
    "borrow_date",
    "return_date",
    "reservation_status",
    "overdue_status",
    "user_id",
    "book_id",
    "user_role",
    "book_category",
    "reason",
]

# Accepted spellings of the reservation flag (compared in lower case).
TRUE_TEXT = "true"
FALSE_TEXT = "false"


def _empty_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def parsed_fields(records: DataFrame) -> dict[str, Column]:
    """Typed value of each checked field; null when the text is invalid."""
    borrow = parse_day_first(F.col("borrow_date"))
    ret_text = strip_blanks(F.col("return_date"))
    ret = F.when(ret_text == "", F.lit(None).cast("date")).otherwise(
        parse_day_first(F.col("return_date"))
    )
    flag = F.lower(strip_blanks(F.col("reservation_status")))
    reservation = F.when(flag == TRUE_TEXT, F.lit(True)).when(flag == FALSE_TEXT, F.lit(False))
    status = strip_blanks(F.col("overdue_status"))
    overdue = F.when(status.isin("0", "1"), status.cast("int"))
    return {
        "borrow_date": borrow,
        "return_date": ret,
        "reservation_status": reservation,
        "overdue_status": overdue,
    }


def failed_field(records: DataFrame) -> Column:
    """Name of the first field that fails its rule, or null for a valid record."""
    parsed = parsed_fields(records)
    ret_given = strip_blanks(F.coalesce(F.col("return_date"), F.lit(""))) != ""
    failures = {
        "borrow_date": parsed["borrow_date"].isNull(),
        "return_date": ret_given & parsed["return_date"].isNull(),
        "reservation_status": parsed["reservation_status"].isNull(),
        "overdue_status": parsed["overdue_status"].isNull(),
    }
    reason = F.lit(None).cast("string")
    for field in reversed(CHECKED_FIELDS):
        reason = F.when(failures[field], F.lit(field)).otherwise(reason)
    return reason


def validate_records(records: DataFrame) -> DataFrame:
    """Every record with its typed fields and ``reason`` (null when valid).

    One narrow projection; splitting it into accepted and rejected rows
    costs no shuffle.
    """
    parsed = parsed_fields(records)
    return records.select(
        "record_id",
        *[F.col(c).alias(f"raw_{c}") for c in CHECKED_FIELDS],
        *[F.col(c).alias(f"raw_{c}") for c in TEXT_FIELDS],
        *[parsed[c].alias(c) for c in CHECKED_FIELDS],
        *[_empty_to_null(F.col(c)).alias(c) for c in TEXT_FIELDS],
        failed_field(records).alias("reason"),
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Typed loans from the valid records, keyed by ``record_id``."""
    return validated.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def rejected(validated: DataFrame) -> DataFrame:
    """Invalid records with their text unchanged and the first failing field."""
    return validated.where(F.col("reason").isNotNull()).select(
        "record_id",
        *[F.col(f"raw_{c}").alias(c) for c in CHECKED_FIELDS],
        *[F.col(f"raw_{c}").alias(c) for c in TEXT_FIELDS],
        "reason",
    )


def ingest_loan_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw records into (typed loans, quarantined records)."""
    validated = validate_records(records)
    return accepted(validated), rejected(validated)


def write_ingest(records: DataFrame, loans_path: str, quarantine_path: str) -> None:
    """Write the typed loans and the quarantine as Parquet, replacing earlier output.

    Rerunning over the same input leaves both tables unchanged. Each table is
    written in one pass over its own filter of the records, so the raw feed
    is read twice but never shuffled or held in memory.
    """
    loans, bad = ingest_loan_records(records)
    loans.write.mode("overwrite").parquet(loans_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
