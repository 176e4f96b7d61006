"""Export of loans as an eight-column, day-first CSV file.

The file has one header line and, per loan, ``user_id, book_id,
borrow_date, return_date, reservation_status, overdue_status, user_role,
book_category``: dates as ``dd-MM-yyyy``, the reservation flag as ``TRUE`` or
``FALSE``, the overdue status as a decimal integer, and an empty field for
every null (an open loan's return date). Text is written as stored; a field
holding a comma, quote or line break is quoted. Reading the file back with
the raw-feed ingestion rules returns the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.dates import EXPORT_DATE_FORMAT

EXPORT_COLUMNS = [
    "user_id",
    "book_id",
    "borrow_date",
    "return_date",
    "reservation_status",
    "overdue_status",
    "user_role",
    "book_category",
]

# Text of the reservation flag in the file.
FLAG_TEXT = {True: "TRUE", False: "FALSE"}


def export_rows(loans: DataFrame) -> DataFrame:
    """The export's rows, every column text (null where the loan has none)."""
    flag = F.when(F.col("reservation_status"), F.lit(FLAG_TEXT[True])).when(
        ~F.col("reservation_status"), F.lit(FLAG_TEXT[False])
    )
    return loans.select(
        "user_id",
        "book_id",
        F.date_format("borrow_date", EXPORT_DATE_FORMAT).alias("borrow_date"),
        F.date_format("return_date", EXPORT_DATE_FORMAT).alias("return_date"),
        flag.alias("reservation_status"),
        F.col("overdue_status").cast("string").alias("overdue_status"),
        "user_role",
        "book_category",
    )


def write_loans_csv(loans: DataFrame, path: str) -> None:
    """Write the loans as one CSV output folder with a header line.

    Nulls are written as empty, unquoted fields; white space is kept.
    Each task writes its own part file, so the export scales with the loans.
    """
    (
        export_rows(loans)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_loans_csv(spark, path: str) -> DataFrame:
    """Read an exported loans CSV back as text columns (empty fields as empty strings)."""
    schema = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .na.fill("")
    )


def restore_loans(lines: DataFrame) -> DataFrame:
    """Typed loans from the text columns of :func:`read_loans_csv`; an empty field is null.

    The file holds no loan ids. A new id is the hash of the line's fields and
    its number among equal lines, so it depends on neither order nor files.
    Equal lines are counted, not ranked, and numbered in parts.
    """
    counted = lines.groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    part = 100_000
    numbered = (
        counted.withColumn("part", F.explode(F.expr(f"sequence(0, (copies - 1) div {part})")))
        .withColumn("last", F.least(F.col("copies"), (F.col("part") + 1) * part))
        .withColumn("number", F.explode(F.sequence(F.col("part") * part + 1, F.col("last"))))
    )
    text = {c: F.nullif(F.col(c), F.lit("")) for c in EXPORT_COLUMNS}
    return numbered.select(
        F.sha2(F.to_json(F.struct(*EXPORT_COLUMNS, "number")), 256).alias("loan_id"),
        text["user_id"].alias("user_id"),
        text["book_id"].alias("book_id"),
        F.to_date(text["borrow_date"], EXPORT_DATE_FORMAT).alias("borrow_date"),
        F.to_date(text["return_date"], EXPORT_DATE_FORMAT).alias("return_date"),
        (text["reservation_status"] == FLAG_TEXT[True]).alias("reservation_status"),
        text["overdue_status"].cast("int").alias("overdue_status"),
        text["user_role"].alias("user_role"),
        text["book_category"].alias("book_category"),
    )
