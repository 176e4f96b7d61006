"""Typed readers of the lending tables.

Each table is read with an explicit schema, so a file written with a
different type fails loudly instead of being silently re-inferred, and
Catalyst can still prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POLICY_SCHEMA = T.StructType(
    [
        T.StructField("user_role", T.StringType()),
        T.StructField("expected_days", T.IntegerType()),
    ]
)

BOOKS_SCHEMA = T.StructType(
    [
        T.StructField("book_id", T.StringType()),
        T.StructField("book_title", T.StringType()),
        T.StructField("book_category", T.StringType()),
        T.StructField("total_copies", T.IntegerType()),
        T.StructField("listed_at", T.TimestampNTZType()),
    ]
)

LOAN_FIELDS = [
    T.StructField("loan_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("book_id", T.StringType()),
    T.StructField("borrow_date", T.DateType()),
    T.StructField("return_date", T.DateType()),
    T.StructField("reservation_status", T.BooleanType()),
    T.StructField("overdue_status", T.IntegerType()),
    T.StructField("user_role", T.StringType()),
    T.StructField("book_category", T.StringType()),
    T.StructField("checkout_hour", T.IntegerType()),
]

LOANS_SCHEMA = T.StructType(LOAN_FIELDS)

LOAN_COLUMNS = [f.name for f in LOAN_FIELDS]

LOAN_UPDATES_SCHEMA = T.StructType(
    LOAN_FIELDS
    + [
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

LOAN_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("book_id", T.StringType()),
        T.StructField("borrow_date", T.StringType()),
        T.StructField("return_date", T.StringType()),
        T.StructField("reservation_status", T.StringType()),
        T.StructField("overdue_status", T.StringType()),
        T.StructField("user_role", T.StringType()),
        T.StructField("book_category", T.StringType()),
    ]
)

SCHEMAS = {
    "loan_policy": POLICY_SCHEMA,
    "books": BOOKS_SCHEMA,
    "loans": LOANS_SCHEMA,
    "loan_records": LOAN_RECORDS_SCHEMA,
    "loan_updates": LOAN_UPDATES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one lending table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loans")


def read_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "books")


def read_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_policy")


def read_loan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_records")


def read_loan_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_updates")
