"""Catalog operators: one entry per book, enrichment, backfill, issues, capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.params import DEFAULT_COPIES
from lendwise.sources.tables import LOAN_COLUMNS

CATALOG_COLUMNS = ["book_id", "book_title", "book_category", "total_copies", "listed_at"]

# Title prefix of a placeholder row for a borrowed book the catalog lacks,
# followed by the first characters of the book id.
PLACEHOLDER_TITLE_PREFIX = "Reference Book "
PLACEHOLDER_ID_CHARS = 8


def dedupe_catalog(books: DataFrame) -> DataFrame:
    """One catalog entry per ``book_id``: its earliest listing.

    Rows sharing ``book_id`` and ``listed_at`` are identical, so ``min_by``
    on the listing time picks a well-defined row. It is an ordinary
    aggregate, combined map-side before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in CATALOG_COLUMNS])
    return (
        books.groupBy("book_id")
        .agg(F.min_by(row, F.col("listed_at")).alias("entry"))
        .select(*[F.col(f"entry.{c}").alias(c) for c in CATALOG_COLUMNS])
    )


def enrich_loans(loans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the catalog title and copy count to each loan.

    ``catalog`` must hold one row per book id (see :func:`dedupe_catalog`).
    The loan keeps its own category. Ids match exactly; a null or unknown id
    gets null title and copies.
    """
    titles = catalog.select("book_id", "book_title", "total_copies")
    return loans.join(titles, on="book_id", how="left").select(
        *LOAN_COLUMNS, "book_title", "total_copies"
    )


def backfill_catalog(
    books: DataFrame, loans: DataFrame, default_copies: int = DEFAULT_COPIES
) -> DataFrame:
    """Add a placeholder row for every borrowed book the catalog lacks.

    Existing rows pass through unchanged (repeats included) with
    ``backfilled = false``. A placeholder takes the category of the book's
    earliest loan (ties to the smaller loan id). Loans are reduced to one row
    per book before the anti join, so a heavily borrowed book costs no more
    than any other.
    """
    existing = books.select(
        "book_id", "book_title", "book_category", "total_copies", F.lit(False).alias("backfilled")
    )
    borrowed = (
        loans.where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(
            F.min_by(
                F.col("book_category"), F.struct(F.col("borrow_date"), F.col("loan_id"))
            ).alias("book_category")
        )
    )
    missing = borrowed.join(books.select("book_id"), on="book_id", how="left_anti")
    placeholders = missing.select(
        "book_id",
        F.concat(
            F.lit(PLACEHOLDER_TITLE_PREFIX), F.substring("book_id", 1, PLACEHOLDER_ID_CHARS)
        ).alias("book_title"),
        "book_category",
        F.lit(default_copies).cast("int").alias("total_copies"),
        F.lit(True).alias("backfilled"),
    )
    return existing.unionByName(placeholders)


def catalog_issues(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Books needing catalog attention: borrowed but missing, or listed twice or more.

    ``loans`` may hold repeated rows; loans are counted by distinct id. Both
    sides are reduced to one row per book first and combined with one outer
    join, so each table is read once.
    """
    listed = books.groupBy("book_id").agg(F.count(F.lit(1)).alias("catalog_rows"))
    borrowed = (
        loans.where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(F.count_distinct("loan_id").alias("loans"))
    )
    both = listed.join(borrowed, on="book_id", how="full")
    missing = F.col("catalog_rows").isNull()
    return both.where(missing | (F.col("catalog_rows") >= 2)).select(
        "book_id",
        F.when(missing, F.lit("missing")).otherwise(F.lit("repeated")).alias("issue"),
        F.coalesce(F.col("catalog_rows"), F.lit(0)).cast("long").alias("catalog_rows"),
        F.coalesce(F.col("loans"), F.lit(0)).cast("long").alias("loans"),
    )


def total_capacity(catalog: DataFrame) -> DataFrame:
    """Copies owned per catalog category (null is a category of its own).

    ``catalog`` must hold one entry per book. Null copy counts are ignored; a
    category whose counts are all null owns 0 copies.
    """
    return catalog.groupBy("book_category").agg(
        F.coalesce(F.sum("total_copies"), F.lit(0)).cast("long").alias("total_copies")
    )
