"""Usage reports: busy hours, popular titles, lost loans by category, top-k lists."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.params import OPENING_HOURS, TOP_LOST, TOP_TITLES
from lendwise.session import materialize


def hourly_usage(
    loans: DataFrame, keys: Sequence[str] = (), hours: tuple[int, int] = OPENING_HOURS
) -> DataFrame:
    """Loans per checkout hour across opening hours, zero-filled.

    Every key value (or the desk as a whole) gets one row per opening
    hour. Hours that are null or outside the opening hours are left out, as
    are null keys. One aggregation counts every opening hour per key at
    once (a fixed number of counters, combined map-side); the counters are
    then unpivoted into rows, so no calendar join is needed.
    """
    first, last = hours
    rows = loans
    for key in keys:
        rows = rows.where(F.col(key).isNotNull())
    opening = list(range(first, last + 1))
    counts = rows.groupBy(*keys).agg(
        *[F.count_if(F.col("checkout_hour") == F.lit(h)).alias(f"_h{h}") for h in opening]
    )
    per_hour = F.array(
        *[
            F.struct(F.lit(h).alias("checkout_hour"), F.col(f"_h{h}").alias("loans"))
            for h in opening
        ]
    )
    return counts.select(*keys, F.inline(per_hour)).select(
        *keys, F.col("checkout_hour").cast("int"), F.col("loans").cast("long")
    )


def title_counts(loans: DataFrame, catalog: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Loans per catalog title (and key), counting all books sharing a title together.

    Loans are first counted per book, so the join with the catalog sees one
    row per book and key however popular the book is. Loans without a
    catalog entry or with a null title are left out.
    """
    per_book = loans.where(F.col("book_id").isNotNull())
    for key in keys:
        per_book = per_book.where(F.col(key).isNotNull())
    per_book = per_book.groupBy(*keys, "book_id").agg(F.count(F.lit(1)).alias("n"))
    titled = per_book.join(catalog.select("book_id", "book_title"), on="book_id", how="inner")
    return (
        titled.where(F.col("book_title").isNotNull())
        .groupBy(*keys, "book_title")
        .agg(F.sum("n").cast("long").alias("loans"))
    )


def top_titles(
    loans: DataFrame, catalog: DataFrame, k: int = TOP_TITLES, keys: Sequence[str] = ()
) -> DataFrame:
    """The ``k`` most borrowed titles, per key when ``keys`` is given.

    Ties at the cut go to the smaller title in binary order.
    """
    counts = title_counts(loans, catalog, keys)
    order = [F.col("loans").desc(), F.col("book_title").asc()]
    if not keys:
        return counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return counts.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")


def lost_by_category(lost: DataFrame) -> DataFrame:
    """Lost loans per non-null loan category, largest first."""
    return (
        lost.where(F.col("book_category").isNotNull())
        .groupBy("book_category")
        .agg(F.count(F.lit(1)).alias("lost_loans"))
        .orderBy(F.col("lost_loans").desc(), F.col("book_category"))
    )


def top_lost_loans(lost: DataFrame, k: int = TOP_LOST) -> DataFrame:
    """The ``k`` oldest lost loans, ties to the smaller loan id."""
    return lost.orderBy(F.col("borrow_age").desc(), F.col("loan_id").asc()).limit(k)


# Books compared at once: a task counts about this many pairs of a book and another of its readers' books.
COMPARED_PAIRS = 4_000_000

# A row holds this many of a reader's books to compare with all their books.
READER_BOOKS = 500


def _numbered_books(readers: DataFrame, least_borrowers: int) -> DataFrame:
    """Books that can be linked with their ``borrowers``, numbered from 0 by borrowers and then id."""
    counts = readers.select(F.explode("books").alias("book_id")).groupBy("book_id").agg(F.count(F.lit(1)).alias("borrowers"))
    order = counts.where(F.col("borrowers") >= least_borrowers).orderBy("borrowers", "book_id")
    # The place is made of the number of a part and the row in that part.
    placed = materialize(order.withColumn("place", F.monotonically_increasing_id()), "numbered-books")
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND(2**33 - 1)
    parts = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    starts = F.broadcast(parts.select("part", before.alias("start")))
    return placed.withColumn("part", part).join(starts, "part").select("book_id", "borrowers", (F.col("start") + row).cast("int").alias("number"))


def _closest_books(steps: list[tuple[int, int]], suggestions: int, least_borrowers: int) -> Callable[[pa.Table], pa.Table]:
    """Counts each book's shared borrowers with others and keeps the best links.

    ``steps`` holds each number of borrowers with the first book that has it.
    """
    first, sizes = np.array(steps, dtype="int64").reshape(-1, 2).T

    def closest(rows: pa.Table) -> pa.Table:
        others = rows["others"].combine_chunks()
        book = np.repeat(rows["number"].to_numpy().astype("int64"), others.value_lengths().to_numpy(zero_copy_only=False))
        pairs, shared = np.unique(book << 32 | others.flatten().to_numpy(), return_counts=True)
        book, other = pairs >> 32, pairs & (2**32 - 1)
        linked = (shared >= least_borrowers) & (book != other)
        book, other, shared = book[linked], other[linked], shared[linked]
        borrowers = lambda number: sizes[np.searchsorted(first, number, side="right") - 1]
        similarity = shared / (borrowers(book) + borrowers(other) - shared)
        # Books that tie in both have equally many borrowers, so their numbers follow their ids.
        order = np.lexsort((other, -shared, -similarity, book))
        book, other, shared = book[order], other[order], shared[order]
        best = np.arange(len(book)) - np.searchsorted(book, book) < suggestions
        return pa.table({"number": book[best].astype("int32"), "other": other[best].astype("int32"), "shared_borrowers": shared[best].astype("int64")})

    return closest


def also_borrowed(
    loans: DataFrame, catalog: DataFrame, suggestions: int = 5, least_borrowers: int = 2
) -> DataFrame:
    """For each book, the books most like it by who borrowed them.

    Two books are linked when at least ``least_borrowers`` people borrowed
    both; their similarity is the share of both books' borrowers who did. Ties
    go to more shared borrowers, then to the smaller id. Each book gets the lists of
    its readers' books, as short numbers, and one task counts and ranks all
    links of a group of books, so that links never leave it. Books with very many readers are
    counted by several tasks, and so are the books of an account with very many,
    such as a shared desk.
    """
    borrowed = loans.where(F.col("book_id").isNotNull()).groupBy("user_id").agg(F.collect_set("book_id").alias("books"))
    readers = materialize(borrowed.select(F.monotonically_increasing_id().alias("reader"), F.col("user_id").isNotNull().alias("known"), "books"), "readers")
    books = materialize(_numbered_books(readers, least_borrowers), "linkable-books")
    lists = (
        readers.where("known").select("reader", F.explode("books").alias("book_id"))
        .join(books, "book_id")
        .groupBy("reader")
        .agg(F.sort_array(F.collect_list("number")).alias("others"))
    )
    lists = materialize(lists.select("others"), "reader-lists")
    size = F.size("others").cast("long")
    groups = int((lists.agg(F.sum(size * size)).first()[0] or 0) / COMPARED_PAIRS) + 1
    parts = F.sequence(F.lit(0), F.floor((size - 1) / READER_BOOKS))
    dealt = lists.select("others", F.explode(F.transform(parts, lambda k: F.slice("others", (k * READER_BOOKS + 1).cast("int"), READER_BOOKS))).alias("own"))
    compared = dealt.repartition(groups, "own").select(F.explode("own").alias("number"), "others")

    # Books whose readers' lists are too long for one task; few can be.
    read = lists.select(F.explode("others").alias("number"), size.alias("size")).groupBy("number").agg(F.sum("size").alias("size"))
    popular = F.broadcast(materialize(read.where(F.col("size") > COMPARED_PAIRS).select("number"), "popular-books"))
    steps = books.groupBy("borrowers").agg(F.min("number").alias("first")).orderBy("first").select("first", "borrowers").collect()
    closest = _closest_books([tuple(s) for s in steps], suggestions, least_borrowers)
    few = (
        compared.join(popular, "number", "left_anti")
        .groupBy(F.pmod(F.hash("number"), F.lit(groups)).alias("group"))
        .applyInArrow(closest, "number int, other int, shared_borrowers long")
    )
    many = (
        compared.join(popular, "number", "left_semi")
        .select("number", F.explode("others").alias("other"))
        .where(F.col("number") != F.col("other"))
        .groupBy("number", "other")
        .agg(F.count(F.lit(1)).alias("shared_borrowers"))
        .where(F.col("shared_borrowers") >= least_borrowers)
    )
    either = F.col("borrowers") + F.col("also_borrowers") - F.col("shared_borrowers")
    links = (
        few.unionByName(many)
        .join(books, "number")
        .join(books.toDF("also_book_id", "also_borrowers", "other"), "other")
        .withColumn("similarity", F.col("shared_borrowers") / either)
    )
    best = Window.partitionBy("book_id").orderBy(F.desc("similarity"), F.desc("shared_borrowers"), "also_book_id")
    ranked = links.withColumn("suggestion_rank", F.row_number().over(best)).where(
        F.col("suggestion_rank") <= suggestions
    )
    titles = catalog.select(F.col("book_id").alias("also_book_id"), F.col("book_title").alias("also_title"))
    return ranked.join(titles, "also_book_id", "left").select(
        "book_id", "suggestion_rank", "also_book_id", "also_title", "shared_borrowers", "similarity"
    )
