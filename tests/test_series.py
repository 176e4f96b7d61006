"""Calendars, flows, availability floors and usage reports on hand-worked data."""

from __future__ import annotations

from lendwise.operators import catalog as cat
from lendwise.operators import series as ser
from lendwise.operators import usage

from builders import D, books_frame, loans_frame


def test_availability_floor_applies_per_day_not_per_step(spark):
    # One made-up book with 2 copies and three loans.
    books = books_frame(spark, [{"book_id": "b1", "book_title": "T", "total_copies": 2}])
    loans = loans_frame(
        spark,
        [
            {"book_id": "b1", "borrow_date": D(2024, 2, 27), "return_date": D(2024, 3, 1)},
            {"book_id": "b1", "borrow_date": D(2024, 2, 27)},
            {"book_id": "b1", "borrow_date": D(2024, 2, 28), "return_date": D(2024, 3, 2)},
        ],
    )
    rows = ser.availability_series(loans, cat.dedupe_catalog(books)).orderBy("date").collect()
    got = [(r["date"], r["checkouts"], r["returns"], r["available_books"]) for r in rows]
    assert got == [
        (D(2024, 2, 27), 2, 0, 0),
        (D(2024, 2, 28), 1, 0, 0),
        (D(2024, 2, 29), 0, 0, 0),
        (D(2024, 3, 1), 0, 1, 0),
        (D(2024, 3, 2), 0, 1, 1),
    ]


def test_monthly_demand_zero_fills_inner_months(spark):
    loans = loans_frame(spark, [{"borrow_date": D(2024, 1, 31)}, {"borrow_date": D(2024, 3, 1)}])
    rows = ser.monthly_demand(loans).orderBy("borrow_date").collect()
    assert [(r["borrow_date"], r["actual_demand"], r["time_idx"]) for r in rows] == [
        (D(2024, 1, 1), 1, 0),
        (D(2024, 2, 1), 0, 1),
        (D(2024, 3, 1), 1, 2),
    ]


def test_hourly_usage_has_thirteen_zero_filled_hours(spark):
    loans = loans_frame(
        spark, [{"borrow_date": D(2024, 1, 1), "checkout_hour": h} for h in (7, 8, 8, 20, 21, None)]
    )
    got = {r["checkout_hour"]: r["loans"] for r in usage.hourly_usage(loans).collect()}
    assert sorted(got) == list(range(8, 21))
    assert got[8] == 2 and got[20] == 1 and sum(got.values()) == 3


def test_top_titles_merge_shared_titles_and_drop_null_titles(spark):
    books = books_frame(
        spark,
        [
            {"book_id": "b1", "book_title": "Same"},
            {"book_id": "b2", "book_title": "Same"},
            {"book_id": "b3", "book_title": None},
        ],
    )
    loans = loans_frame(
        spark, [{"book_id": b, "borrow_date": D(2024, 1, 1)} for b in ("b1", "b2", "b3", "b9")]
    )
    rows = usage.top_titles(loans, cat.dedupe_catalog(books)).collect()
    assert [(r["book_title"], r["loans"]) for r in rows] == [("Same", 2)]


def test_chronological_split_of_76_periods(spark):
    loans = loans_frame(
        spark,
        [{"borrow_date": D(2020 + m // 12, m % 12 + 1, 1)} for m in range(76)],
    )
    split = ser.chronological_split(ser.monthly_demand(loans))
    counts = {r["is_train"]: r["count"] for r in split.groupBy("is_train").count().collect()}
    assert counts == {True: 60, False: 16}


def test_stockout_days_count_days_between_events(spark):
    # A made-up book with one copy: out from 1 to 4 Jan, back on the shelf from 5 Jan.
    books = books_frame(spark, [{"book_id": "b1", "book_title": "T", "total_copies": 1}])
    loans = loans_frame(
        spark,
        [
            {"book_id": "b1", "borrow_date": D(2024, 1, 1), "return_date": D(2024, 1, 5)},
            {"book_id": "b1", "borrow_date": D(2024, 1, 8), "return_date": D(2024, 1, 9)},
            {"book_id": "b2", "borrow_date": D(2024, 1, 1)},
        ],
    )
    series = ser.availability_by_book(loans, cat.dedupe_catalog(books))
    got = {r["book_id"]: (r["active_days"], r["stockout_days"]) for r in ser.stockout_days_by_book(series).collect()}
    # b1: 9 active days, out on 1-4 and 8 Jan; b2 has no catalog entry, so every day is a stock-out.
    assert got == {"b1": (9, 5), "b2": (1, 1)}


def test_dedupe_catalog_keeps_earliest_listing(spark):
    import datetime

    books = books_frame(
        spark,
        [
            {"book_id": "b1", "book_title": "late", "listed_at": datetime.datetime(2020, 1, 2)},
            {"book_id": "b1", "book_title": "early", "listed_at": datetime.datetime(2020, 1, 1)},
            {"book_id": "b1", "book_title": "early", "listed_at": datetime.datetime(2020, 1, 1)},
        ],
    )
    assert [r["book_title"] for r in cat.dedupe_catalog(books).collect()] == ["early"]


def test_backfill_takes_category_of_earliest_loan(spark):
    books = books_frame(spark, [{"book_id": "b1", "book_title": "T", "total_copies": 3}])
    loans = loans_frame(
        spark,
        [
            {"loan_id": "2", "book_id": "abcdefgh-1", "borrow_date": D(2024, 1, 1), "book_category": "science"},
            {"loan_id": "1", "book_id": "abcdefgh-1", "borrow_date": D(2024, 1, 1), "book_category": "art"},
            {"loan_id": "3", "book_id": "abcdefgh-1", "borrow_date": D(2023, 1, 1), "book_category": None},
            {"loan_id": "4", "book_id": "b1", "borrow_date": D(2024, 1, 1)},
        ],
    )
    rows = cat.backfill_catalog(books, loans).where("backfilled").collect()
    assert [(r["book_id"], r["book_title"], r["book_category"], r["total_copies"]) for r in rows] == [
        ("abcdefgh-1", "Reference Book abcdefgh", None, 2)
    ]
