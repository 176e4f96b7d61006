"""Raw-feed validation, CSV export round trip and approximate summaries."""

from __future__ import annotations

import datetime
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from lendwise.operators import approx
from lendwise.operators import catalog as cat
from lendwise.operators import loans as ln
from lendwise.operators import usage
from lendwise.sources import export, records
from lendwise.sources.tables import LOAN_RECORDS_SCHEMA, read_books, read_loans, read_policy

from builders import D


def _records(spark, rows):
    base = ("u1", "b1", "01-03-2023", "", "TRUE", "0", "student", "art")
    full = []
    for i, row in enumerate(rows):
        values = dict(zip(
            ["user_id", "book_id", "borrow_date", "return_date", "reservation_status",
             "overdue_status", "user_role", "book_category"], base))
        values.update(row)
        full.append((i + 1, *[values[c] for c in [f.name for f in LOAN_RECORDS_SCHEMA.fields][1:]]))
    return spark.createDataFrame(full, LOAN_RECORDS_SCHEMA)


def test_day_first_dates_and_first_failing_field(spark):
    # Made-up raw records covering each rule.
    df = _records(
        spark,
        [
            {"borrow_date": "01-03-2023"},
            {"borrow_date": "1-3-2023"},
            {"borrow_date": " 05-06-2022"},
            {"borrow_date": ""},
            {"borrow_date": "31-02-2023"},
            {"borrow_date": "29-02-2025"},
            {"borrow_date": "2023-03-14"},
            {"borrow_date": "5-6-22"},
            {"return_date": "13/03/2023"},
            {"reservation_status": "yes"},
            {"reservation_status": " false "},
            {"overdue_status": "2"},
            {"overdue_status": " 1"},
            {"borrow_date": "", "overdue_status": "2"},
            {"user_role": "", "book_id": ""},
        ],
    )
    good, bad = records.ingest_loan_records(df)
    got = {r["record_id"]: r for r in good.collect()}
    reasons = {r["record_id"]: r["reason"] for r in bad.collect()}
    assert got[1]["borrow_date"] == D(2023, 3, 1) and got[2]["borrow_date"] == D(2023, 3, 1)
    assert got[3]["borrow_date"] == D(2022, 6, 5)
    assert got[11]["reservation_status"] is False and got[13]["overdue_status"] == 1
    assert got[15]["user_role"] is None and got[15]["book_id"] is None
    assert reasons == {
        4: "borrow_date",
        5: "borrow_date",
        6: "borrow_date",
        7: "borrow_date",
        8: "borrow_date",
        9: "return_date",
        10: "reservation_status",
        12: "overdue_status",
        14: "borrow_date",
    }
    assert len(got) + len(reasons) == df.count()


def test_export_round_trips_through_ingestion(spark, odd_tables):
    loans = ln.distinct_loans(read_loans(spark, odd_tables))
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "loans_csv")
    export.write_loans_csv(loans, path)
    text = export.read_loans_csv(spark, path)
    assert text.count() == loans.count()
    # Reading the file with the raw-feed rules gives back every complete row.
    as_records = text.withColumn("record_id", F.monotonically_increasing_id()).select(
        *[f.name for f in LOAN_RECORDS_SCHEMA.fields]
    )
    parsed, _ = records.ingest_loan_records(as_records)
    cols = ["user_id", "book_id", "borrow_date", "return_date", "reservation_status",
            "overdue_status", "user_role", "book_category"]
    complete = loans.dropna(subset=[c for c in cols if c != "return_date"])
    # Roles and categories keep their white space exactly.
    written = Counter(tuple(r) for r in complete.select(*cols).collect())
    read_back = Counter(tuple(r) for r in parsed.select(*cols).collect())
    assert not written - read_back
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, files[0]), encoding="utf-8") as handle:
        assert handle.readline().strip() == ",".join(cols)


def test_approx_quantiles_are_within_the_rank_error(spark, medium_tables):
    loans = ln.distinct_loans(read_loans(spark, medium_tables))
    policy = read_policy(spark, medium_tables)
    got = approx.approx_open_loan_age_quantiles(loans, policy).collect()
    ages = {}
    for r in ln.aged_open_loans(loans, policy).where("expected_days IS NOT NULL").collect():
        ages.setdefault(r["user_role"], []).append(r["borrow_age"])
    assert {r["user_role"] for r in got} == set(ages)
    for r in got:
        values = sorted(ages[r["user_role"]])
        n = len(values)
        target = -(-r["q"] * n // 1)
        positions = [i + 1 for i, v in enumerate(values) if v == r["borrow_age"]]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_approx_distinct_borrowers_within_five_percent(spark, medium_tables):
    loans = read_loans(spark, medium_tables)
    got = {r["borrow_date"]: r["borrowers"] for r in approx.approx_distinct_borrowers_by_month(loans).collect()}
    path = os.path.join(medium_tables, "loans.parquet")
    exact = dict(
        duckdb.sql(
            f"SELECT CAST(date_trunc('month', borrow_date) AS DATE), count(DISTINCT user_id) "
            f"FROM read_parquet('{path}') GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_top_titles_equals_exact_counts(spark, odd_tables):
    loans = read_loans(spark, odd_tables)
    catalog = cat.dedupe_catalog(read_books(spark, odd_tables))
    a = [tuple(r) for r in approx.approx_top_titles(loans, catalog).collect()]
    b = [tuple(r) for r in usage.top_titles(ln.distinct_loans(loans), catalog).collect()]
    assert a == b


@pytest.mark.parametrize("day", [datetime.date(2020, 2, 29), datetime.date(2024, 12, 31)])
def test_export_dates_have_leading_zeros(spark, day):
    from builders import loans_frame

    text = export.export_rows(loans_frame(spark, [{"borrow_date": day, "reservation_status": True}])).first()
    assert text["borrow_date"] == day.strftime("%d-%m-%Y") and text["reservation_status"] == "TRUE"
    assert text["return_date"] is None
