"""Month-end backlog, overdue notices and the calibration of late risks."""

from __future__ import annotations

import math

from builders import D, books_frame, loans_frame, policy_frame
from compare import assert_same_rows
from lendwise.operators import loans as ln
from lendwise.plans import circulation, risk


def test_backlog_matches_its_sql(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        assert_same_rows(
            circulation.loan_backlog_by_month(spark, tables), tables, circulation.LOAN_BACKLOG_BY_MONTH_SQL
        )


def test_notices_list_the_longest_overdue_first(spark):
    rows = [
        {"book_id": "b1", "borrow_date": D(2026, 3, 1)},  # due 15 March
        {"book_id": "b9", "borrow_date": D(2026, 2, 1)},  # due 15 February, not in the catalog
        {"book_id": "b1", "borrow_date": D(2026, 3, 30)},  # due on the report day
        {"book_id": "b1", "borrow_date": D(2026, 1, 1), "return_date": D(2026, 3, 1)},
        {"book_id": "b1", "borrow_date": D(2026, 1, 1), "user_role": "guest"},
    ]
    books = books_frame(spark, [{"book_id": "b1", "book_title": "Tides"}])
    found = ln.overdue_notices(loans_frame(spark, rows), books, policy_frame(spark), D(2026, 4, 13)).collect()
    assert [(r["user_id"], r["overdue_loans"]) for r in found] == [("u1", 2)]
    assert [tuple(x) for x in found[0]["notice_lines"]] == [
        ("L0001", None, D(2026, 2, 15), 57),
        ("L0000", "Tides", D(2026, 3, 15), 29),
    ]


def test_calibration_covers_the_hold_out(spark, small_tables):
    bands = sorted(risk.late_risk_calibration(spark, small_tables).collect())
    assert [r["band"] for r in bands] == list(range(1, 11))
    eligible = risk.stratified_split(spark, small_tables)
    assert sum(r["loans"] for r in bands) == math.ceil(eligible.count() / 4)
    late = eligible.where("is_test and violation_label = 1").count()
    assert sum(r["late_loans"] for r in bands) == late
    for r in bands:
        if r["loans"]:
            assert (r["band"] - 1) / 10 <= r["mean_probability"] <= r["band"] / 10
            assert r["late_share"] == r["late_loans"] / r["loans"]
