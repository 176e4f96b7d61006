"""Property tests on randomly generated small loan tables (all rows made up)."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lendwise.operators import catalog as cat
from lendwise.operators import loans as ln
from lendwise.operators import series as ser

from builders import books_frame, loans_frame, policy_frame

START = datetime.date(2024, 1, 1)

loan_rows = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=60),  # borrow day offset
        st.one_of(st.none(), st.integers(min_value=-3, max_value=40)),  # days kept
        st.sampled_from(["b1", "b2", "b3", None]),
        st.sampled_from(["student", "faculty", "staff", "guest", None]),
        st.integers(min_value=1, max_value=3),  # copies of the row
    ),
    min_size=1,
    max_size=25,
)


def _frame(spark, rows):
    out = []
    for i, (offset, kept, book, role, copies) in enumerate(rows):
        borrow = START + datetime.timedelta(days=offset)
        ret = None if kept is None else borrow + datetime.timedelta(days=kept)
        for _ in range(copies):
            out.append(
                {"loan_id": f"p{i}", "book_id": book, "user_role": role,
                 "borrow_date": borrow, "return_date": ret}
            )
    return loans_frame(spark, out)


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=loan_rows)
def test_flows_count_every_distinct_loan_once(spark, rows):
    loans = ln.distinct_loans(_frame(spark, rows))
    totals = ser.daily_flows(loans).groupBy().sum("checkouts", "returns").first()
    assert totals[0] == len(rows)
    assert totals[1] == sum(1 for r in rows if r[1] is not None)


@SETTINGS
@given(rows=loan_rows, copies=st.integers(min_value=0, max_value=6))
def test_availability_stays_within_zero_and_capacity(spark, rows, copies):
    loans = ln.distinct_loans(_frame(spark, rows))
    books = books_frame(spark, [{"book_id": "b1", "book_title": "T", "total_copies": copies}])
    series = ser.availability_series(loans, cat.dedupe_catalog(books)).collect()
    assert all(0 <= r["available_books"] <= copies for r in series)
    days = [r["date"] for r in series]
    assert len(days) == len(set(days)) == (max(days) - min(days)).days + 1


@SETTINGS
@given(rows=loan_rows, low=st.integers(min_value=0, max_value=30), extra=st.integers(min_value=0, max_value=30))
def test_higher_threshold_never_adds_a_lost_loan(spark, rows, low, extra):
    loans = ln.distinct_loans(_frame(spark, rows))
    policy = policy_frame(spark)
    as_of = START + datetime.timedelta(days=90)
    strict = {r["loan_id"] for r in ln.lost_loans(loans, policy, as_of, low + extra).collect()}
    loose = {r["loan_id"] for r in ln.lost_loans(loans, policy, as_of, low).collect()}
    assert strict <= loose
