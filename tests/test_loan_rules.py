"""Due-date, lost-loan and policy boundaries on hand-worked loans (made up for the tests)."""

from __future__ import annotations

import datetime

from lendwise.operators import loans as ln

from builders import D, loans_frame, policy_frame

AS_OF = datetime.date(2026, 4, 13)

# loan_id, role, borrow, return, days_borrowed, overdue_flag, days_since_due, lost
CASES = [
    ("e01", "student", D(2026, 3, 30), None, 14, 0, 0, False),
    ("e02", "student", D(2026, 3, 29), None, 15, 1, 1, False),
    ("e03", "student", D(2026, 3, 16), None, 28, 1, 14, False),
    ("e04", "student", D(2026, 3, 15), None, 29, 1, 15, True),
    ("e05", "faculty", D(2026, 3, 9), None, 35, 1, 14, False),
    ("e06", "faculty", D(2026, 3, 8), None, 36, 1, 15, True),
    ("e07", "staff", D(2026, 3, 20), None, 24, 1, 14, False),
    ("e08", "staff", D(2026, 3, 19), None, 25, 1, 15, True),
    ("e09", "staff", D(2025, 1, 1), D(2025, 3, 1), 59, 1, 49, False),
    ("e10", "student", D(2026, 4, 10), D(2026, 4, 27), 17, 1, 3, False),
    ("e11", "guest", D(2025, 1, 1), None, 467, None, None, False),
]


def _loans(spark):
    return loans_frame(
        spark,
        [
            {
                "loan_id": c[0],
                "user_role": c[1],
                "borrow_date": c[2],
                "return_date": c[3],
                "reservation_status": True,
                "overdue_status": 1,
            }
            for c in CASES
        ],
    )


def test_overdue_flag_boundaries(spark):
    got = {
        r["loan_id"]: r["overdue_flag"]
        for r in ln.flag_overdue(_loans(spark), policy_frame(spark), AS_OF).collect()
    }
    assert got == {c[0]: c[5] for c in CASES}


def test_violation_features_boundaries(spark):
    rows = ln.violation_features(_loans(spark), policy_frame(spark), AS_OF).collect()
    got = {r["loan_id"]: (r["days_borrowed"], r["days_since_due"]) for r in rows}
    assert got == {c[0]: (c[4], c[6]) for c in CASES}


def test_lost_loans_boundaries(spark):
    lost = ln.lost_loans(_loans(spark), policy_frame(spark), AS_OF, 14)
    assert sorted(r["loan_id"] for r in lost.collect()) == sorted(c[0] for c in CASES if c[7])


def test_role_matching_is_exact(spark):
    # Made-up roles differing only in case or white space.
    loans = loans_frame(
        spark,
        [{"user_role": r, "borrow_date": D(2026, 1, 1)} for r in ["student", "Student", " student", None]],
    )
    got = [r["expected_days"] for r in ln.apply_policy(loans, policy_frame(spark)).orderBy("loan_id").collect()]
    assert got == [14, None, None, None]


def test_threshold_sweep_matches_direct_counts_and_never_rises(spark, small_tables):
    from lendwise.sources.tables import read_loans, read_policy

    loans = ln.distinct_loans(read_loans(spark, small_tables))
    policy = read_policy(spark, small_tables)
    sweep = {r["threshold_days"]: r["lost_loans"] for r in ln.lost_loans_threshold_sweep(loans, policy).collect()}
    assert sorted(sweep) == list(range(7, 46))
    for t in (7, 14, 30, 45):
        assert sweep[t] == ln.lost_loans(loans, policy, threshold_days=t).count()
    values = [sweep[t] for t in range(7, 46)]
    assert all(a >= b for a, b in zip(values, values[1:]))


def test_repeated_rows_count_once(spark):
    rows = [{"loan_id": "x1", "borrow_date": D(2026, 1, 1)}] * 3 + [
        {"loan_id": "x2", "borrow_date": D(2026, 1, 2)}
    ]
    assert ln.distinct_loans(loans_frame(spark, rows)).count() == 2


def test_copies_are_dropped_after_the_shuffle_only(spark, small_tables):
    from lendwise.sources.tables import read_loans

    loans = ln.distinct_loans(read_loans(spark, small_tables))
    plan = loans._jdf.queryExecution().executedPlan().toString()
    # The plan lists the last step first. No task sorts or groups the rows it has just read.
    assert plan.count("Exchange") == 1
    assert "Aggregate" in plan.split("Exchange")[0]
    assert "Aggregate" not in plan.split("Exchange")[1] and "Sort" not in plan.split("Exchange")[1]
