"""Reading suggestions, restored exports and late risk at checkout."""

from __future__ import annotations

import pytest

from builders import D, loans_frame, policy_frame
from compare import assert_same_rows
from lendwise.operators import loans as ln
from lendwise.plans import circulation, feeds, risk
from lendwise.sources import export


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_suggestions_match_their_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(circulation.also_borrowed(spark, folder), folder, circulation.ALSO_BORROWED_SQL)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_restored_loans_are_the_exported_ones(spark, request, tables):
    folder = request.getfixturevalue(tables)
    restored = feeds.restore_loans_csv(spark, folder)
    assert restored.select("loan_id").distinct().count() == restored.count()
    assert_same_rows(restored.drop("loan_id"), folder, feeds.RESTORED_LOANS_SQL)


def test_restored_text_is_unchanged_and_ids_are_stable(spark, tmp_path):
    # Made-up fields with everything that a CSV file must quote.
    texts = [' a, "b" ', "two\nlines", "two\r\nlines", "back\\slash", "\\", '"', "Ünï", "#x", " ", "a\rb"]
    rows = [{"user_id": t, "book_category": t, "borrow_date": D(2024, 1, 2)} for t in [*texts, "same", "same"]]
    ids = []
    for k, order in enumerate((rows, rows[::-1])):
        export.write_loans_csv(loans_frame(spark, order), str(tmp_path / str(k)))
        back = export.restore_loans(export.read_loans_csv(spark, str(tmp_path / str(k)))).collect()
        assert sorted(r["user_id"] for r in back) == sorted([*texts, "same", "same"])
        assert all(r["user_id"] == r["book_category"] for r in back)
        ids.append({r["loan_id"] for r in back})
    assert ids[0] == ids[1] and len(ids[0]) == len(rows)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_checkout_history_matches_its_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    scored = risk.late_risk_at_checkout(spark, folder)
    assert_same_rows(scored.drop("late_probability"), folder, risk.CHECKOUT_HISTORY_SQL)
    assert scored.where("late_probability NOT BETWEEN 0 AND 1").isEmpty()


def test_history_counts_only_what_was_known_that_day(spark):
    rows = [
        {"loan_id": "a", "borrow_date": D(2024, 1, 1), "return_date": D(2024, 2, 1)},  # due 15 January
        {"loan_id": "b", "borrow_date": D(2024, 1, 15)},
        {"loan_id": "c", "borrow_date": D(2024, 1, 16)},
        {"loan_id": "d", "borrow_date": D(2024, 1, 16), "user_id": "u2"},
    ]
    found = ln.borrower_history(loans_frame(spark, rows), policy_frame(spark)).collect()
    assert sorted(map(tuple, found)) == [("a", 0, 0), ("b", 1, 0), ("c", 2, 1), ("d", 0, 0)]
