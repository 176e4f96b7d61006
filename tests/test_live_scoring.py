"""Live scores of new checkouts, and reading suggestions for desks with very busy accounts."""

from __future__ import annotations

import math
import os

import pytest

from builders import D, books_frame, loans_frame
from compare import assert_same_rows
from lendwise.operators import catalog as cat
from lendwise.operators import classifier as clf
from lendwise.operators import usage
from lendwise.plans import streams
from lendwise.session import materialize
from lendwise.sources.tables import read_loan_updates, read_loans, read_policy
from lendwise.streaming import ingest, scoring


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_live_history_matches_its_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    scored = streams.score_checkouts_live(spark, folder)
    assert_same_rows(scored.drop("late_probability"), folder, streams.LIVE_CHECKOUT_HISTORY_SQL)


def test_scores_survive_a_stop_late_checkouts_and_a_repeated_batch(spark, small_tables, tmp_path):
    """Later records arrive before the checkouts; probabilities are recomputed by hand from the saved weights."""
    updates, policy = read_loan_updates(spark, small_tables), read_policy(spark, small_tables)
    model_dir, feed, out = str(tmp_path / "model"), str(tmp_path / "feed"), str(tmp_path / "out")
    scoring.prepare_scoring(read_loans(spark, small_tables), policy, model_dir)
    for arrival in (updates.where("return_date is not null"), updates.where("return_date is null")):
        arrival.write.mode("append").parquet(feed)
        scoring.start_scoring_stream(spark, feed, model_dir, out, str(tmp_path / "cp"), interval=None).awaitTermination()
    assert len([f for f in os.listdir(f"{out}/scores") if f.startswith("batch_id=")]) == 2
    scores = {r["loan_id"]: r for r in scoring.read_scores(spark, out).collect()}

    model = clf.load_model(spark, f"{model_dir}/model")
    weights = dict(zip(model.encoding.names, model.coefficients, strict=True))
    roles = {r["user_role"] for r in policy.collect()}
    first = {}
    for r in updates.orderBy("updated_at").collect():
        first.setdefault(r["loan_id"], r)
    assert scores.keys() == first.keys()
    for loan_id, r in first.items():
        got = scores[loan_id]
        if r["user_role"] not in roles:
            assert got["late_probability"] is None
            continue
        margin = model.intercept + weights["reservation"] * r["reservation_status"]
        margin += weights["prior_loans"] * got["prior_loans"] + weights["prior_late"] * got["prior_late"]
        margin += weights.get(f"user_role={r['user_role']}", 0) + weights.get(f"book_category={r['book_category']}", 0)
        assert math.isclose(got["late_probability"], 1 / (1 + math.exp(-margin)), rel_tol=1e-9)

    again = spark.read.parquet(f"{out}/scores").where("batch_id = 1").drop("batch_id")
    ingest.write_batch_partition(spark.createDataFrame(again.collect(), again.schema), 1, f"{out}/scores")
    assert {r["loan_id"]: r for r in scoring.read_scores(spark, out).collect()} == scores


def test_preparing_scores_keeps_no_ids_of_loans_or_books(spark, small_tables, tmp_path, monkeypatch):
    """The model needs none of them, and they make up most of a stored loan."""
    stored = []
    monkeypatch.setattr(scoring, "materialize", lambda df, job: stored.extend(df.columns) or materialize(df, job))
    scoring.prepare_scoring(read_loans(spark, small_tables), read_policy(spark, small_tables), str(tmp_path / "model"))
    assert "prior_late" in stored and not {"loan_id", "book_id"} & set(stored)


def test_saved_model_is_read_back_unchanged(spark, tmp_path):
    encoding = clf.Encoding({"user_role": ["staff"], "book_category": []}, False, ("prior_loans",))
    for k, model in enumerate((clf.LateModel(encoding, 0.1, [1.5, -2.0, 0.0], 7), clf.LateModel(encoding, None, [None] * 3, 0))):
        clf.save_model(spark, model, str(tmp_path / str(k)))
        assert clf.load_model(spark, str(tmp_path / str(k))) == model


def test_books_of_a_busy_account_are_compared_in_parts(spark, monkeypatch):
    """A shared desk account with 40 books gives the same links however its books are dealt."""
    rows = [{"user_id": u, "book_id": f"b{k:02d}", "borrow_date": D(2024, 1, 1)} for u, step in (("desk", 1), ("a", 3), ("b", 5)) for k in range(0, 40, step)]
    loans, catalog = loans_frame(spark, rows), cat.dedupe_catalog(books_frame(spark, [{"book_id": "b00", "book_title": "T"}]))
    whole = sorted(map(tuple, usage.also_borrowed(loans, catalog).fillna("").collect()))
    monkeypatch.setattr(usage, "READER_BOOKS", 6)
    assert sorted(map(tuple, usage.also_borrowed(loans, catalog).fillna("").collect())) == whole
    pairs = [(x, y) for x in range(0, 40) for y in range(0, 40) if x != y and (x % 3 == y % 3 == 0 or x % 5 == y % 5 == 0)]
    assert {(r[0], r[2]) for r in whole} <= {(f"b{x:02d}", f"b{y:02d}") for x, y in pairs} and whole
