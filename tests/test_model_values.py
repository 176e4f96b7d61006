"""Values of the forecasts, scoreboards and risk lists, solved anew in NumPy or by hand."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import D
from lendwise.functions.text import risk_label
from lendwise.operators import classifier as clf
from lendwise.operators import holt_winters as hw
from lendwise.plans import forecasting, planning, risk


def _r2(actual, predicted):
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


@pytest.fixture(scope="module")
def compared(spark, small_tables):
    return forecasting.compare_availability(spark, small_tables).orderBy("date").toPandas()


def test_linear_availability_matches_numpy(spark, small_tables, compared):
    split = forecasting._availability_split(spark, small_tables).orderBy("date").toPandas()
    x = np.column_stack([np.ones(len(split)), *[split[c] for c in ("time_idx", "dow", "month", "checkouts", "returns")]]).astype(float)
    cut = len(split) * 4 // 5
    beta = np.linalg.lstsq(x[:cut], split["available_books"][:cut].to_numpy(float), rcond=None)[0]
    np.testing.assert_allclose(compared["pred_linear"], x[cut:] @ beta, atol=1e-6)
    assert list(compared["available_books"]) == list(split["available_books"][cut:])


def test_comparison_and_scoreboard_agree_with_each_forecast(spark, small_tables, compared):
    alone = forecasting.forecast_availability_holt_winters(spark, small_tables).orderBy("date").toPandas()
    np.testing.assert_allclose(compared["pred_holt_winters"], alone["pred_holt_winters"])
    tree = forecasting.forecast_availability_tree(spark, small_tables).orderBy("date").toPandas()
    np.testing.assert_allclose(compared["pred_tree"], tree["pred_tree"])
    board = {r["model"]: r for r in forecasting.model_scoreboard(spark, small_tables).collect()}
    demand = forecasting.forecast_demand(spark, small_tables).toPandas()
    pairs = {
        "Demand Linear Regression": (demand["actual_demand"], demand["predicted_demand"]),
        "Availability Linear Regression": (compared["available_books"], compared["pred_linear"]),
        "Availability Holt-Winters": (compared["available_books"], compared["pred_holt_winters"]),
        "Availability Decision Tree Regressor": (compared["available_books"], compared["pred_tree"]),
    }
    assert board.keys() == pairs.keys()
    for model, (actual, predicted) in pairs.items():
        assert board[model]["mae"] == pytest.approx(np.abs(actual - predicted).mean())
        assert board[model]["r2"] == pytest.approx(_r2(actual, predicted))


def test_riskiest_loans_and_accuracy_follow_from_the_coefficients(spark, small_tables):
    run = risk._run(spark, small_tables, D(2026, 4, 13))
    weights = dict(zip(run.model.encoding.names, run.model.coefficients))

    def margin(r):
        if r["expected_days"] is None or r["reservation"] is None:
            return None
        own = {f"user_role={r['user_role']}", f"book_category={r['book_category']}"}
        numeric = sum(weights[c] * r[c] for c in ("days_borrowed", "days_since_due", "reservation"))
        return run.model.intercept + numeric + sum(w for name, w in weights.items() if name in own)

    loans = {r["loan_id"]: margin(r) for r in run.features.where("return_date is null").collect()}
    ranked = sorted(loans, key=lambda i: (loans[i] is None, -(loans[i] or 0), i))
    top = risk.top_late_risks(spark, small_tables).collect()
    chances = {r["loan_id"]: r["late_probability"] for r in top}
    assert set(chances) == set(ranked[:20])
    for loan, chance in chances.items():
        assert chance == pytest.approx(1 / (1 + math.exp(-loans[loan])))
    test = run.test.collect()
    right = sum((margin(r) > 0) == bool(r["violation_label"]) for r in test)
    accuracy = risk.classifier_accuracy(spark, small_tables).first()
    assert (accuracy["test_rows"], accuracy["accuracy"]) == (len(test), pytest.approx(right / len(test)))


def test_label_of_a_risk(spark):
    rows = [("A very long title of an invented book", "student"), ("Été", "éa"), (None, "staff"), ("Short", None)]
    labels = spark.createDataFrame(rows, "title string, role string").select(risk_label(F.col("title"), F.col("role")))
    assert [r[0] for r in labels.collect()] == ["A very long title of a | S", "Été | É", None, None]


def test_too_many_levels_are_refused(spark, monkeypatch):
    monkeypatch.setattr(clf, "MAX_LEVELS", 5)
    train = lambda n: spark.createDataFrame([("student", f"category {k % n}") for k in range(40)] + [(None, None)], "user_role string, book_category string")
    assert len(clf.learn_encoding(train(5)).levels["book_category"]) == 5
    with pytest.raises(ValueError, match="book_category has more than 5 levels"):
        clf.learn_encoding(train(6))


def _errors(y, params, start):
    """Summed squared one-step errors, step by step as the model is stated."""
    alpha, beta, gamma = params
    level, trend, *season = start
    total = 0.0
    for t, value in enumerate(y):
        old = season[t % 7]
        total += (value - level - trend - old) ** 2
        before = level
        level = alpha * (value - old) + (1 - alpha) * (before + trend)
        season[t % 7] = gamma * (value - before - trend) + (1 - gamma) * old
        trend = beta * (level - before) + (1 - beta) * trend
    return total


def test_no_other_parameters_or_start_fit_better():
    # Invented series: a wandering level with a weekly pattern.
    pick = np.random.default_rng(3)
    y = 300 + np.cumsum(pick.normal(size=150)) * 3 + 9 * np.sin(np.arange(150)) + np.tile([4, 0, 0, 1, 0, 9, 2], 22)[:150]
    model = hw.fit_holt_winters(y)
    for _ in range(150):
        params = np.clip(np.array(model.params) + pick.normal(size=3) * pick.choice([0.01, 0.3]), 0, 1)
        level = y[:7].mean() + pick.normal() * 3
        start = [level, pick.normal() * 0.3, *(y[:7] - level)]
        assert _errors(y, params, start) >= model.squared_error
    assert hw._squared_errors(y, 7, np.array([model.params]))[0] == pytest.approx(model.squared_error)


def test_forecast_ahead_carries_the_last_value_on(spark):
    day = datetime.date(2026, 3, 1)
    rows = [("art", day + datetime.timedelta(k), 10 + 2 * k) for k in range(30)] + [("new", day + datetime.timedelta(25), 3)]
    series = spark.createDataFrame(rows, "k string, date date, y long")
    found = hw.forecast_ahead(series, ("k",), "y", day + datetime.timedelta(30), 4).orderBy("k", "date").collect()
    assert [r["predicted_available"] for r in found[:4]] == pytest.approx([70, 72, 74, 76])
    assert found[0]["fit_error"] == pytest.approx(0, abs=1e-6)
    later = hw.forecast_ahead(series, ("k",), "y", day + datetime.timedelta(60), 2).where("k = 'art'").collect()
    assert all(abs(r["predicted_available"] - 68) < 15 for r in later)
    assert [r["predicted_available"] for r in found[4:]] == [None] * 4


def test_availability_ahead_has_a_row_per_category_and_day(spark, small_tables):
    found = planning.availability_forecast_ahead(spark, small_tables).toPandas()
    assert (found.groupby("book_category").size() == 28).all() and found["date"].min() == D(2026, 4, 13)
