"""Model fits against independent NumPy solutions and noise-free series."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwise.operators import classifier as clf
from lendwise.operators import forecast as fc
from lendwise.operators import holt_winters as hw
from lendwise.operators import linear
from lendwise.operators import metrics as mt
from lendwise.operators import series as ser
from lendwise.operators import split as sp
from lendwise.sources.tables import read_loans, read_policy

from builders import D, loans_frame


def _series_frame(spark, values, start=D(2020, 1, 1), keys=None):
    rows = []
    n = len(values)
    for i, v in enumerate(values):
        rows.append(
            (keys or "all", start + datetime.timedelta(days=i), i, n, float(v))
        )
    return spark.createDataFrame(rows, "k string, date date, time_idx int, n_periods int, y double")


def test_least_squares_matches_numpy_lstsq(spark, medium_tables):
    loans = read_loans(spark, medium_tables).dropDuplicates(["loan_id"])
    backtest = fc.forecast_demand(ser.monthly_demand(loans)).orderBy("borrow_date").collect()
    monthly = ser.demand_features(ser.monthly_demand(loans)).orderBy("borrow_date").collect()
    n = len(monthly)
    cut = int(np.floor(n * 0.8))
    x = np.array([[1.0, r["time_idx"], r["month_sin"], r["month_cos"]] for r in monthly])
    y = np.array([float(r["actual_demand"]) for r in monthly])
    beta = np.linalg.lstsq(x[:cut], y[:cut], rcond=None)[0]
    expected = x[cut:] @ beta
    got = np.array([r["predicted_demand"] for r in backtest])
    assert len(got) == n - cut
    np.testing.assert_allclose(got, expected, rtol=1e-8, atol=1e-6)


def test_least_squares_picks_least_norm_fit_when_rank_deficient():
    # Two collinear features: any split of the slope fits; the least-norm one halves it.
    n = 5
    x = np.column_stack([np.arange(n), np.arange(n)]).astype(float)
    y = 3.0 + 2.0 * np.arange(n)
    b0, w = linear.solve_min_norm(
        float(n), x.sum(axis=0), float(y.sum()), (x.T @ x).ravel(), x.T @ y
    )
    assert b0 == pytest.approx(3.0)
    np.testing.assert_allclose(w, [1.0, 1.0], atol=1e-9)


def test_keyed_least_squares_without_training_rows_gives_null(spark):
    loans = loans_frame(
        spark,
        [{"book_id": "b1", "borrow_date": D(2024, 1, 1)}]
        + [{"book_id": "b2", "borrow_date": D(2024, m, 1)} for m in range(1, 11)],
    )
    rows = fc.forecast_demand(ser.monthly_demand(loans, ("book_id",)), ("book_id",)).collect()
    b1 = [r for r in rows if r["book_id"] == "b1"]
    b2 = [r for r in rows if r["book_id"] == "b2"]
    assert len(b1) == 1 and b1[0]["predicted_demand"] is None
    assert len(b2) == 2 and all(r["predicted_demand"] == pytest.approx(1.0) for r in b2)


def test_linear_trend_is_reproduced(spark):
    loans = loans_frame(
        spark,
        [
            {"borrow_date": D(2020 + m // 12, m % 12 + 1, 1)}
            for m in range(60)
            for _ in range(100 + 2 * m)
        ],
    )
    backtest = fc.forecast_demand(ser.monthly_demand(loans))
    metrics = mt.regression_metrics(backtest, "actual_demand", "predicted_demand").first()
    assert metrics["rows"] == 12
    assert metrics["mae"] == pytest.approx(0.0, abs=1e-6)
    assert metrics["r2"] == pytest.approx(1.0)


def test_holt_winters_reproduces_noise_free_trend_and_season():
    week = [3, 1, 0, -1, -3, -2, 2]
    y = np.array([50 + 0.5 * t + week[t % 7] for t in range(70)])
    forecast = hw.fit_forecast(y[:56], 14)
    np.testing.assert_allclose(forecast, y[56:], atol=1e-8)


def test_holt_winters_needs_two_seasons():
    assert hw.fit_forecast(np.arange(13.0), 5) is None


def test_holt_winters_per_series_in_spark(spark):
    week = [3, 1, 0, -1, -3, -2, 2]
    values = [50 + 0.5 * t + week[t % 7] for t in range(70)]
    frame = _series_frame(spark, values).withColumn(
        "is_train", F.col("time_idx") < F.floor(F.col("n_periods") * 0.8)
    )
    rows = hw.forecast_holt_winters(frame, ("k",), "y", "pred").orderBy("date").collect()
    assert len(rows) == 14
    np.testing.assert_allclose([r["pred"] for r in rows], values[56:], atol=1e-6)


def test_tree_reproduces_a_step_in_one_feature(spark):
    rows = []
    for i in range(70):
        day = D(2024, 1, 1) + datetime.timedelta(days=i)
        rows.append((day, i, 70, 10 if day.weekday() < 5 else 20, 0, 0))
    daily = spark.createDataFrame(
        rows,
        "date date, time_idx int, n_periods int, available_books long, checkouts long, returns long",
    )
    split = fc.availability_split(daily)
    result = fc.forecast_availability_tree(split).collect()
    assert len(result) == 14
    assert all(r["pred_tree"] == pytest.approx(r["available_books"]) for r in result)


def test_regression_metrics_cases(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 2.0), (3.0, 1.0)], "a double, p double")
    row = mt.regression_metrics(df, "a", "p").first()
    assert row["mae"] == pytest.approx(4 / 3) and row["r2"] == pytest.approx(-3.0)
    flat = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "a double, p double")
    assert mt.regression_metrics(flat, "a", "p").first()["r2"] == 1.0
    off = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0)], "a double, p double")
    assert mt.regression_metrics(off, "a", "p").first()["r2"] == 0.0
    one = spark.createDataFrame([(2.0, 3.0)], "a double, p double")
    assert mt.regression_metrics(one, "a", "p").first()["r2"] is None
    none = spark.createDataFrame([], "a double, p double")
    row = mt.regression_metrics(none, "a", "p").first()
    assert row["rows"] == 0 and row["mae"] is None and row["r2"] is None


def test_class_quotas_follow_largest_remainder():
    assert sp.class_quotas({0: 60, 1: 40}, 0.25) == {0: 15, 1: 10}
    quotas = sp.class_quotas({0: 61, 1: 42}, 0.25)
    assert sum(quotas.values()) == 26 and quotas == {0: 15, 1: 11}


def test_stratified_split_counts_and_partition_invariance(spark):
    ids = [(f"loan-{i:05d}", 1 if i % 5 < 2 else 0) for i in range(1000)]
    df = spark.createDataFrame(ids, "loan_id string, violation_label int")
    first = sp.stratified_split(df, "violation_label")
    counts = {
        (r["violation_label"], r["is_test"]): r["count"]
        for r in first.groupBy("violation_label", "is_test").count().collect()
    }
    assert counts == {(0, True): 150, (0, False): 450, (1, True): 100, (1, False): 300}
    shuffled = sp.stratified_split(df.repartition(7).orderBy(F.rand(3)), "violation_label")
    a = {r["loan_id"] for r in first.where("is_test").collect()}
    b = {r["loan_id"] for r in shuffled.where("is_test").collect()}
    assert a == b


def test_stratified_split_narrows_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(sp, "MAX_RANKED_ROWS", 3)
    ids = [(f"id-{i}", i % 2) for i in range(2000)]
    df = spark.createDataFrame(ids, "loan_id string, violation_label int")
    counts = {
        r["violation_label"]: r["count"]
        for r in sp.stratified_split(df, "violation_label").where("is_test").groupBy("violation_label").count().collect()
    }
    assert counts == {0: 250, 1: 250}


def _newton_check(rows, coefficients, intercept):
    """Gradient of summed log-loss + ||w||^2/2 at the fit, computed independently."""
    x = np.array([r[0] for r in rows], dtype=float)
    y = np.array([r[1] for r in rows], dtype=float)
    w = np.asarray(coefficients)
    margin = intercept + x @ w
    p = 1 / (1 + np.exp(-margin))
    grad_w = x.T @ (p - y) + w
    grad_b = np.sum(p - y)
    return np.max(np.abs(np.append(grad_w, grad_b)))


def test_logistic_fit_is_stationary(spark, small_tables):
    from lendwise.operators import loans as ln

    features = ln.violation_features(
        ln.distinct_loans(read_loans(spark, small_tables)), read_policy(spark, small_tables)
    )
    split = sp.stratified_split(clf.eligible_loans(features), clf.LABEL)
    train = split.where(~F.col("is_test"))
    for with_durations in (True, False):
        encoding = clf.learn_encoding(train, with_durations)
        model = clf.fit_late_classifier(train, encoding)
        rows = [
            (list(r["features"]), r[clf.LABEL])
            for r in clf.encode_features(train, encoding).select("features", clf.LABEL).collect()
        ]
        assert _newton_check(rows, model.coefficients, model.intercept) < 1e-5 * len(rows)


def test_scoring_with_zero_coefficients_gives_one_half(spark):
    encoding = clf.Encoding({"user_role": ["student"], "book_category": ["art"]})
    model = clf.LateModel(encoding, 0.0, [0.0] * len(encoding.names), 10)
    # A made-up open loan with an unseen role and category.
    df = spark.createDataFrame(
        [(5, 0, 1, "guest", "poetry", 14)],
        "days_borrowed int, days_since_due int, reservation int, user_role string, "
        "book_category string, expected_days int",
    )
    row = clf.score_loans(df, model).first()
    assert row["late_probability"] == 0.5 and row["predicted_late"] is True
    assert clf.encode_features(df, encoding).first()["features"] == [5.0, 0.0, 1.0, 0.0, 0.0]


def test_unknown_role_or_reservation_is_not_scored(spark):
    encoding = clf.Encoding({"user_role": ["student"], "book_category": ["art"]})
    model = clf.LateModel(encoding, 1.0, [0.1] * len(encoding.names), 10)
    df = spark.createDataFrame(
        [(5, None, 1, "guest", "art", None), (5, 0, None, "student", "art", 14)],
        "days_borrowed int, days_since_due int, reservation int, user_role string, "
        "book_category string, expected_days int",
    )
    rows = clf.score_loans(df, model).collect()
    assert all(r["margin"] is None and r["late_probability"] is None for r in rows)


def test_pooled_tree_keeps_each_series_level(spark):
    # Two made-up series with the same weekday step at different levels.
    rows = []
    for key, base in (("a", 10), ("b", 100)):
        for i in range(70):
            day = D(2024, 1, 1) + datetime.timedelta(days=i)
            rows.append((key, day, i, 70, base + (10 if day.weekday() >= 5 else 0), 0, 0))
    daily = spark.createDataFrame(
        rows,
        "k string, date date, time_idx int, n_periods int, available_books long, "
        "checkouts long, returns long",
    )
    result = fc.forecast_availability_tree(fc.availability_split(daily), ("k",)).collect()
    assert len(result) == 28
    assert all(r["pred_tree"] == pytest.approx(r["available_books"]) for r in result)
