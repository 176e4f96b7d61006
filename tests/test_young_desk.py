"""A desk that has just opened: empty or one-period tables, and a feed that starts with checkouts only."""

from __future__ import annotations

import os
import tempfile

import pytest
from builders import D
from pyspark.sql import functions as F

from lendwise.plans import forecasting, report, streams
from lendwise.sources.tables import LOAN_UPDATES_SCHEMA
from lendwise.streaming import views

POLICY = [("student", 14), ("faculty", 21), ("staff", 10)]


def _tables(spark, folder, loans):
    loans.write.parquet(f"{folder}/loans.parquet")
    spark.createDataFrame(
        [("b1", "A title", "fiction", 3, None)],
        "book_id string, book_title string, book_category string, total_copies int, listed_at timestamp_ntz",
    ).write.parquet(f"{folder}/books.parquet")
    spark.createDataFrame(POLICY, "user_role string, expected_days int").write.parquet(f"{folder}/loan_policy.parquet")
    return folder


@pytest.fixture(params=["empty", "one period"])
def young_tables(request, spark, small_tables, tmp_path):
    loans = spark.read.parquet(f"{small_tables}/loans.parquet")
    day = loans.agg(F.min("borrow_date")).first()[0]
    rows = loans.where(F.lit(False)) if request.param == "empty" else loans.where(F.col("borrow_date") == day).limit(1)
    rows = rows.withColumn("return_date", F.lit(None).cast("date"))
    return _tables(spark, str(tmp_path), rows)


@pytest.mark.parametrize("job", ["forecast_demand", "regression_metrics", "forecast_availability_linear", "compare_availability", "model_scoreboard"])
def test_forecasts_without_training_periods_are_null(spark, young_tables, job):
    for row in getattr(forecasting, job)(spark, young_tables).collect():
        assert all(row[c] is None for c in row.asDict() if c.startswith("pred") or c in ("r2", "mae"))


def test_report_runs_on_a_young_desk(spark, young_tables):
    assert report.circulation_report(spark, young_tables).count() > 0


def _update(loan, returned, at):
    return (loan, "u1", "b1", D(2026, 1, 5), returned, False, 0, "student", "fiction", 10, at, at)


def test_report_stream_goes_on_after_a_restart(spark, tmp_path):
    import datetime

    at = lambda day: datetime.datetime(2026, 3, day)
    tables = _tables(spark, str(tmp_path / "tables"), spark.createDataFrame([], "loan_id string"))
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    batches = [
        [_update("l1", None, at(1)), _update("l2", None, at(1))],  # only checkouts: nothing to learn from yet
        [_update("l1", D(2026, 3, 2), at(2))],
        [_update("l3", None, at(3))],
    ]
    lost = []
    for rows in batches:
        spark.createDataFrame(rows, LOAN_UPDATES_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        streams.start_report_stream(spark, feed, tables, out, f"{out}/_checkpoint", interval=None).awaitTermination()
        lost.append(sorted(r["loan_id"] for r in streams.read_report_table(spark, out, "lost_loans").collect()))
    assert lost == [["l1", "l2"], ["l2"], ["l2", "l3"]]


def test_view_forgets_a_category_whose_last_loan_came_back(spark):
    path = tempfile.mkdtemp(prefix="view-")
    view = views.OPEN_LOANS_BY_CATEGORY
    kind = "sign int, book_category string, return_date date"

    def after(batch, rows):
        views.apply_delta(spark, view, spark.createDataFrame(rows, kind), os.path.join(path, "open"), batch)
        return [tuple(r) for r in views.read_view(spark, os.path.join(path, "open")).select("book_category", "open_loans").collect()]

    assert after(0, [(1, "art", None)]) == [("art", 1)]
    assert after(1, [(-1, "art", None), (1, "art", D(2026, 1, 9))]) == []
    assert after(2, [(1, "art", None)]) == [("art", 1)]
