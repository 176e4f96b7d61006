"""The snapshot report writes every table under one run folder; the dashboard has six panels."""

from __future__ import annotations

import os
import tempfile

from lendwise.plans import report


def test_report_run_writes_every_table_and_the_export(spark, small_tables):
    run_dir = os.path.join(tempfile.mkdtemp(prefix="report-"), "run")
    counts = {r["report_table"]: r["row_count"]
              for r in report.circulation_report(spark, small_tables, run_dir=run_dir).collect()}
    assert set(counts) == set(report.REPORT_TABLES)
    assert counts["model_metrics"] == 4 and counts["classifier_accuracy"] == 1
    for name in report.REPORT_TABLES:
        assert os.path.isdir(os.path.join(run_dir, "tables", name))
    export = os.path.join(run_dir, "export", "loans_csv")
    parts = [f for f in os.listdir(export) if f.endswith(".csv")]
    exported = 0
    for part in parts:
        with open(os.path.join(export, part), encoding="utf-8") as handle:
            exported += sum(1 for _ in handle) - 1
    # Every distinct loan is exported once (no field of these tables holds a line break).
    assert exported == counts["enriched_loans"]


def test_report_run_stores_the_loans_once_beside_the_export(spark, small_tables):
    run_dir = os.path.join(tempfile.mkdtemp(prefix="report-"), "run")
    loans = {r["report_table"]: r["row_count"]
             for r in report.circulation_report(spark, small_tables, run_dir=run_dir).collect()}["enriched_loans"]
    folders = [f"{kind}/{name}" for kind in ("snapshot", "tables", "work") for name in os.listdir(os.path.join(run_dir, kind))]
    assert [f for f in folders if spark.read.parquet(os.path.join(run_dir, f)).count() == loans] == ["tables/enriched_loans"]


def test_dashboard_has_six_panels(spark, small_tables):
    panels = report.dashboard_panels(spark, small_tables)
    names = {r["panel"] for r in panels.select("panel").distinct().collect()}
    assert names == {"demand", "top_titles", "hourly_usage", "availability",
                     "lost_by_category", "risk_labels"}
    hours = panels.where("panel = 'hourly_usage'").count()
    assert hours == 13
