"""Every job with a SQL statement of its result agrees with that statement.

The statements run on DuckDB over the same Parquet tables; the jobs run on
Spark. Both the small tables and the ``odd`` tables (nulls, repeated rows,
repeated keys, dirty text) are checked.
"""

from __future__ import annotations

import pytest

from lendwise.plans import circulation, feeds, planning, report, streams, summaries

from compare import assert_same_rows

JOBS = [
    (circulation.activity_span, circulation.ACTIVITY_SPAN_SQL),
    (circulation.daily_flows, circulation.DAILY_FLOWS_SQL),
    (circulation.total_capacity, circulation.TOTAL_CAPACITY_SQL),
    (circulation.monthly_demand, circulation.MONTHLY_DEMAND_SQL),
    (circulation.hourly_usage, circulation.HOURLY_USAGE_SQL),
    (circulation.lost_by_category, circulation.LOST_BY_CATEGORY_SQL),
    (circulation.availability_series, circulation.AVAILABILITY_SERIES_SQL),
    (circulation.chronological_split, circulation.CHRONOLOGICAL_SPLIT_SQL),
    (circulation.top_titles, circulation.TOP_TITLES_SQL),
    (circulation.top_lost_loans, circulation.TOP_LOST_LOANS_SQL),
    (circulation.open_loans, circulation.OPEN_LOANS_SQL),
    (circulation.flag_overdue, circulation.FLAG_OVERDUE_SQL),
    (circulation.violation_features, circulation.VIOLATION_FEATURES_SQL),
    (circulation.demand_features, circulation.DEMAND_FEATURES_SQL),
    (circulation.availability_features, circulation.AVAILABILITY_FEATURES_SQL),
    (circulation.enrich_loans, circulation.ENRICH_LOANS_SQL),
    (circulation.apply_policy, circulation.APPLY_POLICY_SQL),
    (circulation.backfill_catalog, circulation.BACKFILL_CATALOG_SQL),
    (circulation.dedupe_catalog, circulation.DEDUPE_CATALOG_SQL),
    (circulation.fill_calendar, circulation.FILL_CALENDAR_SQL),
    (circulation.availability_series_by_book, circulation.AVAILABILITY_SERIES_BY_BOOK_SQL),
    (circulation.availability_series_by_category, circulation.AVAILABILITY_SERIES_BY_CATEGORY_SQL),
    (circulation.monthly_demand_by_category, circulation.MONTHLY_DEMAND_BY_CATEGORY_SQL),
    (circulation.hourly_usage_by_role, circulation.HOURLY_USAGE_BY_ROLE_SQL),
    (circulation.lost_loans_threshold_sweep, circulation.LOST_LOANS_THRESHOLD_SWEEP_SQL),
    (circulation.stockout_days_by_book, circulation.STOCKOUT_DAYS_BY_BOOK_SQL),
    (circulation.overdue_summary_by_role, circulation.OVERDUE_SUMMARY_BY_ROLE_SQL),
    (circulation.catalog_issues, circulation.CATALOG_ISSUES_SQL),
    (circulation.top_titles_by_category, circulation.TOP_TITLES_BY_CATEGORY_SQL),
    (circulation.lost_loans, circulation.LOST_LOANS_SQL),
    (circulation.risk_counts, circulation.RISK_COUNTS_SQL),
    (feeds.ingest_loan_records, feeds.INGEST_LOAN_RECORDS_SQL),
    (feeds.reject_loan_records, feeds.REJECT_LOAN_RECORDS_SQL),
    (feeds.export_loans_csv, feeds.EXPORT_LOANS_CSV_SQL),
    (feeds.append_loans, feeds.APPEND_LOANS_SQL),
    (summaries.approx_top_titles, summaries.APPROX_TOP_TITLES_SQL),
    (streams.stream_ingest_loan_records, streams.STREAM_INGEST_LOAN_RECORDS_SQL),
    (streams.upsert_loan_updates, streams.UPSERT_LOAN_UPDATES_SQL),
    (streams.stream_daily_flows, streams.STREAM_DAILY_FLOWS_SQL),
    (streams.stream_open_loans_by_category, streams.STREAM_OPEN_LOANS_BY_CATEGORY_SQL),
    (streams.refresh_report_stream, streams.REFRESH_REPORT_STREAM_SQL),
    (streams.loan_history, streams.LOAN_HISTORY_SQL),
    (feeds.nightly_loan_load, feeds.NIGHTLY_LOAN_LOAD_SQL),
    (planning.stock_review, planning.STOCK_REVIEW_SQL),
    (planning.return_curve_by_role, planning.RETURN_CURVE_BY_ROLE_SQL),
    (streams.report_refresh_log, streams.REPORT_REFRESH_LOG_SQL),
    (report.circulation_report, report.CIRCULATION_REPORT_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_job_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(job(spark, folder), folder, sql)
