"""Physical-plan checks: filters reach the scan, columns are pruned, loans are read once."""

from __future__ import annotations

from lendwise.plans import circulation


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _loan_scans(plan: str) -> int:
    return plan.count("loans.parquet")


def test_lost_loans_pushes_the_open_filter_and_prunes_columns(spark, small_tables):
    df = circulation.lost_loans(spark, small_tables)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "isnull(return_date" in plan.replace(" ", "").lower()
    assert "IsNull(return_date)" in physical
    scan = [line for line in physical.splitlines() if "loans.parquet" in line][0]
    read_schema = scan.split("ReadSchema: ")[1]
    for unused in ("checkout_hour", "reservation_status", "overdue_status"):
        assert unused not in read_schema


def test_flows_read_only_the_columns_they_need(spark, small_tables):
    df = circulation.daily_flows(spark, small_tables)
    scan = [line for line in df._jdf.queryExecution().sparkPlan().toString().splitlines()
            if "loans.parquet" in line][0]
    read_schema = scan.split("ReadSchema: ")[1]
    assert "borrow_date" in read_schema and "return_date" in read_schema
    for unused in ("user_role", "book_category", "checkout_hour", "reservation_status"):
        assert unused not in read_schema


def test_series_read_the_loans_once(spark, small_tables):
    for job in (circulation.monthly_demand, circulation.availability_series,
                circulation.fill_calendar, circulation.hourly_usage_by_role,
                circulation.catalog_issues, circulation.stockout_days_by_book):
        assert _loan_scans(_plan(job(spark, small_tables))) == 1, job.__name__


def test_top_titles_per_category_limit_before_the_shuffle(spark, small_tables):
    plan = _plan(circulation.top_titles_by_category(spark, small_tables))
    assert "WindowGroupLimit" in plan


def test_opening_hours_filter_reaches_the_scan(spark, small_tables):
    physical = circulation.hourly_usage(spark, small_tables)._jdf.queryExecution().sparkPlan().toString()
    assert "GreaterThanOrEqual(checkout_hour,8)" in physical.replace(" ", "")


def test_overdue_shares_add_up_to_the_summary_by_role(spark, small_tables):
    from lendwise.plans import circulation

    totals = {r["user_role"]: (r["loans"], r["overdue"]) for r in circulation.overdue_summary_by_role(spark, small_tables).collect()}
    sums = {}
    for r in circulation.overdue_share_by_month(spark, small_tables).collect():
        assert r["borrow_date"].day == 1 and r["overdue_share"] == r["overdue_loans"] / r["loans"]
        loans, late = sums.get(r["user_role"], (0, 0))
        sums[r["user_role"]] = (loans + r["loans"], late + r["overdue_loans"])
    assert sums == {role: totals[role] for role in ("student", "faculty", "staff")}
