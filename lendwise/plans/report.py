"""The circulation report: one snapshot run that writes every report table.

A run first writes a snapshot of its inputs into its run folder: catalog entries, policy,
and the distinct loans with their titles, which are a report table themselves. Every other table
is derived from that snapshot, so all tables agree with each other even if the sources change
meanwhile, and the loans are de-duplicated and stored once. Each table is
written as Parquet under the run folder; the run's result lists each table
with its row count. The report day and threshold are parameters, never the
wall clock.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.text import risk_label
from lendwise.operators import catalog as cat
from lendwise.operators import classifier as clf
from lendwise.operators import forecast as fc
from lendwise.operators import loans as ln
from lendwise.operators import metrics as mt
from lendwise.operators import series as ser
from lendwise.operators import usage
from lendwise.params import LOST_THRESHOLD_DAYS, REPORT_DAY, RISK_LABELS
from lendwise.plans.circulation import (
    AGED_OPEN_LOANS_SQL,
    AVAILABILITY_SERIES_SQL,
    DISTINCT_LOANS_SQL,
    MONTHLY_SERIES_SQL,
    lost_loans_report,
)
from lendwise.plans.risk import riskiest_first, train_late_model
from lendwise.session import new_run_dir
from lendwise.sources import export
from lendwise.sources.tables import LOAN_COLUMNS, read_books, read_loans, read_policy

REPORT_TABLES = [
    "enriched_loans",
    "demand_backtest",
    "availability_backtest",
    "model_metrics",
    "lost_loans",
    "scored_loans",
    "classifier_accuracy",
]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class Snapshot:
    loans: DataFrame
    catalog: DataFrame
    policy: DataFrame


def write_snapshot(
    loans: DataFrame, books: DataFrame, policy: DataFrame, run_dir: str
) -> Snapshot:
    """Write distinct loans, catalog entries and policy; return them read back."""
    spark = loans.sparkSession
    parts = {
        "loans": ln.distinct_loans(loans),
        "catalog": cat.dedupe_catalog(books),
        "policy": policy,
    }
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{run_dir}/snapshot/{name}")
    read = {name: spark.read.parquet(f"{run_dir}/snapshot/{name}") for name in parts}
    return Snapshot(read["loans"], read["catalog"], read["policy"])


def run_circulation_report(
    snap: Snapshot,
    run_dir: str,
    as_of: datetime.date = REPORT_DAY,
    threshold_days: int = LOST_THRESHOLD_DAYS,
) -> dict[str, str]:
    """Write every report table and the loans CSV; returns table name -> path.

    ``snap.loans`` is read once, for the enriched loans; all other tables take the loans from there.
    """
    spark = snap.loans.sparkSession
    paths = {name: f"{run_dir}/tables/{name}" for name in REPORT_TABLES}

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(paths[name])
        return spark.read.parquet(paths[name])

    loans = write("enriched_loans", cat.enrich_loans(snap.loans, snap.catalog)).select(*LOAN_COLUMNS)
    demand = write("demand_backtest", fc.forecast_demand(ser.monthly_demand(loans)))
    split = fc.availability_split(ser.availability_series(loans, snap.catalog))
    split = write_table(split, f"{run_dir}/work/availability_series")
    availability = write("availability_backtest", fc.compare_availability(split))
    write("model_metrics", mt.model_scoreboard(demand, availability))
    write(
        "lost_loans",
        lost_loans_report(loans, snap.catalog, snap.policy, as_of, threshold_days),
    )
    # Reading a few columns of the loans again costs less than another copy of them.
    late = train_late_model(ln.violation_features(loans, snap.policy, as_of))
    write(
        "scored_loans",
        late.scored_open_loans().select("loan_id", "margin", "late_probability", "predicted_late"),
    )
    write("classifier_accuracy", clf.classifier_accuracy(late.test, late.model))
    export.write_loans_csv(loans, f"{run_dir}/export/loans_csv")
    return paths


def row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(report_table, row_count) of written tables, counted from the files."""
    counts = None
    for name, path in paths.items():
        one = spark.read.parquet(path).agg(
            F.lit(name).alias("report_table"), F.count(F.lit(1)).alias("row_count")
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def circulation_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime.date = REPORT_DAY,
    threshold_days: int = LOST_THRESHOLD_DAYS,
    run_dir: str | None = None,
) -> DataFrame:
    """Run the full report from one snapshot of the tables; returns row counts."""
    run_dir = run_dir or new_run_dir(spark, "report")
    snap = Snapshot(
        ln.distinct_loans(read_loans(spark, tables_dir)),
        write_table(cat.dedupe_catalog(read_books(spark, tables_dir)), f"{run_dir}/snapshot/catalog"),
        write_table(read_policy(spark, tables_dir), f"{run_dir}/snapshot/policy"),
    )
    paths = run_circulation_report(snap, run_dir, as_of, threshold_days)
    return row_counts(spark, paths)


def _panel(name: str, df: DataFrame, item, series: dict[str, str]) -> DataFrame:
    """One dashboard panel in long form: (panel, item, series, value)."""
    pairs = [
        F.struct(F.lit(label).alias("series"), F.col(col).cast("double").alias("value"))
        for label, col in series.items()
    ]
    return df.select(
        F.lit(name).alias("panel"), item.cast("string").alias("item"), F.inline(F.array(*pairs))
    )


def dashboard_panels(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime.date = REPORT_DAY,
    threshold_days: int = LOST_THRESHOLD_DAYS,
) -> DataFrame:
    """Data behind the six-panel dashboard, in long form.

    Panels: demand back-test, top titles, hourly usage, availability
    comparison, lost loans by category and the top risk labels. All panels
    come from one snapshot of the inputs; only what the panels show is
    computed (no enriched-loan table, export or metric tables).
    """
    run_dir = new_run_dir(spark, "dashboard")
    snap = write_snapshot(
        read_loans(spark, tables_dir),
        read_books(spark, tables_dir),
        read_policy(spark, tables_dir),
        run_dir,
    )
    demand = write_table(
        fc.forecast_demand(ser.monthly_demand(snap.loans)), f"{run_dir}/demand_backtest"
    )
    split = write_table(
        fc.availability_split(ser.availability_series(snap.loans, snap.catalog)),
        f"{run_dir}/work/availability_series",
    )
    availability = write_table(fc.compare_availability(split), f"{run_dir}/availability_backtest")
    lost = ln.lost_loans(ln.open_loans(snap.loans), snap.policy, as_of, threshold_days)
    features = write_table(
        ln.violation_features(snap.loans, snap.policy, as_of), f"{run_dir}/work/loan_features"
    )
    scored = train_late_model(features).scored_open_loans()
    top_risks = (
        scored.orderBy(*riskiest_first(scored))
        .limit(RISK_LABELS)
        .join(snap.catalog.select("book_id", "book_title"), "book_id", "left")
    )
    panels = [
        _panel(
            "demand",
            demand,
            F.col("borrow_date"),
            {"actual": "actual_demand", "predicted": "predicted_demand"},
        ),
        _panel(
            "top_titles",
            usage.top_titles(snap.loans, snap.catalog),
            F.col("book_title"),
            {"loans": "loans"},
        ),
        _panel("hourly_usage", usage.hourly_usage(snap.loans), F.col("checkout_hour"),
               {"loans": "loans"}),
        _panel(
            "availability",
            availability,
            F.col("date"),
            {
                "actual": "available_books",
                "linear": "pred_linear",
                "holt_winters": "pred_holt_winters",
                "tree": "pred_tree",
            },
        ),
        _panel(
            "lost_by_category",
            usage.lost_by_category(lost),
            F.col("book_category"),
            {"lost_loans": "lost_loans"},
        ),
        _panel(
            "risk_labels",
            top_risks.withColumn("label", risk_label(F.col("book_title"), F.col("user_role"))),
            F.col("label"),
            {"late_probability": "late_probability"},
        ),
    ]
    result = panels[0]
    for panel in panels[1:]:
        result = result.unionByName(panel)
    return result


# --- SQL statement of the report's row counts -------------------------------

CIRCULATION_REPORT_SQL = f"""
WITH m AS (SELECT count(*) AS n FROM ({MONTHLY_SERIES_SQL})),
d AS (SELECT count(*) AS n FROM ({AVAILABILITY_SERIES_SQL})),
a AS ({AGED_OPEN_LOANS_SQL})
SELECT 'enriched_loans' AS report_table, CAST(count(*) AS BIGINT) AS row_count
FROM ({DISTINCT_LOANS_SQL})
UNION ALL SELECT 'demand_backtest', CAST(n - floor(n * 0.8) AS BIGINT) FROM m
UNION ALL SELECT 'availability_backtest', CAST(n - floor(n * 0.8) AS BIGINT) FROM d
UNION ALL SELECT 'model_metrics', CAST(4 AS BIGINT)
UNION ALL SELECT 'lost_loans', CAST(count(*) FILTER (WHERE borrow_age > expected_days + 14) AS BIGINT)
FROM a
UNION ALL SELECT 'scored_loans', CAST(count(*) AS BIGINT) FROM a
UNION ALL SELECT 'classifier_accuracy', CAST(1 AS BIGINT)
"""
