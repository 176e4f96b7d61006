"""Streaming jobs over the loan feeds, run until the feed present is drained.

Each job starts its stream with an ``availableNow`` trigger, waits for it to
process every file present, and returns the resulting table. Run folders and
stream checkpoints live under the session's checkpoint folder; calling
:func:`lendwise.streaming.state.start_state_stream` or
:func:`lendwise.streaming.ingest.start_ingest_stream` directly with a fixed
folder and an interval gives the long-running form, which resumes from its
checkpoint after a restart.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwise.operators import catalog as cat
from lendwise.operators.changes import loan_versions
from lendwise.params import LOST_THRESHOLD_DAYS, REPORT_DAY
from lendwise.plans.circulation import CATALOG_ENTRIES_SQL
from lendwise.plans.feeds import INGEST_LOAN_RECORDS_SQL, LOAN_STATE_SQL
from lendwise.plans.report import Snapshot, run_circulation_report, write_table
from lendwise.session import new_run_dir
from lendwise.sources.tables import LOAN_UPDATES_SCHEMA, read_books, read_loan_updates, read_loans, read_policy, table_path
from lendwise.streaming import scoring, views
from lendwise.streaming.ingest import read_batched_table, start_ingest_stream, write_batch_partition
from lendwise.streaming.retention import OwnFolders
from lendwise.streaming.sources import file_stream, trigger_args
from lendwise.streaming.state import merge_updates, read_state, start_state_stream, state_as_of


def _feed(tables_dir: str, name: str) -> str:
    """The feed's files as a glob: the table file, or part files beside it."""
    return table_path(tables_dir, name) + "*"


def _drain_updates(spark: SparkSession, tables_dir: str, job: str, refresh=None) -> str:
    out = new_run_dir(spark, job)
    query = start_state_stream(
        spark,
        _feed(tables_dir, "loan_updates"),
        out,
        f"{out}/_checkpoint",
        interval=None,
        refresh=refresh,
    )
    query.awaitTermination()
    return out


def stream_ingest_loan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed loans from the raw record feed, ingested as a stream."""
    out = new_run_dir(spark, "stream-ingest")
    query = start_ingest_stream(
        spark,
        _feed(tables_dir, "loan_records"),
        out,
        f"{out}/_checkpoint",
        interval=None,
    )
    query.awaitTermination()
    return read_batched_table(spark, f"{out}/loans")


def upsert_loan_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state loans table merged from the change feed."""
    out = _drain_updates(spark, tables_dir, "upsert")
    return read_state(spark, f"{out}/state")


def _drain_views(spark: SparkSession, tables_dir: str, job: str, name: str, view) -> DataFrame:
    out = new_run_dir(spark, job)
    query = views.start_view_stream(
        spark,
        _feed(tables_dir, "loan_updates"),
        {name: view},
        out,
        f"{out}/_checkpoint",
        interval=None,
    )
    query.awaitTermination()
    return views.read_view(spark, f"{out}/views/{name}")


def stream_daily_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkouts and returns per day, kept current from the change feed."""
    return _drain_views(spark, tables_dir, "stream-flows", "daily_flows", views.DAILY_FLOWS)


def stream_open_loans_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans currently out per category, kept current from the change feed."""
    return _drain_views(
        spark, tables_dir, "stream-open", "open_loans_by_category", views.OPEN_LOANS_BY_CATEGORY
    )


# Report runs that stay on disk; the log keeps a row for every run.
KEPT_RUNS = 3


def start_report_stream(
    spark: SparkSession,
    source: str,
    tables_dir: str,
    out_dir: str,
    checkpoint: str,
    interval: str | None = "15 seconds",
    as_of: datetime.date | None = REPORT_DAY,
    threshold_days: int = LOST_THRESHOLD_DAYS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start rerunning the whole circulation report as loan updates arrive in ``source``.

    Each trigger merges the new updates, then writes every
    report table under ``out_dir/runs/run=<batch>``, with the catalog and policy in
    ``tables_dir`` as they are at that time, and a row in the log (:func:`read_run_log`).
    ``as_of=None`` takes the day of the latest update received as the report day. Updates
    that were all delivered before start no run. Started again with the same folders,
    the stream goes on where it stopped; a repeated batch rewrites its own run.
    ``interval=None`` drains the files present and stops. Report tables of runs before the
    last three are deleted while the stream runs.
    """
    state_dir = f"{out_dir}/state"
    own = OwnFolders(spark)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        last = _last_run(spark, out_dir, batch_id)
        received = batch.agg(F.max("received_at")).first()[0]
        if last:
            known = state_as_of(spark, state_dir, before=batch_id).select("loan_id", F.col("updated_at").alias("known_at"))
            newer = batch.join(known, "loan_id", "left").where("known_at is null or updated_at > known_at")
            if received <= last["received_until"] and newer.isEmpty():
                return
            received = max(received, last["received_until"])
        merge_updates(spark, batch, batch_id, state_dir, own=own)
        run_dir = f"{out_dir}/runs/run={batch_id}"
        state = state_as_of(spark, state_dir, before=batch_id + 1)
        catalog = write_table(cat.dedupe_catalog(read_books(spark, tables_dir)), f"{run_dir}/snapshot/catalog")
        snapshot = Snapshot(state, catalog, read_policy(spark, tables_dir))
        report_day = as_of or received.date()
        tables = run_circulation_report(snapshot, run_dir, report_day, threshold_days)
        loans = spark.read.parquet(tables["enriched_loans"])
        row = loans.agg(F.count(F.lit(1)).alias("loans"), F.count_if(F.col("return_date").isNull()).alias("open_loans")).select(
            F.lit(last["run_number"] + 1 if last else 1).alias("run_number"),
            F.lit(report_day).alias("report_day"),
            "loans",
            "open_loans",
            F.lit(spark.read.parquet(tables["lost_loans"]).count()).cast("long").alias("lost_loans"),
            F.lit(received).cast("timestamp_ntz").alias("received_until"),
        )
        row = views.stamp(row, batch_id, datetime.datetime.now(datetime.UTC))
        row.write.mode("overwrite").parquet(f"{out_dir}/finished/run={batch_id}")
        own.add("runs", batch_id, run_dir)
        own.keep_last("runs", KEPT_RUNS)

    stream = file_stream(spark, source, LOAN_UPDATES_SCHEMA, None, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_args(interval))
        .start()
    )


def _last_run(spark: SparkSession, out_dir: str, before: int) -> Row | None:
    runs = [n for n in views.numbered_folders(spark, f"{out_dir}/finished", "run") if n < before]
    return spark.read.parquet(f"{out_dir}/finished/run={runs[-1]}").first() if runs else None


def read_run_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per finished run of a report stream.

    ``run_number`` counts from 1; ``report_day``, ``loans``, ``open_loans`` and ``lost_loans`` are
    those of the run, ``refreshed_at`` when it ended.
    """
    runs = views.numbered_folders(spark, f"{out_dir}/finished", "run")
    return spark.read.parquet(*[f"{out_dir}/finished/run={n}" for n in runs])


def read_report_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """Table ``name`` of the last finished run of a report stream, or None before the first."""
    runs = views.numbered_folders(spark, f"{out_dir}/finished", "run")
    return spark.read.parquet(f"{out_dir}/runs/run={runs[-1]}/tables/{name}") if runs else None


def report_refresh_log(
    spark: SparkSession, tables_dir: str, threshold_days: int = LOST_THRESHOLD_DAYS
) -> DataFrame:
    """Headline counts of the report at the end of every year of loan updates.

    The feed is played back year by year of arrival. After each year the report stream
    goes on from its checkpoint, reruns the report as of the last day received, and stops.
    """
    out = new_run_dir(spark, "report-log")
    updates = read_loan_updates(spark, tables_dir)
    years = sorted(r[0] for r in updates.select(F.year("received_at")).distinct().collect())
    for year in years:
        begin, end = (F.lit(datetime.datetime(y, 1, 1)).cast("timestamp_ntz") for y in (year, year + 1))
        arrived = updates.where((F.col("received_at") >= begin) & (F.col("received_at") < end))
        arrived.write.mode("append").parquet(f"{out}/feed")
        start_report_stream(
            spark,
            f"{out}/feed",
            tables_dir,
            out,
            f"{out}/_checkpoint",
            interval=None,
            as_of=None,
            threshold_days=threshold_days,
        ).awaitTermination()
    return read_run_log(spark, out).select("run_number", "report_day", "loans", "open_loans", "lost_loans")


def refresh_report_stream(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime.date = REPORT_DAY,
    threshold_days: int = LOST_THRESHOLD_DAYS,
) -> DataFrame:
    """Lost loans of the last report run, once the stream has taken in the whole feed."""
    out = new_run_dir(spark, "stream-report")
    start_report_stream(
        spark,
        _feed(tables_dir, "loan_updates"),
        tables_dir,
        out,
        f"{out}/_checkpoint",
        interval=None,
        as_of=as_of,
        threshold_days=threshold_days,
    ).awaitTermination()
    return read_report_table(spark, out, "lost_loans")


def start_history_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    interval: str | None = "15 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping every version of every loan that arrives in ``source`` under ``out_dir/versions``.

    Each batch writes its own partition, so a repeated one changes nothing;
    :func:`read_loan_history` gives the versions and when they held.
    """
    stream = file_stream(spark, source, LOAN_UPDATES_SCHEMA, None, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda batch, batch_id: write_batch_partition(batch, batch_id, f"{out_dir}/versions"))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_args(interval))
        .start()
    )


def read_loan_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """All versions stored by a history stream with the time that each held."""
    return loan_versions(read_batched_table(spark, f"{out_dir}/versions"))


def loan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every loan, once the whole change feed is taken in."""
    out = new_run_dir(spark, "loan-history")
    start_history_stream(spark, _feed(tables_dir, "loan_updates"), out, f"{out}/_checkpoint", interval=None).awaitTermination()
    return read_loan_history(spark, out)


def score_checkouts_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late probability of every loan in the change feed, as known at its checkout.

    The model is fitted to the loans table and saved first; the stream only applies it.
    """
    out = new_run_dir(spark, "score-checkouts")
    scoring.prepare_scoring(read_loans(spark, tables_dir), read_policy(spark, tables_dir), f"{out}/model")
    feed = _feed(tables_dir, "loan_updates")
    scoring.start_scoring_stream(spark, feed, f"{out}/model", out, f"{out}/_checkpoint", interval=None).awaitTermination()
    return scoring.read_scores(spark, out)


# --- SQL statements of what the jobs return once the feed is drained -------
#
# Plain SQL over views named after the tables, stating each job's final
# result independently of the streaming code; the tests run them on another
# engine.

UPSERT_LOAN_UPDATES_SQL = LOAN_STATE_SQL

STREAM_INGEST_LOAN_RECORDS_SQL = INGEST_LOAN_RECORDS_SQL

STREAM_DAILY_FLOWS_SQL = f"""
WITH s AS ({LOAN_STATE_SQL})
SELECT date, CAST(sum(c) AS BIGINT) AS checkouts, CAST(sum(r) AS BIGINT) AS returns
FROM (SELECT borrow_date AS date, 1 AS c, 0 AS r FROM s
      UNION ALL SELECT return_date, 0, 1 FROM s WHERE return_date IS NOT NULL)
GROUP BY date
"""

STREAM_OPEN_LOANS_BY_CATEGORY_SQL = f"""
SELECT book_category, CAST(count(*) AS BIGINT) AS open_loans
FROM ({LOAN_STATE_SQL}) WHERE return_date IS NULL GROUP BY book_category
"""

REFRESH_REPORT_STREAM_SQL = f"""
WITH s AS ({LOAN_STATE_SQL}),
a AS (SELECT s.*, p.expected_days, CAST(DATE '2026-04-13' - s.borrow_date AS INTEGER) AS borrow_age
      FROM s LEFT JOIN loan_policy p ON s.user_role = p.user_role WHERE s.return_date IS NULL),
c AS ({CATALOG_ENTRIES_SQL})
SELECT a.loan_id, a.user_id, a.book_id, c.book_title, a.borrow_date, a.borrow_age,
       a.expected_days, a.book_category
FROM a LEFT JOIN c ON a.book_id = c.book_id WHERE a.borrow_age > a.expected_days + 14
"""

REPORT_REFRESH_LOG_SQL = """
WITH y AS (SELECT year(received_at) AS y, CAST(max(received_at) AS DATE) AS report_day
           FROM loan_updates GROUP BY 1),
s AS (SELECT DISTINCT ON (y.y, u.loan_id) y.y, y.report_day, u.*
      FROM y JOIN loan_updates u ON year(u.received_at) <= y.y
      ORDER BY y.y, u.loan_id, u.updated_at DESC)
SELECT CAST(row_number() OVER (ORDER BY s.y) AS INTEGER) AS run_number, s.report_day,
       count(*) AS loans, count(*) FILTER (return_date IS NULL) AS open_loans,
       count(*) FILTER (return_date IS NULL AND s.report_day - borrow_date > expected_days + 14) AS lost_loans
FROM s LEFT JOIN loan_policy p ON s.user_role = p.user_role
GROUP BY s.y, s.report_day
"""

LOAN_HISTORY_SQL = """
SELECT loan_id, user_id, book_id, borrow_date, return_date, reservation_status, overdue_status, user_role,
       book_category, checkout_hour, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY loan_id ORDER BY updated_at) AS valid_to, received_at
FROM (SELECT DISTINCT * FROM loan_updates)
"""

# What was known of each borrower at checkout, without the model's probability.
LIVE_CHECKOUT_HISTORY_SQL = """
WITH l AS (
  SELECT d.*, borrow_date + expected_days AS due
  FROM (SELECT DISTINCT * FROM loans) d LEFT JOIN loan_policy USING (user_role)),
c AS (SELECT DISTINCT ON (loan_id) * FROM loan_updates ORDER BY loan_id, updated_at)
SELECT c.loan_id, any_value(c.user_id) AS user_id, any_value(c.borrow_date) AS borrow_date,
       count(p.loan_id) AS prior_loans,
       count(p.loan_id) FILTER (p.due < c.borrow_date AND (p.return_date IS NULL OR p.due < p.return_date))
         AS prior_late
FROM c LEFT JOIN l p ON p.user_id = c.user_id AND p.borrow_date < c.borrow_date
GROUP BY c.loan_id
"""
