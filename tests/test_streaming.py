"""Streaming jobs: final state equals the batch answer, across restarts and replays."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lendwise.operators import changes
from lendwise.operators import series as ser
from lendwise.sources import records
from lendwise.sources.tables import read_loan_records, read_loan_updates
from lendwise.streaming import ingest, state, views


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, oldest arrivals first."""
    df.repartitionByRange(parts, "received_at").write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _rows(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda row: tuple((v is None, str(v)) for v in row))


def test_state_stream_survives_restart_and_matches_batch(spark, small_tables):
    updates = read_loan_updates(spark, small_tables)
    work = tempfile.mkdtemp(prefix="stream-")
    staged = os.path.join(work, "staged")
    files = _split_into_files(updates, staged, 4)
    source = os.path.join(work, "source")
    os.makedirs(source)
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    flows_path = os.path.join(work, "flows")

    def refresh(current, batch_id):
        views.write_view(views.daily_flows_view(current), flows_path)

    def run():
        q = state.start_state_stream(
            spark, source, out, checkpoint, interval=None, refresh=refresh,
            compact_every=2, max_files_per_trigger=1,
        )
        q.awaitTermination()

    # First run sees half the files; the restart picks up the rest from the checkpoint.
    for name in files[:2]:
        os.link(os.path.join(staged, name), os.path.join(source, name))
    run()
    for name in files[2:]:
        os.link(os.path.join(staged, name), os.path.join(source, name))
    run()

    final = state.read_state(spark, os.path.join(out, "state"))
    assert os.path.isdir(os.path.join(out, "state", "base"))
    expected = changes.latest_state(updates)
    cols = changes.STATE_COLUMNS
    assert _rows(final, cols) == _rows(expected, cols)
    flows = spark.read.parquet(flows_path)
    assert _rows(flows, ["date", "checkouts", "returns"]) == _rows(
        ser.daily_flows(expected), ["date", "checkouts", "returns"]
    )


def test_replayed_batch_leaves_state_unchanged(spark, small_tables):
    updates = read_loan_updates(spark, small_tables)
    work = tempfile.mkdtemp(prefix="replay-")
    state_dir = os.path.join(work, "state")
    early = updates.where(F.col("received_at") < "2023-01-01")
    late = updates.where(F.col("received_at") >= "2023-01-01")
    state.merge_updates(spark, early, 0, state_dir, compact_every=2)
    state.merge_updates(spark, late, 1, state_dir, compact_every=2)
    once = _rows(state.read_state(spark, state_dir), changes.STATE_COLUMNS)
    # The same batch again (as after a failure, here also re-running the
    # compaction it triggers), and an old batch arriving late.
    state.merge_updates(spark, late, 1, state_dir, compact_every=2)
    state.merge_updates(spark, early, 2, state_dir, compact_every=2)
    again = _rows(state.read_state(spark, state_dir), changes.STATE_COLUMNS)
    assert once == again == _rows(changes.latest_state(updates), changes.STATE_COLUMNS)


def test_ingest_stream_matches_batch_ingest(spark, small_tables):
    raw = read_loan_records(spark, small_tables)
    work = tempfile.mkdtemp(prefix="ingest-")
    source = os.path.join(work, "source")
    raw.repartition(3, "record_id").write.parquet(source)
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    q = ingest.start_ingest_stream(
        spark, source, out, checkpoint, interval=None, max_files_per_trigger=1
    )
    q.awaitTermination()
    good, bad = records.ingest_loan_records(raw)
    streamed = ingest.read_batched_table(spark, os.path.join(out, "loans"))
    quarantined = ingest.read_batched_table(spark, os.path.join(out, "quarantine"))
    assert _rows(streamed, good.columns) == _rows(good, good.columns)
    assert _rows(quarantined, bad.columns) == _rows(bad, bad.columns)


def test_incremental_views_survive_restart_and_match_batch(spark, small_tables):
    updates = read_loan_updates(spark, small_tables)
    work = tempfile.mkdtemp(prefix="views-")
    staged = os.path.join(work, "staged")
    # Arrival order differs from update order, so records for one loan are
    # spread over batches and some arrive after newer ones.
    files = _split_into_files(updates, staged, 5)
    source = os.path.join(work, "source")
    os.makedirs(source)
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    wanted = {"daily_flows": views.DAILY_FLOWS, "open_loans_by_category": views.OPEN_LOANS_BY_CATEGORY}

    def run():
        q = views.start_view_stream(
            spark, source, wanted, out, checkpoint, interval=None, max_files_per_trigger=1
        )
        q.awaitTermination()

    for name in files[:3]:
        os.link(os.path.join(staged, name), os.path.join(source, name))
    run()
    for name in files[3:]:
        os.link(os.path.join(staged, name), os.path.join(source, name))
    run()

    state_now = changes.latest_state(updates)
    flows = views.read_view(spark, os.path.join(out, "views", "daily_flows"))
    assert _rows(flows, ["date", "checkouts", "returns"]) == _rows(
        views.daily_flows_view(state_now), ["date", "checkouts", "returns"]
    )
    open_now = views.read_view(spark, os.path.join(out, "views", "open_loans_by_category"))
    assert _rows(open_now, ["book_category", "open_loans"]) == _rows(
        views.open_loans_by_category_view(state_now), ["book_category", "open_loans"]
    )


def test_report_refresh_follows_the_feed(spark, small_tables):
    """A loan opened in one batch is lost; once a later batch returns it, it is not."""
    import datetime

    from lendwise.operators import loans as ln
    from lendwise.sources.tables import LOAN_UPDATES_SCHEMA, read_policy

    # Made-up change records for one student loan: checkout, then its return.
    checkout = ("e04", "u1", "b1", datetime.date(2026, 3, 15), None, True, 0, "student", "art", 10,
                datetime.datetime(2026, 3, 15, 10), datetime.datetime(2026, 3, 15, 10))
    returned = ("e04", "u1", "b1", datetime.date(2026, 3, 15), datetime.date(2026, 4, 12), True, 1,
                "student", "art", 10, datetime.datetime(2026, 4, 12, 9), datetime.datetime(2026, 4, 12, 9))
    work = tempfile.mkdtemp(prefix="refresh-")
    source = os.path.join(work, "source")
    policy = read_policy(spark, small_tables)
    lost_by_run = {}

    def refresh(current, batch_id):
        lost = ln.lost_loans(current, policy, datetime.date(2026, 4, 13), 14)
        lost_by_run[batch_id] = sorted(r["loan_id"] for r in lost.collect())

    for i, row in enumerate([checkout, returned]):
        spark.createDataFrame([row], LOAN_UPDATES_SCHEMA).write.parquet(os.path.join(source, f"part{i}"))
        q = state.start_state_stream(
            spark, os.path.join(source, "*"), os.path.join(work, "out"),
            os.path.join(work, "checkpoint"), interval=None, refresh=refresh,
        )
        q.awaitTermination()
    assert lost_by_run == {0: ["e04"], 1: []}


def _files(folder):
    return sorted(os.path.join(root, f) for root, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))


def test_stored_state_stays_bounded_and_right(spark):
    """Over 100 batches of invented updates, what newer bases replace is deleted."""
    import datetime

    from lendwise.sources.tables import LOAN_UPDATES_SCHEMA
    from lendwise.streaming.retention import OwnFolders

    work = tempfile.mkdtemp(prefix="retention-")
    own, day, largest = OwnFolders(spark), datetime.datetime(2026, 1, 1), 0
    kept = os.path.join(work, "changes", "batch_id=-1")  # of an earlier run: must stay
    spark.createDataFrame([], LOAN_UPDATES_SCHEMA).write.parquet(kept)
    update = lambda k: (f"loan{k % 7}", "u", "b", day.date(), None, True, k, "student", "art", 10, day + datetime.timedelta(k), day)
    for k in range(100):
        state.merge_updates(spark, spark.createDataFrame([update(k)], LOAN_UPDATES_SCHEMA).coalesce(1), k, work, 5, own)
        folders = [f for group in ("changes", "base") if os.path.isdir(p := os.path.join(work, group)) for f in os.listdir(p)]
        largest = max(largest, len(folders))
        if k % 33 == 32:  # replayed after a failure
            state.merge_updates(spark, spark.createDataFrame([update(k)], LOAN_UPDATES_SCHEMA), k, work, 5, own)
    assert largest <= 20 and os.path.isdir(kept)
    assert _rows(state.read_state(spark, work), ["loan_id", "overdue_status"]) == sorted((f"loan{k % 7}", k) for k in range(93, 100))


def test_report_log_ignores_a_repeated_arrival(spark, small_tables):
    """Two arrivals with a stop between them give two runs; the first one sent again gives none."""
    from lendwise.plans import streams

    updates = read_loan_updates(spark, small_tables)
    work = tempfile.mkdtemp(prefix="log-")
    feed, out = os.path.join(work, "feed"), os.path.join(work, "out")
    early = updates.where("received_at < '2022-01-01'")
    logs = []
    for arrival in (early, updates.where("received_at >= '2022-01-01'"), early):
        arrival.write.mode("append").parquet(feed)
        streams.start_report_stream(spark, feed, small_tables, out, os.path.join(work, "cp"), interval=None, as_of=None).awaitTermination()
        logs.append(_rows(streams.read_run_log(spark, out), ["run_number", "report_day", "loans", "open_loans", "lost_loans", "refreshed_at"]))
    assert [len(log) for log in logs] == [1, 2, 2] and logs[2] == logs[1] and logs[1][0] == logs[0][0]
    assert streams.read_report_table(spark, out, "lost_loans").count() == logs[1][1][4]


def test_views_need_no_code_for_each_loan(spark, small_tables):
    """The stream keeps the loans in a table, not one by one; a late record and a copy change nothing."""
    updates = read_loan_updates(spark, small_tables)
    work = tempfile.mkdtemp(prefix="view-state-")
    feed, out = os.path.join(work, "feed"), os.path.join(work, "out")
    wanted = {"daily_flows": views.DAILY_FLOWS, "open_loans_by_category": views.OPEN_LOANS_BY_CATEGORY}
    newest = changes.latest_state(updates)
    ids = ["loan_id", "updated_at"]
    late = updates.join(newest.select(ids), ids, "left_anti").select(updates.columns)
    for arrival in (updates.join(newest.select(ids), ids, "left_semi").select(updates.columns), late, updates):
        arrival.write.mode("append").parquet(feed)
        q = views.start_view_stream(spark, feed, wanted, out, os.path.join(work, "checkpoint"), interval=None)
        q.awaitTermination()
        assert not q.lastProgress.stateOperators
        flows = views.read_view(spark, os.path.join(out, "views", "daily_flows"))
        assert _rows(flows, ["date", "checkouts", "returns"]) == _rows(views.daily_flows_view(newest), ["date", "checkouts", "returns"])


def test_report_stream_stores_the_loans_of_a_run_once(spark, small_tables):
    from lendwise.plans import streams

    work = tempfile.mkdtemp(prefix="report-once-")
    feed, out = os.path.join(work, "feed"), os.path.join(work, "out")
    read_loan_updates(spark, small_tables).write.parquet(feed)
    streams.start_report_stream(spark, feed, small_tables, out, os.path.join(work, "cp"), interval=None).awaitTermination()
    run = os.path.join(out, "runs", "run=0")
    loans = streams.read_report_table(spark, out, "enriched_loans").count()
    folders = [f"{kind}/{name}" for kind in ("snapshot", "tables", "work") for name in os.listdir(os.path.join(run, kind))]
    assert [f for f in folders if spark.read.parquet(os.path.join(run, f)).count() == loans] == ["tables/enriched_loans"]
