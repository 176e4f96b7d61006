"""A current-state loans table kept up to date from the loan change feed.

The table is log-structured, so a micro-batch costs work in proportion to
its own size rather than to the whole table:

* ``changes/batch_id=N`` holds batch N reduced to the latest update per loan;
  the batch overwrites only its own folder.
* ``base/through=N`` is a compacted copy: one row per loan over every change
  up to batch N. Every ``compact_every`` batches a new base is written from
  the previous base and the changes since.

Reading the table takes, per loan, the latest row among the newest base and
the changes after it. "Latest update wins" is associative, commutative and
idempotent, so late or out-of-order records, replayed copies, and a batch
replayed after a failure (whether or not it reached the table) all leave the
same state. Each step reads only versions older than the batch it writes,
so a replay recomputes exactly what the first attempt wrote.

Once a batch after the newest base begins, that base's own batch can't be replayed any more.
What the base before it replaced is deleted then: one older base and the changes since stay for
readers that began earlier.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwise.operators.changes import STATE_COLUMNS, latest_state
from lendwise.sources.tables import LOAN_UPDATES_SCHEMA
from lendwise.streaming.retention import OwnFolders
from lendwise.streaming.sources import file_stream, trigger_args

BATCH_COL = "batch_id"
BASE_COL = "through"

# Batches between compactions of the change log into a new base.
DEFAULT_COMPACT_EVERY = 20

STATE_DDL = (
    "loan_id string, user_id string, book_id string, borrow_date date, return_date date, "
    "reservation_status boolean, overdue_status int, user_role string, book_category string, "
    "checkout_hour int, updated_at timestamp_ntz"
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STATE_DDL)


def state_as_of(
    spark: SparkSession, state_dir: str, before: int | None = None, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """One row per loan id from the base and changes older than batch ``before``.

    Without ``before`` every stored batch counts. ``columns`` are those that the table was written with.
    """
    base_path, changes_path = f"{state_dir}/base", f"{state_dir}/changes"
    parts = []
    through = None
    if _exists(spark, base_path):
        bases = spark.read.parquet(base_path)
        if before is not None:
            bases = bases.where(F.col(BASE_COL) < before)
        through = bases.agg(F.max(BASE_COL)).scalar()
        parts.append(bases.where(F.col(BASE_COL) == through).select(*columns))
    if _exists(spark, changes_path):
        changes = spark.read.parquet(changes_path)
        if before is not None:
            changes = changes.where(F.col(BATCH_COL) < before)
        if through is not None:
            changes = changes.where(
                through.isNull() | (F.col(BATCH_COL) > through)
            )
        parts.append(changes.select(*columns))
    if not parts:
        return _empty(spark).select(*columns)
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return latest_state(combined, columns)


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current state: one row per loan id, ten loan columns and ``updated_at``."""
    return state_as_of(spark, state_dir)


def merge_updates(
    spark: SparkSession,
    updates: DataFrame,
    batch_id: int,
    state_dir: str,
    compact_every: int = DEFAULT_COMPACT_EVERY,
    own: OwnFolders | None = None,
    columns: Sequence[str] = STATE_COLUMNS,
) -> DataFrame:
    """Add a batch of loan updates to the state table (and compact when due).

    Returns the batch as stored: the latest update per loan, with ``columns``. With ``own``,
    folders written through it that newer ones replace are deleted.
    """
    if own:
        bases = [n for n in own.numbers("base") if n < batch_id]
        if len(bases) > 1:
            own.drop("changes", bases[-2] + 1)
            own.drop("base", bases[-2])
    changes = f"{state_dir}/changes/{BATCH_COL}={batch_id}"
    latest_state(updates, columns).write.mode("overwrite").parquet(changes)
    if own:
        own.add("changes", batch_id, changes)
    if (batch_id + 1) % compact_every == 0:
        base = f"{state_dir}/base/{BASE_COL}={batch_id}"
        state_as_of(spark, state_dir, before=batch_id + 1, columns=columns).write.mode("overwrite").parquet(base)
        if own:
            own.add("base", batch_id, base)
    return spark.read.parquet(changes)


def start_state_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    interval: str | None = "15 seconds",
    refresh: Callable[[DataFrame, int], None] | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start merging loan updates from ``source`` into ``out_dir/state``.

    ``refresh(state, batch_id)`` runs after each merge with the state as of
    that batch. ``interval=None`` drains the files present and stops.
    """
    state_dir = f"{out_dir}/state"
    own = OwnFolders(spark)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merge_updates(spark, batch, batch_id, state_dir, compact_every, own)
        if refresh is not None:
            refresh(state_as_of(spark, state_dir, before=batch_id + 1), batch_id)

    stream = file_stream(spark, source, LOAN_UPDATES_SCHEMA, None, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_args(interval))
        .start()
    )
