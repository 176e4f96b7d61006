"""Report views kept current from the loan change feed.

The live views (checkouts and returns per day, open loans per category) are
maintained incrementally. Beside them the stream keeps a state table with what the
views need of each loan's latest update (see :mod:`lendwise.streaming.state`). When a
micro-batch brings a newer update for a loan, the loan's previous state counts with
sign -1 and its new state with sign +1; records older than the stored state,
and replayed copies, add nothing. Each view then adds the batch's signed
contributions to its previous version and writes the result as a new
version named by the batch id.

Per trigger the stored loans are read and matched with those of the batch, without
running code for each loan; only the batch and the small views are regrouped. A batch
replayed after a failure sees the state before it and the same previous view version,
so it rewrites the same version: no double counting. Versions that newer ones replaced
are deleted.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwise.operators import series as ser
from lendwise.operators.changes import STATE_COLUMNS
from lendwise.operators.loans import open_loans
from lendwise.sources.tables import LOAN_UPDATES_SCHEMA
from lendwise.streaming.retention import OwnFolders
from lendwise.streaming.sources import file_stream, trigger_args
from lendwise.streaming.state import merge_updates, state_as_of

VERSION_COL = "version"

# Versions of a view that stay: the newest, the one it was made from, and one for slow readers.
KEPT_VERSIONS = 3


def signed_changes(known: DataFrame, newest: DataFrame) -> DataFrame:
    """Rows with ``sign`` 1 for loans whose update in ``newest`` is new, and -1 for what it replaces.

    Both tables hold one row per loan and the same columns, ``updated_at`` among them.
    """
    old = F.struct(*newest.columns)
    replaced = known.join(newest.select("loan_id"), "loan_id", "left_semi").select("loan_id", old.alias("old"))
    changed = newest.join(replaced, "loan_id", "left").where("old is null or updated_at > old.updated_at")
    rows = F.array(F.struct(F.lit(1).alias("sign"), old.alias("loan")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("loan")))
    return changed.select(F.inline(rows)).where("loan is not null").select("sign", "loan.*")


@dataclass(frozen=True)
class View:
    """A view maintained by adding signed contributions.

    ``delta`` turns signed rows of the loan columns ``needs`` into per-key value changes; rows whose
    values all end at zero are dropped.
    """

    needs: tuple[str, ...]
    keys: tuple[str, ...]
    values: tuple[str, ...]
    delta: Callable[[DataFrame], DataFrame]


def _flows_delta(signed: DataFrame) -> DataFrame:
    events = signed.select(
        "sign",
        F.inline(
            F.array(
                F.struct(F.col("borrow_date").alias("date"), F.col("sign").alias("c"),
                         F.lit(0).alias("r")),
                F.struct(F.col("return_date").alias("date"), F.lit(0).alias("c"),
                         F.col("sign").alias("r")),
            )
        ),
    )
    return (
        events.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.sum("c").cast("long").alias("checkouts"), F.sum("r").cast("long").alias("returns"))
    )


def _open_delta(signed: DataFrame) -> DataFrame:
    return (
        signed.where(F.col("return_date").isNull())
        .groupBy("book_category")
        .agg(F.sum("sign").cast("long").alias("open_loans"))
    )


DAILY_FLOWS = View(("borrow_date", "return_date"), ("date",), ("checkouts", "returns"), _flows_delta)
OPEN_LOANS_BY_CATEGORY = View(("return_date", "book_category"), ("book_category",), ("open_loans",), _open_delta)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers n of the finished folders ``name=n`` under ``path``, in order."""
    if not _exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    entries = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [entry.getPath().getName() for entry in entries]
    numbers = sorted(int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}="))
    return [n for n in numbers if _exists(spark, f"{path}/{name}={n}/_SUCCESS")]


def read_view(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The latest version of a view (before version ``before`` when given), or None.

    Versions are found by their folders: the newest may well have no rows.
    """
    versions = [n for n in numbered_folders(spark, path, VERSION_COL) if before is None or n < before]
    return spark.read.parquet(f"{path}/{VERSION_COL}={versions[-1]}") if versions else None


def apply_delta(
    spark: SparkSession, view: View, signed: DataFrame, path: str, batch_id: int
) -> None:
    """Write version ``batch_id`` of the view: previous version plus this batch's delta."""
    delta = view.delta(signed)
    previous = read_view(spark, path, before=batch_id)
    combined = delta if previous is None else previous.unionByName(delta)
    merged = combined.groupBy(*view.keys).agg(
        *[F.sum(v).cast("long").alias(v) for v in view.values]
    )
    keep = None
    for v in view.values:
        cond = F.col(v) != 0
        keep = cond if keep is None else keep | cond
    merged.where(keep).write.mode("overwrite").parquet(f"{path}/{VERSION_COL}={batch_id}")


def start_view_stream(
    spark: SparkSession,
    source: str,
    views: dict[str, View],
    out_dir: str,
    checkpoint: str,
    interval: str | None = "15 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start maintaining ``views`` (name -> view) under ``out_dir/views/<name>``.

    The loans' latest updates are kept in ``out_dir/state``.
    """
    own = OwnFolders(spark)
    state_dir = f"{out_dir}/state"
    needed = {"loan_id", "updated_at"}.union(*[view.needs for view in views.values()])
    columns = [c for c in STATE_COLUMNS if c in needed]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        newest = merge_updates(spark, batch, batch_id, state_dir, own=own, columns=columns)
        signed = signed_changes(state_as_of(spark, state_dir, before=batch_id, columns=columns), newest).persist()
        for name, view in views.items():
            path = f"{out_dir}/views/{name}"
            apply_delta(spark, view, signed, path, batch_id)
            own.add(name, batch_id, f"{path}/{VERSION_COL}={batch_id}")
            own.keep_last(name, KEPT_VERSIONS)
        signed.unpersist()

    stream = file_stream(spark, source, LOAN_UPDATES_SCHEMA, None, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_args(interval))
        .start()
    )


# --- the same views computed from a whole current-state table ---------------


def daily_flows_view(state: DataFrame) -> DataFrame:
    """Checkouts and returns per day over the loans' current states."""
    return ser.daily_flows(state)


def open_loans_by_category_view(state: DataFrame) -> DataFrame:
    """Loans currently out per category (null category is a row of its own)."""
    return open_loans(state).groupBy("book_category").agg(
        F.count(F.lit(1)).alias("open_loans")
    )


def write_view(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def stamp(df: DataFrame, run: int, at: datetime.datetime) -> DataFrame:
    """Add the run number and the time the run was refreshed."""
    return df.withColumns(
        {"run": F.lit(run).cast("long"), "refreshed_at": F.lit(at).cast("timestamp")}
    )

