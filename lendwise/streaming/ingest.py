"""Continuous ingestion of the raw loan text feed.

Each micro-batch is validated with the same rules as the batch ingestion;
valid records are appended to the typed loans table and rejected ones to the
quarantine. Both tables are partitioned by micro-batch id and each batch
overwrites only its own partition, so a batch replayed after a failure
rewrites the same rows instead of adding them twice. With the stream's
checkpoint, a restart resumes after the last committed batch: no record is
lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwise.sources import records
from lendwise.sources.tables import LOAN_RECORDS_SCHEMA
from lendwise.streaming.sources import file_stream, trigger_args

BATCH_COL = "batch_id"


def write_batch_partition(df: DataFrame, batch_id: int, path: str) -> None:
    """Replace partition ``batch_id`` of the Parquet table at ``path``."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def read_batched_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written by micro-batches, without its batch column."""
    return spark.read.parquet(path).drop(BATCH_COL)


def start_ingest_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    interval: str | None = "15 seconds",
    base_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting raw loan records from ``source`` into ``out_dir``.

    Writes ``out_dir/loans`` and ``out_dir/quarantine``. ``interval=None``
    drains the files present and stops.
    """
    loans_path, quarantine_path = f"{out_dir}/loans", f"{out_dir}/quarantine"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        validated = records.validate_records(batch).persist()
        write_batch_partition(records.accepted(validated), batch_id, loans_path)
        write_batch_partition(records.rejected(validated), batch_id, quarantine_path)
        validated.unpersist()

    stream = file_stream(
        spark, source, LOAN_RECORDS_SCHEMA, base_path, max_files_per_trigger
    )
    return (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_args(interval))
        .start()
    )
