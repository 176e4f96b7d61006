"""Streaming readers of the loan feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    base_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing under ``path``, read as a stream with a fixed schema.

    ``path`` is normally a folder new files land in. ``base_path`` is needed
    when ``path`` names a single file (its folder), so that partition discovery
    starts there. ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def trigger_args(interval: str | None) -> dict:
    """Trigger settings: a processing-time interval, or drain what is there and stop."""
    if interval is None:
        return {"availableNow": True}
    return {"processingTime": interval}
