"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. Its result is
written as Parquet and read again, so a stage can be repeated on its own and a
lost executor costs a re-read, not a recomputation. All stages but the last return the columns
they are given, whatever further columns those are, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.benchmarks import find_leaks
from lendwise.llm.columns import unused_name
from lendwise.llm.lines import keep_lines, line_bitmaps
from lendwise.llm.near_duplicates import link_near_duplicates
from lendwise.llm.packing import pack_documents
from lendwise.llm.quality import fails, quality_ledger
from lendwise.session import materialize
from lendwise.sources.tables import table_path


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy; null and empty texts fail it."""
    return quality_ledger(docs).where(~fails("standard")).select(*docs.columns)


def drop_known_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents left without words."""
    kept = keep_lines(docs, line_bitmaps(docs)).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Repeated rows leave one row. Documents without words are like no other and stay.
    """
    key = unused_name(docs, "row_key")
    kept = link_near_duplicates(docs).where("kept").select(F.col("row_key").alias(key))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; null texts hold none."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return find_leaks(docs, benchmark).where(F.size("leaks") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_known_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
