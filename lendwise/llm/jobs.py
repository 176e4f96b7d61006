"""Corpus jobs: each applies one operator to a table in a folder of Parquet tables.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame with one row
per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.benchmarks import find_leaks
from lendwise.llm.collocations import mine_collocations
from lendwise.llm.licenses import find_licenses
from lendwise.llm.lines import keep_lines, line_bitmaps
from lendwise.llm.near_duplicates import link_near_duplicates
from lendwise.llm.packing import pack_documents
from lendwise.llm.personal_data import FORMATS, KINDS, find_personal_data
from lendwise.llm.quality import fails, quality_ledger
from lendwise.llm.substrings import drop_repeated_passages
from lendwise.llm.token_counts import count_tokens
from lendwise.llm.urls import filter_urls
from lendwise.llm.warc import VERSION_LINE, read_archives, write_archives
from lendwise.session import new_run_dir
from lendwise.sources.tables import table_path

# Hosts and paths whose pages are taken or left out whatever their URL looks like.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of every document and whether the standard policy keeps it."""
    ledger = quality_ledger(read(spark, tables_dir, "documents").select("doc_id", "text"), keep_text=False)
    return ledger.select(
        "doc_id",
        *[f"quality.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        fails("basic").alias("base_failed"),
        (~fails("standard")).alias("kept"),
        "quality.failures",
    )


def deduplicate_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document outside passages of 20 words or more that occur earlier."""
    kept = drop_repeated_passages(read(spark, tables_dir, "documents"))
    return kept.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "repeats"
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80% alike."""
    return link_near_duplicates(read(spark, tables_dir, "documents"), shingle_words=2).drop("row_key")


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document that no earlier document holds."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    kept = keep_lines(docs, line_bitmaps(docs))
    return kept.select(
        "doc_id",
        F.col("line_counts.total").alias("n_lines"),
        F.col("line_counts.dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    judged = filter_urls(read(spark, tables_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def label_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document and where its license phrases stand."""
    found = find_licenses(read(spark, tables_dir, "documents"))
    starts, base = F.col("places.start"), F.array_distinct(F.coalesce("places.label", F.array().cast("array<string>")))
    labels = F.array_union(base, F.coalesce("finds.label", F.array().cast("array<string>")))
    return found.select(
        "doc_id",
        "n_words",
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        "score",
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the work folder and read them back."""
    folder = new_run_dir(spark, "warc")
    write_archives(read(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder, [VERSION_LINE]).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return count_tokens(read(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read(spark, tables_dir, "benchmark"), keep_text=False)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    return pack_documents(read(spark, tables_dir, "documents")).drop("ids")


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most coherent phrases of each language."""
    return mine_collocations(read(spark, tables_dir, "documents"))


def find_private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document, plain formats counted by kind."""
    found = find_personal_data(read(spark, tables_dir, "documents"))
    spelt = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda spans, kind: F.filter(spans, lambda s: s["kind"] == kind)
    both = F.flatten(F.array(*[F.array_sort(of_kind(F.concat("plain", "added"), kind)) for kind in KINDS]))
    return found.select(
        "doc_id",
        *[F.size(of_kind("plain", kind)).cast("long").alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(spelt(F.col("plain")), 256).alias("base_sha256"),
        spelt(both).alias("spans"),
    )
