"""Scores new checkouts for late return as they arrive in the change feed.

:func:`prepare_scoring` fits the model on past loans once and saves it with the borrowers'
records. The stream reads both when it starts and never fits again. Each batch
writes the scores of its own records to its own partition, so a repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwise.operators import classifier as clf
from lendwise.operators import loans as ln
from lendwise.session import materialize
from lendwise.sources.tables import LOAN_UPDATES_SCHEMA
from lendwise.streaming.ingest import read_batched_table, write_batch_partition
from lendwise.streaming.sources import file_stream, trigger_args

SCORE_COLUMNS = ["loan_id", "user_id", "borrow_date", "prior_loans", "prior_late", "late_probability"]

# What the model and the borrowers' records take from a past loan.
LEARNT_COLUMNS = ["user_id", "borrow_date", "return_date", "reservation_status", "overdue_status", "user_role", "book_category"]


def prepare_scoring(loans: DataFrame, policy: DataFrame, model_dir: str) -> None:
    """Fit the checkout model on all loans that can teach it and save what scoring needs in ``model_dir``.

    The model knows role, category, reservation and the borrower's earlier loans. ``model_dir`` must not exist yet.
    Past loans are looked up in the saved records like new ones, and of each loan only what that takes is kept.
    """
    spark = loans.sparkSession
    loans = materialize(ln.distinct_loans(loans).select(*LEARNT_COLUMNS), "past-loans")
    ln.borrower_records(loans, policy).write.parquet(f"{model_dir}/borrowers")
    features = ln.apply_policy(loans, policy).select(
        "user_id",
        "borrow_date",
        "expected_days",
        "user_role",
        "book_category",
        F.col("reservation_status").cast("int").alias("reservation"),
        F.col("overdue_status").alias(clf.LABEL),
    )
    eligible = clf.eligible_loans(features).where("user_id is not null and borrow_date is not null").drop("expected_days")
    known = ln.with_prior_loans(eligible, spark.read.parquet(f"{model_dir}/borrowers")).drop("user_id", "borrow_date")
    known = materialize(known, "checkout-features")
    encoding = clf.learn_encoding(known, clf.WITHOUT_DURATIONS, ("prior_loans", "prior_late"))
    clf.save_model(spark, clf.fit_late_classifier(known, encoding), f"{model_dir}/model")
    policy.write.parquet(f"{model_dir}/policy")


def start_scoring_stream(
    spark: SparkSession,
    source: str,
    model_dir: str,
    out_dir: str,
    checkpoint: str,
    interval: str | None = "15 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start scoring the loan updates that arrive in ``source`` with the model saved in ``model_dir``.

    Scores go to ``out_dir/scores``; :func:`read_scores` gives one per loan. Started again
    with the same folders, the stream goes on where it stopped. ``interval=None``
    drains the files present and stops.
    """
    model = clf.load_model(spark, f"{model_dir}/model")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        first = _checkouts(batch.select(*[c for c in batch.columns if c != "received_at"]))
        features = ln.apply_policy(first, spark.read.parquet(f"{model_dir}/policy")).withColumn(
            "reservation", F.col("reservation_status").cast("int")
        )
        scored = clf.score_loans(ln.with_prior_loans(features, spark.read.parquet(f"{model_dir}/borrowers")), model)
        write_batch_partition(scored.select(*SCORE_COLUMNS, "updated_at"), batch_id, f"{out_dir}/scores")

    stream = file_stream(spark, source, LOAN_UPDATES_SCHEMA, None, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_args(interval))
        .start()
    )


def _checkouts(records: DataFrame) -> DataFrame:
    """Each loan's earliest record."""
    row = F.struct(*[F.col(c) for c in records.columns])
    return records.groupBy("loan_id").agg(F.min_by(row, "updated_at").alias("first")).select("first.*")


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """One score per loan: that of its checkout, even if a later record arrived first."""
    return _checkouts(read_batched_table(spark, f"{out_dir}/scores")).select(*SCORE_COLUMNS)
