"""Late-return risk jobs: split, fit, accuracy and scoring of open loans.

The per-loan features are computed once from the distinct loans and
written into the session's checkpoint folder; the split, the fit, the
accuracy and the scoring all read that copy instead of re-shuffling the loans.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.text import risk_label
from lendwise.operators import catalog as cat
from lendwise.operators import classifier as clf
from lendwise.operators import loans as ln
from lendwise.operators import split as sp
from lendwise.params import REPORT_DAY, RISK_LABELS, TOP_RISKS
from lendwise.session import materialize
from lendwise.sources.tables import read_books, read_loans, read_policy

SCORED_COLUMNS = ["loan_id", "user_id", "book_title", "borrow_date", "late_probability",
                  "predicted_late"]


@dataclass
class LateRiskRun:
    features: DataFrame
    split: DataFrame
    model: clf.LateModel

    @property
    def test(self) -> DataFrame:
        return self.split.where("is_test")

    def scored_open_loans(self) -> DataFrame:
        """Every open loan, training rows included, with its score."""
        return clf.score_loans(ln.open_loans(self.features), self.model)


def loan_features(
    spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY
) -> DataFrame:
    loans = ln.distinct_loans(read_loans(spark, tables_dir))
    features = ln.violation_features(loans, read_policy(spark, tables_dir), as_of)
    return materialize(features, "loan-features")


def train_late_model(
    features: DataFrame, with_durations: bool = clf.WITH_DURATIONS
) -> LateRiskRun:
    """Split the eligible loans and fit the classifier on the training side."""
    split = sp.stratified_split(clf.eligible_loans(features), clf.LABEL)
    train = split.where(~F.col("is_test"))
    encoding = clf.learn_encoding(train, with_durations)
    return LateRiskRun(features, split, clf.fit_late_classifier(train, encoding))


def _run(
    spark: SparkSession, tables_dir: str, as_of: datetime.date, with_durations: bool = True
) -> LateRiskRun:
    return train_late_model(loan_features(spark, tables_dir, as_of), with_durations)


def _titled(df: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = cat.dedupe_catalog(read_books(spark, tables_dir))
    return df.join(catalog.select("book_id", "book_title"), "book_id", "left")


def riskiest_first(scored: DataFrame) -> list:
    """Order of the risk lists: probability, then margin, then loan id; unscored last."""
    return [
        F.col("late_probability").desc_nulls_last(),
        F.col("margin").desc_nulls_last(),
        F.col("loan_id").asc(),
    ]


def stratified_split(spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY) -> DataFrame:
    """Seeded 25% test split of the model-ready loans, keeping label shares."""
    features = loan_features(spark, tables_dir, as_of)
    return sp.stratified_split(clf.eligible_loans(features), clf.LABEL).select(
        "loan_id", "violation_label", "is_test"
    )


def encode_features(spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY) -> DataFrame:
    """Model-ready loans with the encoded feature vector (levels from training rows)."""
    features = loan_features(spark, tables_dir, as_of)
    split = sp.stratified_split(clf.eligible_loans(features), clf.LABEL)
    encoding = clf.learn_encoding(split.where(~F.col("is_test")))
    return clf.encode_features(split, encoding).select(
        "loan_id", "is_test", "violation_label", "features"
    )


def fit_late_classifier(spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY) -> DataFrame:
    """The fitted late-return model as (feature, coefficient) rows."""
    return clf.coefficient_table(spark, _run(spark, tables_dir, as_of).model)


def classifier_accuracy(spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY) -> DataFrame:
    """Hold-out size and accuracy of the late-return classifier."""
    run = _run(spark, tables_dir, as_of)
    return clf.classifier_accuracy(run.test, run.model)


def score_open_loans(spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY) -> DataFrame:
    """Margin, probability and late flag of every open loan."""
    return _run(spark, tables_dir, as_of).scored_open_loans().select(
        "loan_id", "margin", "late_probability", "predicted_late"
    )


def late_risk_scoring(spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY) -> DataFrame:
    """Open loans with borrower, title, borrow date and late-return probability."""
    scored = _run(spark, tables_dir, as_of).scored_open_loans()
    return _titled(scored, spark, tables_dir).select(*SCORED_COLUMNS)


def late_classifier_without_durations(spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY) -> DataFrame:
    """Scores from the model without the two duration features."""
    scored = _run(spark, tables_dir, as_of, clf.WITHOUT_DURATIONS).scored_open_loans()
    return _titled(scored, spark, tables_dir).select(*SCORED_COLUMNS)


def top_late_risks(spark: SparkSession, tables_dir: str, k: int = TOP_RISKS, as_of: datetime.date = REPORT_DAY) -> DataFrame:
    """The open loans most likely to come back late."""
    scored = _run(spark, tables_dir, as_of).scored_open_loans()
    top = scored.orderBy(*riskiest_first(scored)).limit(k)
    return _titled(top, spark, tables_dir).select(*SCORED_COLUMNS)


def late_risk_calibration(spark: SparkSession, tables_dir: str, as_of: datetime.date = REPORT_DAY) -> DataFrame:
    """Hold-out loans in ten bands of late probability, with the share that really was late."""
    run = _run(spark, tables_dir, as_of)
    return clf.calibration(run.test, run.model)


def late_risk_at_checkout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late probability of the later loans, from what the desk knew when they were borrowed.

    Loans of the first four fifths of the days train the model. Besides role,
    category and reservation it knows the borrower's earlier loans, and how
    many of them had run late. Null without both labels to learn from.
    """
    loans = ln.distinct_loans(read_loans(spark, tables_dir))
    policy = read_policy(spark, tables_dir)
    known = materialize(
        clf.eligible_loans(ln.violation_features(loans, policy)).join(ln.borrower_history(loans, policy), "loan_id"),
        "checkout-features",
    )
    first, last = known.agg(F.min("borrow_date"), F.max("borrow_date")).first()
    days = (last - first).days + 1 if first else 0
    later = F.datediff("borrow_date", F.lit(first).cast("date")) >= days * 4 // 5
    train = known.where(~later)
    encoding = clf.learn_encoding(train, clf.WITHOUT_DURATIONS, ("prior_loans", "prior_late"))
    model = clf.fit_late_classifier(train, encoding)
    return clf.score_loans(known.where(later), model).select(
        "loan_id", "prior_loans", "prior_late", "violation_label", "late_probability"
    )


def risk_labels(spark: SparkSession, tables_dir: str, k: int = RISK_LABELS, as_of: datetime.date = REPORT_DAY) -> DataFrame:
    """Chart labels of the riskiest open loans: short title, bar, role initial."""
    scored = _run(spark, tables_dir, as_of).scored_open_loans()
    top = scored.orderBy(*riskiest_first(scored)).limit(k)
    return _titled(top, spark, tables_dir).select(
        "loan_id", risk_label(F.col("book_title"), F.col("user_role")).alias("label"),
        "late_probability",
    )


# The later loans and what was known of their borrowers, without the model's probability.
CHECKOUT_HISTORY_SQL = """
WITH l AS (
  SELECT d.*, borrow_date + expected_days AS due
  FROM (SELECT DISTINCT * FROM loans) d LEFT JOIN loan_policy USING (user_role)),
e AS (
  SELECT * FROM l
  WHERE due IS NOT NULL AND overdue_status IS NOT NULL AND reservation_status IS NOT NULL),
s AS (SELECT min(borrow_date) AS first, max(borrow_date) - min(borrow_date) + 1 AS days FROM e)
SELECT e.loan_id, count(p.loan_id) AS prior_loans,
       count(p.loan_id) FILTER (p.due < e.borrow_date AND (p.return_date IS NULL OR p.due < p.return_date))
         AS prior_late,
       any_value(e.overdue_status) AS violation_label
FROM e CROSS JOIN s LEFT JOIN l p ON p.user_id = e.user_id AND p.borrow_date < e.borrow_date
WHERE e.borrow_date - s.first >= s.days * 4 // 5
GROUP BY e.loan_id
"""
