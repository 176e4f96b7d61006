"""Late-return classifier: encoding, fitting, scoring and accuracy.

The model is a binary logistic regression of the stored overdue status on
``days_borrowed``, ``days_since_due``, the reservation flag and one-hot
borrower role and loan category, minimising half the squared norm of the
weights plus the summed log-loss (intercept unpenalised), features unscaled.

Note that the label, "kept past the allowance", is essentially
``days_since_due > 0``, one of the features: with the durations included the
model restates who is already late, and its accuracy says little.
:data:`WITHOUT_DURATIONS` fits the same model on reservation, role and
category only.

Scale: training rows are first collapsed to distinct feature vectors with a
count, used as instance weights; the weighted log-loss is exactly the summed
one. The number of distinct vectors is bounded by the
range of loan durations times the number of roles and categories, however
many loans there are. Scoring is plain column arithmetic with the fitted
coefficients, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.params import LATE_CUTOFF
from lendwise.session import materialize

DURATION_FEATURES = ["days_borrowed", "days_since_due"]
CATEGORICAL_FEATURES = ["user_role", "book_category"]
LABEL = "violation_label"

WITH_DURATIONS = True
WITHOUT_DURATIONS = False

# Most levels that a role or category may have among training rows. Each is a feature of the
# model, whose fit takes memory in proportion to the square of their number.
MAX_LEVELS = 1000

# Newton-step cap and convergence tolerances: largest relative weight change,
# and remaining improvement relative to the objective.
MAX_ITER = 100
TOLERANCE = 1e-9
DECREMENT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Encoding:
    """Levels of each categorical feature, learnt on training rows."""

    levels: dict[str, list[str]]
    with_durations: bool = WITH_DURATIONS
    more_numeric: tuple[str, ...] = ()

    @property
    def numeric(self) -> list[str]:
        return (DURATION_FEATURES if self.with_durations else []) + ["reservation", *self.more_numeric]

    @property
    def names(self) -> list[str]:
        names = list(self.numeric)
        for col in CATEGORICAL_FEATURES:
            names += [f"{col}={level}" for level in self.levels[col]]
        return names

    def columns(self) -> list[Column]:
        """Feature columns in order; null or unseen levels encode as all zeros."""
        cols = [F.col(c).cast("double") for c in self.numeric]
        for col in CATEGORICAL_FEATURES:
            cols += [
                F.when(F.col(col) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
                for level in self.levels[col]
            ]
        return cols


@dataclass(frozen=True)
class LateModel:
    encoding: Encoding
    intercept: float | None  # null without two classes to learn from
    coefficients: list[float]
    training_rows: int

    def margin(self) -> Column:
        """Linear score; null without an allowance or a reservation flag."""
        score = F.lit(self.intercept)
        for weight, col in zip(self.coefficients, self.encoding.columns(), strict=True):
            score = score + F.lit(weight) * col
        unknown = F.col("expected_days").isNull() | F.col("reservation").isNull()
        return F.when(unknown, F.lit(None).cast("double")).otherwise(score)


def eligible_loans(features: DataFrame) -> DataFrame:
    """Loans the model can learn from: known allowance, label and reservation."""
    return features.where(
        F.col("expected_days").isNotNull()
        & F.col(LABEL).isNotNull()
        & F.col("reservation").isNotNull()
    )


def learn_encoding(
    train: DataFrame, with_durations: bool = WITH_DURATIONS, more_numeric: tuple[str, ...] = ()
) -> Encoding:
    """Sorted distinct non-null levels of role and category among training rows.

    Raises ``ValueError`` if a column has more than ``MAX_LEVELS``: it is then free text
    rather than a category, and no level is left out silently.
    """
    levels = {}
    for col in CATEGORICAL_FEATURES:
        found = train.select(col).where(F.col(col).isNotNull()).distinct().limit(MAX_LEVELS + 1).collect()
        if len(found) > MAX_LEVELS:
            raise ValueError(f"{col} has more than {MAX_LEVELS} levels among the training loans; map them to categories first")
        levels[col] = sorted(r[col] for r in found)
    return Encoding(levels, with_durations, more_numeric)


def encode_features(df: DataFrame, encoding: Encoding) -> DataFrame:
    """The model's feature vector of each row as an array, in ``encoding.names`` order."""
    return df.withColumn("features", F.array(*encoding.columns()))


TERMS_SCHEMA = "loss double, grad array<double>, hess array<double>"


def _objective_terms(data: DataFrame, weights: np.ndarray, n_features: int):
    """Summed weighted log-loss, its gradient and Hessian at ``weights``.

    Each partition reduces its collapsed training rows to one row of partial
    sums with NumPy (Arrow batches in, a few hundred numbers out); the
    partials are added on the driver. Column 0 of the design is the intercept.
    """
    k = n_features + 1
    w = np.asarray(weights, dtype=float)
    names = [f"f{i}" for i in range(n_features)]

    def partial_sums(batches):
        loss, grad, hess = 0.0, np.zeros(k), np.zeros((k, k))
        for pdf in batches:
            x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in names])
            y = pdf["label"].to_numpy(dtype=float)
            count = pdf["weight"].to_numpy(dtype=float)
            margin = x @ w
            prob = 0.5 * (1.0 + np.tanh(0.5 * margin))
            loss += float(np.sum(count * (np.logaddexp(0.0, margin) - y * margin)))
            grad += x.T @ (count * (prob - y))
            hess += (x * (count * prob * (1.0 - prob))[:, None]).T @ x
        yield pd.DataFrame({"loss": [loss], "grad": [grad.tolist()], "hess": [hess.ravel().tolist()]})

    loss, grad, hess = 0.0, np.zeros(k), np.zeros(k * k)
    for row in data.mapInPandas(partial_sums, TERMS_SCHEMA).collect():
        loss += row["loss"]
        grad += np.asarray(row["grad"], dtype=float)
        hess += np.asarray(row["hess"], dtype=float)
    return loss, grad, hess.reshape(k, k)


def _newton(data: DataFrame, n_features: int, start_intercept: float = 0.0) -> np.ndarray:
    """Minimise summed log-loss + ||w||^2 / 2 (intercept unpenalised) by damped Newton."""
    k = n_features + 1
    penalty = np.eye(k)
    penalty[0, 0] = 0.0
    weights = np.zeros(k)
    weights[0] = start_intercept
    loss, grad, hess = _objective_terms(data, weights, n_features)
    objective = loss
    for _ in range(MAX_ITER):
        g = grad + penalty @ weights
        h = hess + penalty
        try:
            step_dir = np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            step_dir = np.linalg.lstsq(h, g, rcond=None)[0]
        slope = float(g @ step_dir)
        # Half the squared Newton decrement bounds the remaining improvement.
        if slope / 2 <= DECREMENT_TOLERANCE * (1.0 + abs(objective)):
            break
        step = 1.0
        while True:
            candidate = weights - step * step_dir
            c_loss, c_grad, c_hess = _objective_terms(data, candidate, n_features)
            c_objective = c_loss + 0.5 * float(candidate[1:] @ candidate[1:])
            if c_objective <= objective - 1e-4 * step * slope or step < 1e-8:
                break
            step /= 2
        moved = float(np.max(np.abs(candidate - weights)))
        weights, objective, grad, hess = candidate, c_objective, c_grad, c_hess
        if moved <= TOLERANCE * (1.0 + float(np.max(np.abs(weights)))):
            break
    else:
        raise RuntimeError(f"the late-return model has not converged in {MAX_ITER} steps")
    return weights


def fit_late_classifier(train: DataFrame, encoding: Encoding) -> LateModel:
    """Fit the penalised logistic regression on training rows.

    Training rows are collapsed to distinct feature vectors with a count,
    written to the checkpoint folder, and the objective is minimised by damped Newton steps; each
    step is one Spark job whose partitions return their partial gradient and
    Hessian (a few hundred numbers each). Newton converges in a handful of steps even when the
    classes are nearly separable, where first-order methods crawl.
    """
    raw = encoding.numeric + CATEGORICAL_FEATURES
    collapsed = train.groupBy(*raw, LABEL).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    data = collapsed.select(
        *[c.alias(f"f{i}") for i, c in enumerate(encoding.columns())],
        F.col(LABEL).cast("double").alias("label"),
        "weight",
    )
    data = materialize(data, "late-model-rows")
    stats = data.agg(
        F.sum("weight").alias("n"),
        F.sum(F.col("weight") * F.col("label")).alias("positives"),
        F.collect_set("label").alias("labels"),
    ).first()
    n_train = int(stats["n"] or 0)
    labels = set(stats["labels"] or [])
    if not labels <= {0.0, 1.0}:
        raise ValueError(f"late-return labels must be 0 or 1, found {sorted(labels)}")
    if len(labels) < 2:
        # A young desk has no late returns yet: no model, so null scores.
        return LateModel(encoding, None, [None] * len(encoding.names), n_train)
    # Start from the best intercept-only model: the log-odds of the base rate.
    rate = stats["positives"] / n_train
    weights = _newton(data, len(encoding.names), float(np.log(rate / (1.0 - rate))))
    return LateModel(
        encoding=encoding,
        intercept=float(weights[0]),
        coefficients=[float(w) for w in weights[1:]],
        training_rows=n_train,
    )


def score_loans(df: DataFrame, model: LateModel, cutoff: float = LATE_CUTOFF) -> DataFrame:
    """Add ``margin``, ``late_probability`` and ``predicted_late`` (probability >= cutoff)."""
    scored = df.withColumn("margin", model.margin())
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return scored.withColumn("late_probability", probability).withColumn(
        "predicted_late", F.col("late_probability") >= F.lit(cutoff)
    )


MODEL_SCHEMA = (
    "levels map<string, array<string>>, with_durations boolean, more_numeric array<string>, "
    "intercept double, coefficients array<double>, training_rows long"
)


def save_model(spark: SparkSession, model: LateModel, path: str) -> None:
    """Write a fitted model as a table of one row at ``path``, which must not exist yet."""
    e = model.encoding
    row = (e.levels, e.with_durations, list(e.more_numeric), model.intercept, model.coefficients, model.training_rows)
    spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> LateModel:
    """The model that :func:`save_model` wrote to ``path``."""
    row = spark.read.schema(MODEL_SCHEMA).parquet(path).first()
    encoding = Encoding(row["levels"], row["with_durations"], tuple(row["more_numeric"]))
    return LateModel(encoding, row["intercept"], row["coefficients"], row["training_rows"])


def classifier_accuracy(test: DataFrame, model: LateModel) -> DataFrame:
    """Test rows and the share whose predicted class (probability > 0.5) is the label."""
    predicted = (model.margin() > 0).cast("int")
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((predicted == F.col(LABEL)).cast("double")).alias("accuracy"),
    )


def coefficient_table(df_session, model: LateModel) -> DataFrame:
    """The fitted model as rows of (feature, coefficient), intercept first."""
    rows = [("intercept", model.intercept)] + list(
        zip(model.encoding.names, model.coefficients, strict=True)
    )
    return df_session.createDataFrame(rows, "feature string, coefficient double")


def calibration(test: DataFrame, model: LateModel, bands: int = 10) -> DataFrame:
    """Labelled loans per band of fitted probability: mean probability beside the late share.

    All bands have a row; an empty one has null shares. The last band includes 1.
    """
    scored = score_loans(test, model).where(F.col("late_probability").isNotNull())
    band = F.lit(1)
    for k in range(1, bands):
        band = band + (F.col("late_probability") >= k / bands).cast("int")
    found = scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col(LABEL) == 1).alias("late_loans"),
        F.avg("late_probability").alias("mean_probability"),
    )
    all_bands = test.sparkSession.range(1, bands + 1).select(F.col("id").cast("int").alias("band"))
    return all_bands.join(found, "band", "left").select(
        "band",
        F.coalesce("loans", F.lit(0)).alias("loans"),
        F.coalesce("late_loans", F.lit(0)).alias("late_loans"),
        "mean_probability",
        (F.col("late_loans") / F.col("loans")).alias("late_share"),
    )
