"""Least squares for many series at once.

Each key's fit needs only the sums of its features, target, feature products
and feature-target products. Spark computes those sums in one grouped
aggregation (combined map-side, so a long or hot series costs no more than a
short one); a small vectorised UDF then solves each key's system of at most a
handful of unknowns. Predictions are plain column arithmetic on the joined
coefficients, inside whole-stage code generation.

When several fits are equally good (too few or collinear training rows), the
solution with the smallest norm of the non-intercept coefficients is taken:
the pseudo-inverse of the centred cross-product matrix gives exactly that.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Eigenvalues of the centred cross-product matrix below this share of the
# largest are treated as zero (collinear directions).
RELATIVE_RANK_TOLERANCE = 1e-10

FIT_SCHEMA = T.StructType(
    [
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coef", T.ArrayType(T.DoubleType())),
    ]
)


def solve_min_norm(
    n: float, sx: np.ndarray, sy: float, sxx: np.ndarray, sxy: np.ndarray
) -> tuple[float, np.ndarray]:
    """Intercept and least-norm coefficients from a key's sums over at least one row."""
    p = len(sx)
    xbar = sx / n
    ybar = sy / n
    cxx = sxx.reshape(p, p) - n * np.outer(xbar, xbar)
    cxx = (cxx + cxx.T) / 2
    cxy = sxy - n * xbar * ybar
    values, vectors = np.linalg.eigh(cxx)
    top = values.max(initial=0.0)
    keep = values > top * RELATIVE_RANK_TOLERANCE if top > 0 else np.zeros(p, dtype=bool)
    inv = np.zeros_like(values)
    inv[keep] = 1.0 / values[keep]
    coef = vectors @ (inv * (vectors.T @ cxy))
    return float(ybar - xbar @ coef), coef


@F.pandas_udf(FIT_SCHEMA)
def _solve(stats: pd.DataFrame) -> pd.DataFrame:
    intercepts, coefs = [], []
    for n, sx, sy, sxx, sxy in zip(
        stats["n"], stats["sx"], stats["sy"], stats["sxx"], stats["sxy"], strict=True
    ):
        if not n:  # nothing to train on: no model, so null predictions
            intercepts.append(None)
            coefs.append(None)
            continue
        b0, w = solve_min_norm(
            float(n),
            np.asarray(sx, dtype=float),
            float(sy),
            np.asarray(sxx, dtype=float),
            np.asarray(sxy, dtype=float),
        )
        intercepts.append(b0)
        coefs.append(w.tolist())
    return pd.DataFrame({"intercept": intercepts, "coef": coefs})


def fit_least_squares(
    train: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Per key: ``intercept`` and ``coef`` (one per feature, in order)."""
    xs = [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    p = len(xs)
    stats = train.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.array(*[F.sum(x) for x in xs]).alias("sx"),
        F.sum(y).alias("sy"),
        F.array(*[F.sum(xs[i] * xs[j]) for i in range(p) for j in range(p)]).alias("sxx"),
        F.array(*[F.sum(x * y) for x in xs]).alias("sxy"),
    )
    fit = _solve(F.struct("n", "sx", "sy", "sxx", "sxy"))
    return stats.select(*keys, fit.alias("fit")).select(*keys, "fit.intercept", "fit.coef")


def linear_prediction(intercept: Column, coef: Column, features: Sequence[str]) -> Column:
    pred = intercept
    for i, f in enumerate(features):
        pred = pred + coef[i] * F.col(f).cast("double")
    return pred


def predict_least_squares(
    rows: DataFrame, fit: DataFrame, keys: Sequence[str], features: Sequence[str], out: str
) -> DataFrame:
    """Add ``out``, the fitted value of each row; null for keys without a fit.

    Keyed fits are joined on the keys (one row per key); a single overall
    fit is read as a scalar subquery, so no join is needed at all.
    """
    if keys:
        joined = rows.join(fit.withColumnsRenamed({"intercept": "_b0", "coef": "_w"}), list(keys),
                           "left")
        return joined.withColumn(
            out, linear_prediction(F.col("_b0"), F.col("_w"), features)
        ).drop("_b0", "_w")
    model = fit.select(F.struct("intercept", "coef").alias("m")).scalar()
    return rows.withColumn(
        out, linear_prediction(model.getField("intercept"), model.getField("coef"), features)
    )
