"""Hold-out error metrics of the back-tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.stats import mean_absolute_error, r_squared

# Model names shown on the scoreboard.
DEMAND_MODEL = "Demand Linear Regression"
LINEAR_MODEL = "Availability Linear Regression"
HOLT_WINTERS_MODEL = "Availability Holt-Winters"
TREE_MODEL = "Availability Decision Tree Regressor"


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Rows, mean absolute error and R² per key over rows with a prediction."""
    pred = F.col(predicted)
    act = F.when(pred.isNotNull(), F.col(actual))
    return df.groupBy(*keys).agg(
        F.count(act).alias("rows"),
        mean_absolute_error(act, pred).alias("mae"),
        r_squared(act, pred).alias("r2"),
    )


def model_scoreboard(
    demand: DataFrame, availability: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """MAE and R² of the four regressors, one row per model (and key).

    ``demand`` is the demand back-test and ``availability`` the three-way
    availability comparison; their hold-out rows are stacked by model.
    """
    stacked = demand.select(
        *keys,
        F.lit(DEMAND_MODEL).alias("model"),
        F.col("actual_demand").cast("double").alias("actual"),
        F.col("predicted_demand").alias("predicted"),
    ).unionByName(
        availability.select(
            *keys,
            F.col("available_books").cast("double").alias("actual"),
            F.inline(
                F.array(
                    F.struct(F.lit(LINEAR_MODEL).alias("model"), F.col("pred_linear").alias("predicted")),
                    F.struct(
                        F.lit(HOLT_WINTERS_MODEL).alias("model"),
                        F.col("pred_holt_winters").alias("predicted"),
                    ),
                    F.struct(F.lit(TREE_MODEL).alias("model"), F.col("pred_tree").alias("predicted")),
                )
            ),
        ).select(*keys, "model", "actual", "predicted")
    )
    return regression_metrics(stacked, "actual", "predicted", [*keys, "model"]).select(
        *keys, "model", "mae", "r2"
    )
