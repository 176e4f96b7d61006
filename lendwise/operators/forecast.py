"""Back-tests of demand and availability forecasters.

A back-test trains on the oldest four fifths of each series and returns the
remaining hold-out periods with the actual value beside each forecast. Only
:func:`forecast_demand_ahead` looks beyond the data. Forecasts are neither
rounded nor clamped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators import series as ser
from lendwise.operators.holt_winters import forecast_holt_winters
from lendwise.operators.linear import fit_least_squares, predict_least_squares
from lendwise.params import DAYS_PER_WEEK, MONTHS_PER_YEAR, SPLIT_SEED, TRAIN_FRACTION, TREE_MAX_DEPTH

DEMAND_FEATURES = ["time_idx", "month_sin", "month_cos"]
AVAILABILITY_FEATURES = ["time_idx", "dow", "month", "checkouts", "returns"]


def forecast_demand(
    monthly: DataFrame, keys: Sequence[str] = (), train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Least squares of monthly demand on a trend and a yearly harmonic.

    ``monthly`` comes from :func:`series.monthly_demand`. Returns the hold-out
    months of each series with ``predicted_demand``; a series without a
    training month gets null predictions.
    """
    split = ser.chronological_split(ser.demand_features(monthly), train_fraction)
    fit = fit_least_squares(split.where("is_train"), keys, DEMAND_FEATURES, "actual_demand")
    test = split.where(~F.col("is_train"))
    return predict_least_squares(test, fit, keys, DEMAND_FEATURES, "predicted_demand").select(
        *keys, "borrow_date", "time_idx", "actual_demand", "predicted_demand"
    )


def forecast_demand_ahead(
    monthly: DataFrame, keys: Sequence[str] = (), months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Demand of the months after each series, from the back-test's model fitted to all of it."""
    fit = fit_least_squares(ser.demand_features(monthly), keys, DEMAND_FEATURES, "actual_demand")
    ahead = (
        monthly.groupBy(*keys)
        .agg(F.max("borrow_date").alias("last"), F.max("time_idx").alias("last_idx"))
        .select(*keys, "last", "last_idx", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("step"))
        .select(
            *keys,
            F.add_months("last", F.col("step")).alias("borrow_date"),
            (F.col("last_idx") + F.col("step")).alias("time_idx"),
        )
    )
    return predict_least_squares(
        ser.demand_features(ahead), fit, keys, DEMAND_FEATURES, "predicted_demand"
    ).select(*keys, "borrow_date", "time_idx", "predicted_demand")


def availability_split(
    daily: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Availability series with model features and the chronological split."""
    return ser.chronological_split(ser.availability_features(daily), train_fraction)


def forecast_availability_linear(split: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Least squares of available copies on day index, weekday, month and flows."""
    fit = fit_least_squares(
        split.where("is_train"), keys, AVAILABILITY_FEATURES, "available_books"
    )
    test = split.where(~F.col("is_train"))
    return predict_least_squares(
        test, fit, keys, AVAILABILITY_FEATURES, "pred_linear"
    ).select(*keys, "date", "available_books", "pred_linear")


def forecast_availability_holt_winters(
    split: DataFrame, keys: Sequence[str] = (), period: int = DAYS_PER_WEEK
) -> DataFrame:
    """Additive weekly Holt-Winters forecast of available copies over the hold-out."""
    return forecast_holt_winters(split, keys, "available_books", "pred_holt_winters", period)


def forecast_availability_tree(
    split: DataFrame,
    keys: Sequence[str] = (),
    max_depth: int = TREE_MAX_DEPTH,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Depth-limited squared-error regression tree of available copies.

    Fitted with Spark ML (distributed) on the training days. There are as many
    split candidates as the calendar has training days, so for one series every
    distinct value is a candidate, as in an exact tree; each leaf predicts the
    mean of its training days.

    With ``keys`` one pooled tree serves every series, with each series'
    training mean as an extra feature, so series of different sizes share
    structure (weekday, season, flows) while keeping their own level. Series
    without training days get null predictions.
    """
    features = list(AVAILABILITY_FEATURES)
    rows = split
    if keys:
        level = (
            split.where("is_train")
            .groupBy(*keys)
            .agg(F.avg("available_books").alias("series_level"))
        )
        rows = split.join(level, list(keys), "left").where(F.col("series_level").isNotNull())
        features.append("series_level")
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    train = assembler.transform(
        rows.where("is_train").withColumn("label", F.col("available_books").cast("double"))
    )
    last_day = train.agg(F.max("time_idx")).first()[0]
    test = split.where(~F.col("is_train")).select(*keys, "date", "available_books")
    if last_day is None:
        return test.withColumn("pred_tree", F.lit(None).cast("double"))
    tree = DecisionTreeRegressor(
        maxDepth=max_depth,
        maxBins=max(32, int(last_day) + 1),
        minInstancesPerNode=1,
        minInfoGain=0.0,
        seed=seed,
        labelCol="label",
        featuresCol="features",
        predictionCol="pred_tree",
    )
    model = tree.fit(train)
    predicted = model.transform(assembler.transform(rows.where(~F.col("is_train"))))
    if not keys:
        return predicted.select("date", "available_books", "pred_tree")
    return test.join(
        predicted.select(*keys, "date", "pred_tree"), [*keys, "date"], "left"
    )


def compare_availability(split: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Hold-out days with the actual value and all three forecasts, per key."""
    on = [*keys, "date"]
    linear = forecast_availability_linear(split, keys)
    hw = forecast_availability_holt_winters(split, keys).select(*on, "pred_holt_winters")
    tree = forecast_availability_tree(split, keys).select(*on, "pred_tree")
    return (
        linear.join(hw, on, "left")
        .join(tree, on, "left")
        .select(*on, "available_books", "pred_linear", "pred_holt_winters", "pred_tree")
    )
