"""Demand and availability back-tests as named jobs over a folder of tables.

Each job builds its series once - monthly demand or daily availability, a
few thousand rows per series whatever the loan volume - writes it into the
session's checkpoint folder, and fits every model from that copy. The fits
(bounds, zero-filling, sums for least squares, hold-out rows) then never
re-read or re-shuffle the loans, and a lost executor costs a re-read of the
written series rather than of the loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators import catalog as cat
from lendwise.operators import forecast as fc
from lendwise.operators import loans as ln
from lendwise.operators import metrics as mt
from lendwise.operators import series as ser
from lendwise.session import materialize
from lendwise.sources.tables import read_books, read_loans


def _loans(spark: SparkSession, tables_dir: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct loans; loans with a null series key are dropped before de-duplicating."""
    return ln.distinct_loans_with(read_loans(spark, tables_dir), *keys)


def _availability_split(
    spark: SparkSession, tables_dir: str, keys: tuple[str, ...] = ()
) -> DataFrame:
    daily = ser.availability_series(
        _loans(spark, tables_dir, keys), cat.dedupe_catalog(read_books(spark, tables_dir)), keys
    )
    return materialize(fc.availability_split(daily), "availability-series")


def _demand_backtest(spark: SparkSession, tables_dir: str, keys: tuple[str, ...] = ()) -> DataFrame:
    monthly = materialize(
        ser.monthly_demand(_loans(spark, tables_dir, keys), keys), "monthly-demand"
    )
    return fc.forecast_demand(monthly, keys)


def forecast_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly demand back-test: trend plus yearly harmonic, last fifth held out."""
    return _demand_backtest(spark, tables_dir)


def forecast_demand_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly demand back-test fitted separately for every loan category."""
    return _demand_backtest(spark, tables_dir, ("book_category",))


def forecast_demand_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly demand back-test fitted separately for every borrowed book."""
    return _demand_backtest(spark, tables_dir, ("book_id",))


def demand_forecast_ahead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's monthly demand in the year after the last borrow month, for purchases."""
    keys = ("book_category",)
    latest = read_loans(spark, tables_dir).select(F.max("borrow_date")).scalar()
    monthly = ser.monthly_demand(_loans(spark, tables_dir, keys), keys, until=latest)
    return fc.forecast_demand_ahead(materialize(monthly, "monthly-demand"), keys)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out MAE and R² of the monthly demand back-test."""
    return mt.regression_metrics(
        _demand_backtest(spark, tables_dir), "actual_demand", "predicted_demand"
    )


def regression_metrics_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out MAE and R² of each category's monthly demand back-test."""
    keys = ("book_category",)
    return mt.regression_metrics(
        _demand_backtest(spark, tables_dir, keys), "actual_demand", "predicted_demand", keys
    )


def forecast_availability_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares back-test of overall daily available copies."""
    return fc.forecast_availability_linear(_availability_split(spark, tables_dir))


def forecast_availability_linear_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares back-test of daily available copies per loan category."""
    keys = ("book_category",)
    return fc.forecast_availability_linear(_availability_split(spark, tables_dir, keys), keys)


def forecast_availability_holt_winters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly Holt-Winters back-test of overall daily available copies."""
    return fc.forecast_availability_holt_winters(_availability_split(spark, tables_dir))


def holt_winters_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly Holt-Winters back-test of daily available copies per loan category."""
    keys = ("book_category",)
    return fc.forecast_availability_holt_winters(
        _availability_split(spark, tables_dir, keys), keys
    )


def forecast_availability_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-8 regression-tree back-test of overall daily available copies."""
    return fc.forecast_availability_tree(_availability_split(spark, tables_dir))


def compare_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three availability forecasters beside the actual value."""
    return fc.compare_availability(_availability_split(spark, tables_dir))


def model_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out MAE and R² of the four regressors."""
    return mt.model_scoreboard(
        _demand_backtest(spark, tables_dir),
        fc.compare_availability(_availability_split(spark, tables_dir)),
    )


def forecast_availability_tree_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regression-tree back-test of daily available copies per loan category (pooled tree)."""
    keys = ("book_category",)
    return fc.forecast_availability_tree(_availability_split(spark, tables_dir, keys), keys)


def compare_availability_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three availability forecasters beside the actual value, per loan category."""
    keys = ("book_category",)
    return fc.compare_availability(_availability_split(spark, tables_dir, keys), keys)


def model_scoreboard_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out MAE and R² of the four regressors for every loan category."""
    keys = ("book_category",)
    return mt.model_scoreboard(
        _demand_backtest(spark, tables_dir, keys),
        fc.compare_availability(_availability_split(spark, tables_dir, keys), keys),
        keys,
    )
