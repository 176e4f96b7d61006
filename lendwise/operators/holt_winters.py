"""Additive Holt-Winters forecasts, one model per series, fitted in parallel.

The recurrence is sequential in time, so each series is fitted inside one
task (``applyInPandas``); Spark spreads the series over the cluster. A
series is one row per calendar day, so a task's input is bounded by the
calendar, not by the number of loans behind it.

Model (additive trend and season, undamped, period m)::

    level     l[t] = a (y[t] - s[t-m]) + (1 - a)(l[t-1] + b[t-1])
    trend     b[t] = c (l[t] - l[t-1]) + (1 - c) b[t-1]
    season    s[t] = g (y[t] - l[t-1] - b[t-1]) + (1 - g) s[t-m]
    forecast  y[T+h] = l[T] + h b[T] + s[T - m + 1 + ((h - 1) mod m)]

a, c and g in [0, 1] and the starting state minimise the summed squared one-step errors.
For given a, c and g those errors are linear in the starting state, so it is
solved by least squares; only the three parameters are searched: on a
coarse grid, then from its best points in ever smaller steps. Many triples run
through the series at once.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lendwise.params import DAYS_PER_WEEK

# Points on each axis of the coarse grid, denser towards 0, and how many of the best are refined.
GRID_POINTS = 7
REFINED = 4

# The search ends at this step of a parameter's square root.
LAST_STEP = 1e-4


@dataclass(frozen=True)
class HoltWinters:
    """A fitted model: its parameters, squared error and state after the last observation."""

    params: tuple[float, float, float]
    squared_error: float
    level: float
    trend: float
    season: np.ndarray

    def forecast(self, horizon: int) -> np.ndarray:
        h = np.arange(1, horizon + 1)
        return self.level + h * self.trend + self.season[(h - 1) % len(self.season)]


def _responses(y: np.ndarray, period: int, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Errors of each parameter triple from an all-zero start, and per unit of each starting value.

    The starting values are level, trend and all but the last seasonal term; raising all
    terms and lowering the level changes nothing. Returns the errors (time x triples x
    starting values + 1) and the final states (triples x state x starting values + 1).
    """
    count, width = len(params), period + 2
    alpha, beta, gamma = (params[:, [k]] for k in range(3))
    state = np.zeros((period + 2, count, width))
    state[np.arange(period + 1), :, np.arange(1, width)] = 1.0
    level, trend, season = state[0], state[1], state[2:]
    errors = np.empty((len(y), count, width))
    for t, observed in enumerate(y):
        place = t % period
        base = level + trend
        error = -(base + season[place])
        error[:, 0] += observed
        errors[t] = error
        level = base + alpha * error
        trend = trend + alpha * beta * error
        season[place] += gamma * error
    order = [(len(y) + k) % period for k in range(period)]
    return errors, np.stack([level, trend, *season[order]], axis=1)


def _squared_errors(y: np.ndarray, period: int, params: np.ndarray) -> np.ndarray:
    """The least squared error of each triple over all starting states; infinite where it overflows."""
    with np.errstate(all="ignore"):
        errors, _ = _responses(y, period, params)
    errors = np.roll(errors.transpose(1, 0, 2), -1, axis=2)
    usable = (np.abs(errors) < 1e100).all(axis=(1, 2))
    lowest = np.full(len(params), np.inf)
    # With the errors from a zero start as last column, its part outside the others is what remains.
    lowest[usable] = np.linalg.qr(errors[usable], mode="r")[:, -1, -1] ** 2
    return lowest


def fit_holt_winters(y: np.ndarray, period: int = DAYS_PER_WEEK) -> HoltWinters | None:
    """The best-fitting model of a series; None for fewer than two seasons."""
    y = np.asarray(y, dtype=float)
    if len(y) < 2 * period:
        return None
    # Roots of the parameters are searched, so that small ones are told apart.
    axis = np.linspace(0.0, 1.0, GRID_POINTS)
    points = np.stack(np.meshgrid(axis, axis, axis, indexing="ij"), axis=-1).reshape(-1, 3)
    errors = np.concatenate([_squared_errors(y, period, part**2) for part in np.array_split(points, 7)])
    best = np.argsort(errors, kind="stable")[:REFINED]
    points, errors = points[best], errors[best]
    around = np.stack(np.meshgrid(*[[-1, 0, 1]] * 3, indexing="ij"), axis=-1).reshape(1, -1, 3)
    step = axis[1] / 2
    while step > LAST_STEP:
        tried = np.clip(points[:, None] + step * around, 0.0, 1.0)
        found = _squared_errors(y, period, tried.reshape(-1, 3) ** 2).reshape(tried.shape[:2])
        choice = found.argmin(axis=1)
        lowest = found[np.arange(len(points)), choice]
        better = lowest < errors * (1 - 1e-9)
        points[better], errors[better] = tried[better, choice[better]], lowest[better]
        if not better.any():
            step /= 2
    params = points[[errors.argmin()]] ** 2
    responses, final = _responses(y, period, params)
    start = np.linalg.lstsq(responses[:, 0, 1:], -responses[:, 0, 0], rcond=None)[0]
    remaining = responses[:, 0] @ np.append(1.0, start)
    level, trend, *season = final[0] @ np.append(1.0, start)
    return HoltWinters(tuple(params[0]), float(remaining @ remaining), level, trend, np.array(season))


def fit_forecast(y: np.ndarray, horizon: int, period: int = DAYS_PER_WEEK) -> np.ndarray | None:
    """Fit on ``y`` and forecast ``horizon`` steps; None when ``y`` is too short."""
    model = fit_holt_winters(y, period) if horizon > 0 else None
    return None if model is None else model.forecast(horizon)


def forecast_holt_winters(
    series: DataFrame,
    keys: Sequence[str],
    target: str,
    out: str,
    period: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Hold-out rows of each series with their Holt-Winters forecast in ``out``.

    ``series`` needs ``date``, ``time_idx``, ``is_train`` and ``target``. The
    whole hold-out is forecast from the last training day; a series with
    fewer than two seasons of training days gets null forecasts.
    """
    key_fields = [series.schema[k] for k in keys]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("date", T.DateType()),
            T.StructField(target, series.schema[target].dataType),
            T.StructField(out, T.DoubleType()),
        ]
    )
    names = list(keys)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("time_idx")
        train = pdf[pdf["is_train"]]
        test = pdf[~pdf["is_train"]]
        preds = fit_forecast(train[target].to_numpy(dtype=float), len(test), period)
        result = test[[*names, "date", target]].copy()
        # A missing forecast travels as NaN and arrives in Spark as null.
        result[out] = preds if preds is not None else np.nan
        return result

    inputs = series.select(*keys, "date", target, "time_idx", "is_train")
    return inputs.groupBy(*keys).applyInPandas(per_series, schema)


def forecast_ahead(
    series: DataFrame, keys: Sequence[str], target: str, as_of: datetime.date, horizon: int, period: int = DAYS_PER_WEEK
) -> DataFrame:
    """Forecast of each daily series for the ``horizon`` days from ``as_of`` on.

    ``series`` has a row for every day from a series' first to its last ``date`` before
    ``as_of``; its last value holds until then. Returns the keys, ``date``,
    ``predicted_available`` and ``fit_error``, the root mean square of the one-step errors; both are
    null for fewer than two seasons.
    """
    names = list(keys)
    schema = T.StructType(
        [series.schema[k] for k in names]
        + [T.StructField("date", T.DateType()), T.StructField("predicted_available", T.DoubleType()), T.StructField("fit_error", T.DoubleType())]
    )

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        known = pdf[target].to_numpy(dtype=float)
        missing = (as_of - pdf["date"].iloc[-1]).days - 1
        known = np.append(known, np.repeat(known[-1], missing))
        model = fit_holt_winters(known, period)
        result = pd.DataFrame({"date": [as_of + datetime.timedelta(days=k) for k in range(horizon)]})
        for k in names:
            result[k] = pdf[k].iloc[0]
        result["predicted_available"] = model.forecast(horizon) if model else np.nan
        result["fit_error"] = np.sqrt(model.squared_error / len(known)) if model else np.nan
        return result[[*names, "date", "predicted_available", "fit_error"]]

    return series.groupBy(*names).applyInPandas(per_series, schema)
