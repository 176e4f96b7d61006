"""Aggregate expressions for back-test error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    return F.avg(F.abs(actual.cast("double") - predicted.cast("double")))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Coefficient of determination about the mean of the actual values.

    1 - SSE/SST, which may be negative. When every actual value is equal
    (SST = 0) it is 1 for an exact fit and 0 otherwise; it is null with fewer
    than two rows. ``var_pop`` keeps SST numerically stable; this is not
    ``regr_r2``, which is the squared correlation.
    """
    a = actual.cast("double")
    err = a - predicted.cast("double")
    n = F.count(a)
    sse = F.sum(err * err)
    sst = F.var_pop(a) * n
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - sse / sst)
    )
