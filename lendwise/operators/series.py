"""Daily and monthly circulation series, overall or per key.

Every series is built the same way: loans are aggregated to one row per key
and period first (a map-side combined aggregate, so a hot book or category
costs no more than a cold one); then each aggregated row, ordered within its
key, emits itself and zero rows for the empty periods up to the next row
(``lead`` + ``sequence``). The loans are read once, no calendar join is
needed, and windows only ever see the aggregated series, where each key holds
at most one row per calendar period.

``keys`` names the series key columns; ``()`` gives one overall series.
Loans with a null key are left out of keyed series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.dates import month_start, weekday_from_monday
from lendwise.params import MONTHS_PER_YEAR, TRAIN_FRACTION

DAY = "day"
MONTH = "month"


def _non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    for key in keys:
        df = df.where(F.col(key).isNotNull())
    return df


def activity_span(loans: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """First borrow day and the later of the last borrow and last return day.

    The report day plays no part; repeated rows do not change the extremes.
    """
    return _non_null_keys(loans, keys).groupBy(*keys).agg(
        F.min("borrow_date").alias("start_date"),
        F.greatest(F.max("borrow_date"), F.max("return_date")).alias("end_date"),
    )


def daily_flows(loans: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Checkouts per borrow day and returns per return day.

    Each loan is expanded into a checkout event and, when returned, a return
    event, and both are counted in a single aggregation. Days with neither
    are absent.
    """
    events = _non_null_keys(loans, keys).select(
        *keys,
        F.inline(
            F.array(
                F.struct(
                    F.col("borrow_date").alias("date"),
                    F.lit(1).alias("checkout"),
                    F.lit(0).alias("return"),
                ),
                F.struct(
                    F.col("return_date").alias("date"),
                    F.lit(0).alias("checkout"),
                    F.lit(1).alias("return"),
                ),
            )
        ),
    )
    return (
        events.where(F.col("date").isNotNull())
        .groupBy(*keys, "date")
        .agg(
            F.sum("checkout").cast("long").alias("checkouts"),
            F.sum("return").cast("long").alias("returns"),
        )
    )


def _ordered(keys: Sequence[str], date_col: str) -> Window:
    return Window.partitionBy(*keys).orderBy(date_col)


def _whole(keys: Sequence[str], date_col: str) -> Window:
    return _ordered(keys, date_col).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def fill_calendar(
    counts: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_cols: Sequence[str],
    unit: str = DAY,
) -> DataFrame:
    """Zero-fill ``counts`` between each key's first and last period.

    ``counts`` holds at most one row per key and period (period starts: any
    day for days, firsts of the month for months). Each row is expanded into
    itself plus one zero row per missing period before the key's next row.
    Adds ``time_idx`` (periods since the key's first, from 0) and
    ``n_periods`` (the key's series length).
    """
    date = F.col(date_col)
    following = F.lead(date).over(_ordered(keys, date_col))
    first = F.min(date).over(_whole(keys, date_col))
    last = F.max(date).over(_whole(keys, date_col))
    if unit == DAY:
        step = F.expr("INTERVAL 1 DAY")
        stop = F.coalesce(F.date_sub(following, 1), date)
    elif unit == MONTH:
        step = F.expr("INTERVAL 1 MONTH")
        stop = F.coalesce(F.add_months(following, -1), date)
    else:
        raise ValueError(f"unknown calendar unit {unit!r}")
    framed = counts.select(
        *keys,
        date,
        *[F.col(c) for c in value_cols],
        stop.alias("_stop"),
        first.alias("_first"),
        last.alias("_last"),
    )
    expanded = framed.select(
        *keys,
        F.posexplode(F.sequence(date, F.col("_stop"), step)).alias("_gap", "_day"),
        *value_cols,
        "_first",
        "_last",
    )
    if unit == DAY:
        index = F.datediff(F.col("_day"), F.col("_first"))
        length = F.datediff(F.col("_last"), F.col("_first")) + 1
    else:
        index = F.months_between(F.col("_day"), F.col("_first")).cast("int")
        length = F.months_between(F.col("_last"), F.col("_first")).cast("int") + 1
    return expanded.select(
        *keys,
        F.col("_day").alias(date_col),
        *[
            F.when(F.col("_gap") == 0, F.col(c)).otherwise(F.lit(0)).cast("long").alias(c)
            for c in value_cols
        ],
        index.cast("int").alias("time_idx"),
        length.cast("int").alias("n_periods"),
    )


def daily_checkouts(loans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkouts per key and day, zero-filled between the key's first and last borrow."""
    counts = (
        _non_null_keys(loans, keys)
        .groupBy(*keys, F.col("borrow_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("checkouts"))
    )
    return fill_calendar(counts, keys, "date", ["checkouts"], DAY)


def monthly_demand(
    loans: DataFrame, keys: Sequence[str] = (), until: Column | None = None
) -> DataFrame:
    """Loans per calendar month, zero-filled between the first and last borrow month.

    The month start is kept in ``borrow_date``; partial first and last months
    count as whole ones. ``until``, a day not before any borrow, extends every
    series to its month. Adds ``time_idx`` and ``n_periods``.
    """
    counts = (
        _non_null_keys(loans, keys)
        .groupBy(*keys, month_start(F.col("borrow_date")).alias("borrow_date"))
        .agg(F.count(F.lit(1)).alias("actual_demand"))
    )
    if until is not None:
        ends = counts.select(*keys).distinct().select(
            *keys, month_start(until).alias("borrow_date"), F.lit(0).alias("actual_demand")
        )
        counts = counts.union(ends).groupBy(*keys, "borrow_date").agg(
            F.sum("actual_demand").alias("actual_demand")
        )
    return fill_calendar(counts, keys, "borrow_date", ["actual_demand"], MONTH)


def demand_features(monthly: DataFrame) -> DataFrame:
    """Month number and its yearly sine and cosine terms."""
    month = F.month("borrow_date")
    angle = 2 * F.pi() * month / F.lit(MONTHS_PER_YEAR)
    return monthly.withColumns(
        {"month": month, "month_sin": F.sin(angle), "month_cos": F.cos(angle)}
    )


def _capacity_by_key(catalog: DataFrame, keys: Sequence[str]) -> DataFrame:
    return catalog.groupBy(*keys).agg(
        F.coalesce(F.sum("total_copies"), F.lit(0)).cast("long").alias("capacity")
    )


def availability_series(
    loans: DataFrame, catalog: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Copies on the shelf each day: capacity minus loans outstanding, floored at 0.

    The series runs from each key's first borrow day to the later of its last
    borrow and last return day; events before the first borrow day fall
    outside it. Outstanding is the running total of checkouts minus returns
    up to and including the day; the floor is applied to each day's value,
    never step by step. Capacity sums ``total_copies`` over the catalog (one
    entry per book), per key when ``keys`` is given (the keys must be catalog
    columns too). Adds ``time_idx`` and ``n_periods``.
    """
    flows = daily_flows(loans, keys)
    first_borrow = F.min(F.when(F.col("checkouts") > 0, F.col("date"))).over(_whole(keys, "date"))
    in_span = flows.withColumn("_start", first_borrow).where(F.col("date") >= F.col("_start"))
    series = fill_calendar(in_span.drop("_start"), keys, "date", ["checkouts", "returns"], DAY)
    running = _ordered(keys, "date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outstanding = F.sum(F.col("checkouts") - F.col("returns")).over(running)
    if keys:
        capacity = _capacity_by_key(_non_null_keys(catalog, keys), keys)
        series = series.join(capacity, on=list(keys), how="left")
        cap = F.coalesce(F.col("capacity"), F.lit(0))
    else:
        cap = catalog.select(
            F.coalesce(F.sum("total_copies"), F.lit(0)).cast("long")
        ).scalar()
    return series.select(
        *keys,
        "date",
        "checkouts",
        "returns",
        F.greatest(cap - outstanding, F.lit(0)).cast("long").alias("available_books"),
        "time_idx",
        "n_periods",
    )


def availability_features(series: DataFrame) -> DataFrame:
    """Weekday (Monday = 0) and month of each day of an availability series."""
    return series.withColumns(
        {"dow": weekday_from_monday(F.col("date")), "month": F.month("date")}
    )


def availability_by_book(loans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per-book availability after each day with a checkout or return.

    Capacity is the book's catalog copy count, 0 without an entry. Days
    without events are not listed: availability then equals the latest
    listed day's.
    """
    flows = daily_flows(loans, ("book_id",))
    caps = catalog.select(
        "book_id", F.coalesce(F.col("total_copies"), F.lit(0)).cast("long").alias("capacity")
    )
    running = Window.partitionBy("book_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    outstanding = F.sum(F.col("checkouts") - F.col("returns")).over(running)
    return flows.join(caps, on="book_id", how="left").select(
        "book_id",
        "date",
        "checkouts",
        "returns",
        F.greatest(F.coalesce(F.col("capacity"), F.lit(0)) - outstanding, F.lit(0))
        .cast("long")
        .alias("available_books"),
    )


def stockout_days_by_book(book_series: DataFrame) -> DataFrame:
    """Days of each book's active span with no copy on the shelf.

    The span runs from the book's first borrow day to its last event day.
    Each listed day's availability holds until the next listed day, so the
    stock-out days are summed from those intervals without expanding a
    calendar. Events before the first borrow (early returns) only set the
    opening balance.
    """
    ordered = Window.partitionBy("book_id").orderBy("date")
    whole = Window.partitionBy("book_id")
    spans = book_series.select(
        "book_id",
        "date",
        "available_books",
        F.lead("date").over(ordered).alias("next_date"),
        F.min(F.when(F.col("checkouts") > 0, F.col("date"))).over(whole).alias("start_date"),
        F.max("date").over(whole).alias("end_date"),
    )
    after_end = F.date_add(F.col("end_date"), 1)
    until = F.least(F.coalesce(F.col("next_date"), after_end), after_end)
    since = F.greatest(F.col("date"), F.col("start_date"))
    held = F.greatest(F.datediff(until, since), F.lit(0))
    return spans.groupBy("book_id").agg(
        (F.datediff(F.max("end_date"), F.min("start_date")) + 1).cast("int").alias("active_days"),
        F.sum(F.when(F.col("available_books") == 0, held).otherwise(0))
        .cast("int")
        .alias("stockout_days"),
    )


def chronological_split(series: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Mark the oldest ``floor(train_fraction * n)`` periods of each series for training."""
    cut = F.floor(F.col("n_periods") * F.lit(train_fraction))
    return series.withColumn("is_train", F.col("time_idx") < cut)
