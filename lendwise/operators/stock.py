"""How many copies a desk needs, and how long borrowers keep them."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.dates import date_lit
from lendwise.operators.loans import apply_policy
from lendwise.params import LOST_THRESHOLD_DAYS, REPORT_DAY


def stock_review(
    loans: DataFrame,
    catalog: DataFrame,
    policy: DataFrame,
    as_of: datetime.date = REPORT_DAY,
    threshold_days: int = LOST_THRESHOLD_DAYS,
    period_days: int = 365,
) -> DataFrame:
    """Copies left of each book after losses and after the most that were out at once.

    ``loans`` are distinct, ``catalog`` has one row per book. A book's loans become a change of
    +1 on the day a copy leaves and -1 on the day it is back, summed by day before
    anything is ordered, so a book with many loans has at most one row per day of the period.
    """
    day = date_lit(as_of)
    first = F.date_sub(day, period_days)
    lost = F.col("return_date").isNull() & (
        F.datediff(day, "borrow_date") > F.col("expected_days") + threshold_days
    )
    known = apply_policy(loans.where(F.col("book_id").isNotNull()), policy)
    known = known.select("book_id", "borrow_date", "return_date", F.coalesce(lost, F.lit(False)).alias("lost"))
    left = F.greatest("borrow_date", first)
    back = F.least(F.coalesce("return_date", day), day)
    changes = (
        known.where(~F.col("lost") & (left < back))
        .select("book_id", F.inline(F.array(
            F.struct(left.alias("date"), F.lit(1).alias("change")), F.struct(back.alias("date"), F.lit(-1).alias("change"))
        )))
        .groupBy("book_id", "date")
        .agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("book_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    peaks = changes.withColumn("out", F.sum("change").over(so_far)).groupBy("book_id").agg(F.max("out").alias("peak_loans"))
    borrowed = known.groupBy("book_id").agg(F.count_if("lost").alias("lost_copies"))
    listed = catalog.where(F.col("book_id").isNotNull()).select("book_id", "book_title", "total_copies")
    none = lambda name: F.coalesce(name, F.lit(0))
    joined = borrowed.join(listed, "book_id", "full").join(peaks, "book_id", "left")
    counted = joined.select(
        "book_id",
        "book_title",
        none("total_copies").cast("int").alias("total_copies"),
        none("lost_copies").cast("long").alias("lost_copies"),
        none("peak_loans").cast("long").alias("peak_loans"),
    )
    return counted.withColumn("spare_copies", F.col("total_copies") - F.col("lost_copies") - F.col("peak_loans"))


def return_curve_by_role(loans: DataFrame, policy: DataFrame, as_of: datetime.date = REPORT_DAY) -> DataFrame:
    """Share of each role's loans still out after any number of days.

    An open loan counts as long as it has been out and then leaves the loans at risk
    without a return (the product-limit estimate), so young loans don't pass for
    quick returns. Loans of unknown roles or with a return before the borrow day are left out.
    """
    length = F.datediff(F.coalesce("return_date", date_lit(as_of)), "borrow_date")
    lengths = (
        apply_policy(loans, policy)
        .where(F.col("expected_days").isNotNull())
        .select("user_role", length.alias("days_kept"), F.col("return_date").isNotNull().alias("back"))
        .where("days_kept >= 0")
        .groupBy("user_role", "days_kept")
        .agg(F.count(F.lit(1)).alias("loans"), F.count_if("back").alias("returned"))
    )
    by_length = Window.partitionBy("user_role").orderBy("days_kept")
    longer = by_length.rowsBetween(0, Window.unboundedFollowing)
    at_risk = lengths.withColumn("at_risk", F.sum("loans").over(longer)).where("returned > 0")
    still_out = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_length)
    return at_risk.select("user_role", "days_kept", "at_risk", "returned", still_out.alias("still_out"))
