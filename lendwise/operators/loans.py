"""Loan-level operators: de-duplication, policy lookup, overdue and lost rules.

Unless stated otherwise the operators expect one row per ``loan_id``; apply
:func:`distinct_loans` once at the start of a job and share the result.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.dates import date_lit, days_from
from lendwise.params import LOST_THRESHOLD_DAYS, REPORT_DAY, THRESHOLD_RANGE
from lendwise.sources.tables import LOAN_COLUMNS


def distinct_loans(loans: DataFrame) -> DataFrame:
    """One row per ``loan_id``.

    Rows sharing a ``loan_id`` are exact copies, so any one of them will do.
    The shuffle is keyed by the loan id, which spreads evenly whatever the
    book or borrower skew. Copies are rare, so they are dropped after the shuffle
    only: before it, a task would sort all rows it has read in memory.
    """
    return loans.repartition("loan_id").dropDuplicates(["loan_id"])


def distinct_loans_with(loans: DataFrame, *columns: str) -> DataFrame:
    """One row per loan id among loans whose ``columns`` are all non-null.

    Copies of a loan are identical, so filtering before de-duplicating is
    exact, and the filter reaches the Parquet scan.
    """
    for column in columns:
        loans = loans.where(F.col(column).isNotNull())
    return distinct_loans(loans)


def distinct_open_loans(loans: DataFrame) -> DataFrame:
    """One row per open loan id.

    Copies of a loan are identical, so filtering before de-duplicating is
    exact; it lets the filter reach the Parquet scan and shuffles only open
    loans instead of all of them.
    """
    return distinct_loans(open_loans(loans))


def open_loans(loans: DataFrame) -> DataFrame:
    """Loans with no return date.

    A return dated after the report day, or before the borrow date, still
    closes the loan: "open" means a missing return date only.
    """
    return loans.where(F.col("return_date").isNull())


def apply_policy(loans: DataFrame, policy: DataFrame) -> DataFrame:
    """Add ``expected_days`` from the role policy.

    Roles match exactly: case and white space matter, so ``'Student'``,
    ``' student'`` and unknown roles get a null allowance, as does a null role.
    """
    small = policy.select("user_role", "expected_days")
    return loans.join(small, on="user_role", how="left")


def overdue_flag(end: Column, borrow_date: Column, expected_days: Column) -> Column:
    """1 when ``end`` is strictly after the due day, 0 otherwise, null without a policy."""
    return F.when(expected_days.isNull(), F.lit(None).cast("int")).otherwise(
        (end > F.date_add(borrow_date, expected_days)).cast("int")
    )


def flag_overdue(
    loans: DataFrame, policy: DataFrame, as_of: datetime.date = REPORT_DAY
) -> DataFrame:
    """Recompute the overdue flag beside the stored one.

    The loan ends on its return date, or on ``as_of`` while it is open. A loan
    returned on its due day is on time.
    """
    end = F.coalesce(F.col("return_date"), date_lit(as_of))
    return apply_policy(loans, policy).select(
        "loan_id",
        "user_role",
        "borrow_date",
        "return_date",
        "expected_days",
        overdue_flag(end, F.col("borrow_date"), F.col("expected_days")).alias("overdue_flag"),
        F.col("overdue_status").alias("stored_overdue_status"),
    )


def borrow_age(as_of: datetime.date) -> Column:
    """Days from the borrow date to the report day."""
    return days_from(F.col("borrow_date"), date_lit(as_of))


def aged_open_loans(
    loans: DataFrame, policy: DataFrame, as_of: datetime.date = REPORT_DAY
) -> DataFrame:
    """Open loans with their allowance and ``borrow_age``."""
    return apply_policy(open_loans(loans), policy).withColumn("borrow_age", borrow_age(as_of))


def lost_loans(
    loans: DataFrame,
    policy: DataFrame,
    as_of: datetime.date = REPORT_DAY,
    threshold_days: int = LOST_THRESHOLD_DAYS,
) -> DataFrame:
    """Open loans kept strictly longer than the allowance plus ``threshold_days``.

    Loans without an allowance (unknown role) are never lost. All loan columns
    are kept, with ``expected_days`` and ``borrow_age`` added.
    """
    aged = aged_open_loans(loans, policy, as_of)
    return aged.where(F.col("borrow_age") > F.col("expected_days") + F.lit(threshold_days))


def violation_features(
    loans: DataFrame, policy: DataFrame, as_of: datetime.date = REPORT_DAY
) -> DataFrame:
    """Per-loan inputs of the late-return model.

    ``days_borrowed`` runs to the return date, or to ``as_of`` while open, and
    may be negative for a return keyed before the borrow. ``days_since_due``
    is the part past the allowance, never below 0, and null without an
    allowance. The label is the stored overdue status, unchanged.
    """
    end = F.coalesce(F.col("return_date"), date_lit(as_of))
    days_borrowed = days_from(F.col("borrow_date"), end)
    past_due = days_borrowed - F.col("expected_days")
    return apply_policy(loans, policy).select(
        "loan_id",
        days_borrowed.alias("days_borrowed"),
        "expected_days",
        F.when(F.col("expected_days").isNull(), F.lit(None).cast("int"))
        .when(past_due > 0, past_due)
        .otherwise(F.lit(0))
        .alias("days_since_due"),
        F.col("reservation_status").cast("int").alias("reservation"),
        "user_role",
        "book_category",
        F.col("overdue_status").alias("violation_label"),
        # Carried for scoring and reports; not model inputs.
        "user_id",
        "book_id",
        "borrow_date",
        "return_date",
    )


def borrower_days(loans: DataFrame, policy: DataFrame) -> DataFrame:
    """Per borrower and day, the ``loans`` borrowed and those that began to run ``late``.

    A loan runs late from its due day on. A busy borrower has no more rows than the
    calendar has days.
    """
    due = F.date_add("borrow_date", F.col("expected_days"))
    ran_late = due.isNotNull() & (F.col("return_date").isNull() | (due < F.col("return_date")))
    nothing, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    events = F.array(
        F.struct(F.col("borrow_date").alias("day"), one.alias("loans"), nothing.alias("late")),
        F.struct(
            F.when(ran_late, F.greatest(due, "borrow_date")).alias("day"), nothing.alias("loans"), one.alias("late")
        ),
    )
    return (
        apply_policy(loans, policy)
        .select("user_id", F.inline(events))
        .where("day IS NOT NULL")
        .groupBy("user_id", "day")
        .agg(F.sum("loans").alias("loans"), F.sum("late").alias("late"))
    )


def borrower_history(loans: DataFrame, policy: DataFrame) -> DataFrame:
    """What the desk knew of each borrower at checkout, per loan.

    ``prior_loans`` counts the user's loans borrowed on earlier days, and
    ``prior_late`` those of them that had run past their due day by then.
    """
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = borrower_days(loans, policy).select(
        "user_id",
        F.col("day").alias("borrow_date"),
        F.coalesce(F.sum("loans").over(before), F.lit(0)).alias("prior_loans"),
        F.coalesce(F.sum("late").over(before), F.lit(0)).alias("prior_late"),
    )
    return loans.select("loan_id", "user_id", "borrow_date").join(days, ["user_id", "borrow_date"]).select(
        "loan_id", "prior_loans", "prior_late"
    )


def borrower_records(loans: DataFrame, policy: DataFrame) -> DataFrame:
    """One row per borrower with all of :func:`borrower_days` as ``days``, to look up new loans in."""
    return borrower_days(loans, policy).groupBy("user_id").agg(F.collect_list(F.struct("day", "loans", "late")).alias("days"))


def with_prior_loans(new_loans: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``prior_loans`` and ``prior_late`` of :func:`borrower_history` from stored borrower records.

    Both are 0 for a borrower without a record.
    """

    def before(name: str) -> Column:
        add = lambda total, day: total + F.when(day["day"] < F.col("borrow_date"), day[name]).otherwise(0)
        return F.coalesce(F.aggregate("days", F.lit(0).cast("long"), add), F.lit(0)).alias(name)

    return (
        new_loans.join(records, "user_id", "left")
        .withColumns({"prior_loans": before("loans"), "prior_late": before("late")})
        .drop("days")
    )


def overdue_summary_by_role(
    loans: DataFrame, policy: DataFrame, as_of: datetime.date = REPORT_DAY
) -> DataFrame:
    """Loans, policy-overdue loans and loans the policy cannot judge, per role as keyed."""
    flags = flag_overdue(loans, policy, as_of)
    return flags.groupBy("user_role").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("overdue_flag") == 1).alias("overdue"),
        F.count_if(F.col("overdue_flag").isNull()).alias("unjudged"),
    )


def overdue_share_by_month(
    loans: DataFrame, policy: DataFrame, as_of: datetime.date = REPORT_DAY
) -> DataFrame:
    """Share of each borrow month's loans kept past the allowance, per role of the policy.

    Loans still out within their allowance count as not overdue, so the latest
    months' shares may still rise.
    """
    judged = flag_overdue(loans, policy, as_of).where(F.col("expected_days").isNotNull())
    late = F.col("overdue_flag") == 1
    return (
        judged.groupBy("user_role", F.trunc("borrow_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("loans"), F.count_if(late).alias("overdue_loans"))
        .select(
            "user_role",
            F.col("month").alias("borrow_date"),
            "loans",
            "overdue_loans",
            (F.col("overdue_loans") / F.col("loans")).alias("overdue_share"),
        )
    )


def loan_backlog_by_month(
    loans: DataFrame,
    policy: DataFrame,
    as_of: datetime.date = REPORT_DAY,
    threshold_days: int = LOST_THRESHOLD_DAYS,
) -> DataFrame:
    """Loans out, overdue and lost on the last day of every month before ``as_of``.

    A loan enters each count on the first month's end at which it qualifies and
    leaves it on the first one at which it is back, so the loans are read once
    and only the monthly changes are summed up.
    """
    borrowed, back = F.col("borrow_date"), F.last_day("return_date")
    due = F.date_add(borrowed, F.col("expected_days"))
    starts = {
        "open_loans": borrowed,
        "overdue_loans": F.greatest(borrowed, F.date_add(due, 1)),
        "lost_loans": F.greatest(borrowed, F.date_add(due, threshold_days + 1)),
    }
    # greatest() skips nulls, but a loan without an allowance is only ever open.
    judged = {name: F.lit(True) if name == "open_loans" else due.isNotNull() for name in starts}

    def change(day: Column, name: str, by: int) -> Column:
        return F.struct(day.alias("report_day"), *[F.lit(by if n == name else 0).alias(n) for n in starts])

    changes = []
    for name, start in starts.items():
        first = F.last_day(start)
        counted = judged[name] & (back.isNull() | (back > first))
        changes.append(F.when(counted, change(first, name, 1)))
        changes.append(F.when(counted & back.isNotNull(), change(back, name, -1)))
    moved = apply_policy(loans, policy).select(F.inline(F.array_compact(F.array(*changes))))
    months = (
        loans.agg(F.min("borrow_date").alias("first"))
        .where(F.col("first") <= date_lit(as_of))
        .select(F.explode(F.expr(f"sequence(trunc(first, 'month'), DATE '{as_of}', INTERVAL 1 MONTH)")).alias("month"))
        .select(F.last_day("month").alias("report_day"), *[F.lit(0).alias(n) for n in starts])
    )
    so_far = Window.orderBy("report_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    monthly = moved.union(months).groupBy("report_day").agg(*[F.sum(n).alias(n) for n in starts])
    return monthly.where(F.col("report_day") < date_lit(as_of)).select(
        "report_day", *[F.sum(n).over(so_far).alias(n) for n in starts]
    )


def overdue_notices(
    loans: DataFrame, catalog: DataFrame, policy: DataFrame, as_of: datetime.date = REPORT_DAY
) -> DataFrame:
    """One reminder per borrower, listing their overdue loans still out, longest overdue first.

    ``catalog`` holds one row per book; a book without one has a null title.
    """
    late = aged_open_loans(loans, policy, as_of).where(F.col("borrow_age") > F.col("expected_days"))
    titled = late.join(catalog.select("book_id", "book_title"), "book_id", "left")
    line = F.struct(
        (F.col("expected_days") - F.col("borrow_age")).alias("order"),
        "loan_id",
        "book_title",
        F.date_add("borrow_date", F.col("expected_days")).alias("due_date"),
    )
    lines = F.transform(
        F.array_sort(F.collect_list(line)),
        lambda x: F.struct(x["loan_id"].alias("loan_id"), x["book_title"].alias("book_title"),
                           x["due_date"].alias("due_date"), (-x["order"]).alias("days_overdue")),
    )
    return titled.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("overdue_loans"), lines.alias("notice_lines")
    )


def risk_counts(
    loans: DataFrame,
    policy: DataFrame,
    as_of: datetime.date = REPORT_DAY,
    threshold_days: int = LOST_THRESHOLD_DAYS,
) -> DataFrame:
    """Open loans scored for late risk (every role) and lost loans, in one pass."""
    aged = aged_open_loans(loans, policy, as_of)
    is_lost = F.col("borrow_age") > F.col("expected_days") + F.lit(threshold_days)
    return aged.agg(
        F.count(F.lit(1)).alias("scored_loans"),
        F.count_if(F.coalesce(is_lost, F.lit(False))).alias("lost_loans"),
    )


def lost_loans_threshold_sweep(
    loans: DataFrame,
    policy: DataFrame,
    as_of: datetime.date = REPORT_DAY,
    thresholds: tuple[int, int] = THRESHOLD_RANGE,
) -> DataFrame:
    """Lost-loan counts for every threshold in an inclusive range.

    Each open loan's slack (age minus allowance) is counted once into a small
    histogram; a loan is lost at threshold t when its slack exceeds t, so the
    count at t is the suffix sum of the histogram above t. Slack beyond the
    largest threshold is pooled, which keeps the histogram bounded.
    """
    low, high = thresholds
    aged = aged_open_loans(loans, policy, as_of).where(F.col("expected_days").isNotNull())
    slack = F.col("borrow_age") - F.col("expected_days")
    # A loan with slack s is lost for every threshold t < s; record it at
    # t = min(s, high + 1) - 1, the largest threshold that flags it.
    histogram = (
        aged.where(slack > low)
        .select(F.least(slack, F.lit(high + 1)).alias("slack"))
        .groupBy("slack")
        .agg(F.count(F.lit(1)).alias("n"))
        .select((F.col("slack") - 1).cast("int").alias("threshold_days"), "n")
    )
    spark = loans.sparkSession
    grid = spark.range(low, high + 1).select(F.col("id").cast("int").alias("threshold_days"))
    suffix = Window.orderBy(F.col("threshold_days").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        grid.join(F.broadcast(histogram), "threshold_days", "left")
        .select(
            "threshold_days",
            F.sum(F.coalesce(F.col("n"), F.lit(0))).over(suffix).cast("long").alias("lost_loans"),
        )
    )


def select_loan_columns(df: DataFrame) -> DataFrame:
    return df.select(*LOAN_COLUMNS)
