"""Date expressions: day-first parsing, day differences, calendar parts."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day-first date: one- or two-digit day and month, four-digit year, joined by '-'.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"

# Parse pattern for day-first dates; 'd' and 'M' accept one or two digits.
DAY_FIRST_FORMAT = "d-M-yyyy"

# Write pattern of exported dates, with leading zeros.
EXPORT_DATE_FORMAT = "dd-MM-yyyy"


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_day_first(text: Column) -> Column:
    """Parse trimmed day-first text into a date; null when it is not a real date.

    The text must have the exact day-month-year layout; ``try_to_date`` then
    rejects impossible days such as 31 February without failing the job.
    """
    trimmed = strip_blanks(text)
    return F.when(
        trimmed.rlike(DAY_FIRST_PATTERN), F.try_to_date(trimmed, DAY_FIRST_FORMAT)
    )


def date_lit(day: datetime.date) -> Column:
    return F.lit(day).cast("date")


def days_from(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(end, start)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def weekday_from_monday(day: Column) -> Column:
    """Weekday number with Monday = 0 through Sunday = 6."""
    return F.weekday(day)
