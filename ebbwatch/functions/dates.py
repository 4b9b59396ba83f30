"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def week_start(day: Column) -> Column:
    """Truncate ``day`` to the start of its week (Monday)."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return F.trunc(day, "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def weeks_between(start: Column, end: Column) -> Column:
    """Return the date difference from ``start`` to ``end`` in fractional weeks."""
    return F.datediff(end, start) / 7.0


def months_apart(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def date_parts(text: Column) -> Column:
    """Parse ``text`` into a struct of the date and its parts; all fields are null if invalid."""
    day = text.try_cast("date")
    return F.struct(
        day.alias("date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.dayofmonth(F.last_day(day)).alias("days_in_month"),
        F.last_day(day).alias("month_end"),
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")
