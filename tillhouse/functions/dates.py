"""Calendar attributes and durations, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    lit,
    month,
    quarter,
    trunc,
    weekday,
    weekofyear,
    year,
)


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def day_start(day: date) -> Column:
    """Return the start of the given day as a ``timestamp_ntz`` literal."""
    return lit(day).cast("timestamp_ntz")


def fractional_days(start: Column, end: Column) -> Column:
    """Return the fractional number of days between two ``timestamp_ntz`` values."""
    return (end - start).cast("bigint") / timedelta(days=1).total_seconds()


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the floored number of 24-hour periods between two ``timestamp_ntz`` values.

    A difference of -6 hours returns -1 and +6 hours returns 0, regardless of date boundaries.
    """
    start_date = start.cast("date")
    end_date = end.cast("date")
    is_last_day_partial = end - end_date.cast(
        "timestamp_ntz"
    ) < start - start_date.cast("timestamp_ntz")
    return (datediff(end_date, start_date) - is_last_day_partial.cast("int")).cast(
        "bigint"
    )


def calendar_parts(day: Column) -> dict[str, Column]:
    """Return calendar attributes keyed by column name, using ISO weeks and Monday as day 0."""
    return {
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "month_name": date_format(day, "MMMM"),
        "week": weekofyear(day),
        "day_of_week": weekday(day),
        "day_name": date_format(day, "EEEE"),
        "is_weekend": weekday(day) >= 5,
    }
