"""Helpers for daily time series."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lead,
    posexplode,
    sequence,
    when,
)


def calendar_window(period_col: str) -> WindowSpec:
    """Return an ordered window for a table with one row per day or month.

    An unpartitioned window is safe here: the row count is bounded by the date range, not by the
    data volume.
    """
    return Window.orderBy(period_col)


def fill_missing_days(daily: DataFrame, date_col: str) -> DataFrame:
    """Add the missing dates to a table with one row per day, zero-filling the other columns."""
    gap_end = coalesce(
        date_sub(lead(date_col).over(calendar_window(date_col)), 1), date_col
    )
    metric_cols = [name for name in daily.columns if name != date_col]
    return (
        daily.withColumn("_days", sequence(date_col, gap_end))
        .select(posexplode("_days").alias("_gap", date_col), *metric_cols)
        .withColumns(
            {c: when(col("_gap") == 0, col(c)).otherwise(0) for c in metric_cols}
        )
        .drop("_gap")
    )
