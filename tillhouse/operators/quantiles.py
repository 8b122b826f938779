"""Exact quantiles and outlier bounds without collecting a group's values in one task.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. This module instead
computes cumulative value counts over range partitions, so a quantile is an ordinary aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from tillhouse.operators.ordered import with_running_totals

# Values more than this many interquartile ranges (IQR) below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5


def compute_distribution(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    copies: str | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Build the frequency table used by ``quantile``, one row per group and distinct ``value``.

    ``n_rows`` is the value's row count, weighted by the ``copies`` column if given.
    ``running_values`` is the group's cumulative count of non-null values and ``total_values`` is
    its total. Null gets its own row. ``also`` lists additional aggregates to compute per value.
    """
    n_rows = (F.sum(copies) if copies else count("*")).alias("n_rows")
    value_counts = df.groupBy(*by, col(value_col).alias("value")).agg(n_rows, *also)
    n_non_null = when(col("value").isNotNull(), col("n_rows")).otherwise(0)
    return with_running_totals(value_counts, ["value"], {"values": n_non_null}, by)


def quantile(fraction: float) -> Column:
    """Aggregate ``compute_distribution`` output into a linearly interpolated quantile.

    The result is null if there are no non-null values.
    """
    position = (col("total_values") - 1) * fraction
    lower = _value_at(floor(position))
    upper = _value_at(ceil(position))
    weight = F.max(position % 1)
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def quartiles() -> list[Column]:
    """Return the ``q1`` and ``q3`` aggregates over ``compute_distribution`` output."""
    return [quantile(0.25).alias("q1"), quantile(0.75).alias("q3")]


def iqr_bounds(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the inclusive lower and upper bounds for non-outlier values."""
    margin = (q3 - q1) * IQR_MULTIPLIER
    return q1 - margin, q3 + margin


def _value_at(index: Column) -> Column:
    return F.min(when(col("running_values") > index, col("value")))
