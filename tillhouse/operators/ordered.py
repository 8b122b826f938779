"""Running totals and lagged values over groups of any size.

A window function processes each group, or the whole table if unpartitioned, in a single task.
These operators instead range-partition the rows into ranges of similar size, apply the window
within each range, and propagate one summary row per range across the boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, lit, max_by, spark_partition_id, struct

from tillhouse.operators.joins import join_on
from tillhouse.sources.scratch import materialize

_RANGE_ID_COLUMN = "_range"


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_NAME`` and ``total_NAME`` for each named amount, which must not be null.

    ``running_NAME`` is the cumulative sum up to and including the current row, and ``total_NAME``
    is the group total. ``order_by`` must be unique within each group.
    """
    partitioned = _partition_by_range(df, by, order_by)
    # This window has one row per range, so its size is bounded by the shuffle partition count.
    group_window = Window.partitionBy(*by).orderBy(_RANGE_ID_COLUMN)
    preceding_ranges = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_totals = (
        partitioned.groupBy(*by, _RANGE_ID_COLUMN)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *by,
            _RANGE_ID_COLUMN,
            *(
                F.sum(name).over(preceding_ranges).alias(f"running_{name}")
                for name in amounts
            ),
            *(F.sum(name).over(all_ranges).alias(f"total_{name}") for name in amounts),
        )
    )
    local_window = (
        Window.partitionBy(*by, _RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": coalesce(f"running_{name}", lit(0))
        + F.sum(amount).over(local_window)
        for name, amount in amounts.items()
    }
    return (
        join_on(partitioned, range_totals, [*by, _RANGE_ID_COLUMN])
        .withColumns(running_totals)
        .drop(_RANGE_ID_COLUMN)
    )


def with_previous_row(
    df: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``columns``, null for a group's first row.

    Rows are sorted ascending, nulls first. ``order_by`` must be unique within each group.
    """
    partitioned = _partition_by_range(df, by, order_by)
    values = struct(*columns)
    boundary_rows = (
        partitioned.groupBy(*by, _RANGE_ID_COLUMN)
        .agg(max_by(values, struct(*order_by)).alias("previous"))
        .withColumn(
            "previous",
            lag("previous").over(Window.partitionBy(*by).orderBy(_RANGE_ID_COLUMN)),
        )
    )
    local_window = Window.partitionBy(*by, _RANGE_ID_COLUMN).orderBy(*order_by)
    previous = coalesce(lag(values).over(local_window), "previous")
    return (
        join_on(partitioned, boundary_rows, [*by, _RANGE_ID_COLUMN])
        .withColumn("previous", previous)
        .drop(_RANGE_ID_COLUMN)
    )


def _partition_by_range(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled and non-deterministic, so materialize to keep range IDs stable.
    partitioned = df.repartitionByRange(*by, *order_by)
    return materialize(partitioned.withColumn(_RANGE_ID_COLUMN, spark_partition_id()))
