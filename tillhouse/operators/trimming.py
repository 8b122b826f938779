"""Iteratively remove IQR outliers from each group until none remain."""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.joins import join_on
from tillhouse.operators.quantiles import (
    IQR_MULTIPLIER,
    compute_distribution,
    iqr_bounds,
    quartiles,
)
from tillhouse.operators.reshape import union_all
from tillhouse.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_table,
)

# Maximum number of distinct values (16 bytes each) to trim in a single task.
MAX_ROWS_PER_TASK = 1_000_000


def trim_outliers(
    df: DataFrame, by: str, value_col: str, task_limit: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return each non-null ``value`` left per group after trimming, with its count ``n_rows``.

    ``n_passes`` is the number of passes that removed rows from the group, and ``n_initial`` is its
    row count before trimming. Rows are first aggregated into value counts. A group with at most
    ``task_limit`` distinct values then runs all its passes in one task; a larger one needs a
    distributed job per pass.
    """
    value_counts = materialize(
        df.groupBy(by, col(value_col).alias("value")).agg(F.count("*").alias("n_rows"))
    )
    group_stats = value_counts.groupBy(by).agg(
        (F.count("*") > task_limit).alias("is_large"),
        F.sum("n_rows").alias("n_initial"),
    )
    large_groups = group_stats.filter("is_large")
    small_group_rows = join_on(value_counts, large_groups, by, "anti").withColumn(
        "n_passes", lit(0)
    )
    trimmed = [
        small_group_rows.groupBy(by).applyInArrow(
            _make_trim_function(IQR_MULTIPLIER), small_group_rows.schema.toNullable()
        ),
        *_trim_distributed(join_on(value_counts, large_groups, by, "semi"), by),
    ]
    return join_on(union_all(trimmed), group_stats.drop("is_large"), by)


def _make_trim_function(iqr_multiplier: float) -> Callable[[pa.Table], pa.Table]:
    # Closures are pickled by value, so the executors don't need this package installed.
    def trim_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        for n_passes in count():
            values = group["value"].to_numpy()
            running_counts = np.cumsum(group["n_rows"].to_numpy())
            positions = (running_counts[-1] - 1) * np.array([0.25, 0.75])
            lower = values[
                np.searchsorted(running_counts, np.floor(positions), side="right")
            ]
            upper = values[
                np.searchsorted(running_counts, np.ceil(positions), side="right")
            ]
            q1, q3 = lower + (upper - lower) * (positions % 1)
            margin = (q3 - q1) * iqr_multiplier
            in_bounds = (values >= q1 - margin) & (values <= q3 + margin)
            if in_bounds.all():
                pass_counts = pa.repeat(pa.scalar(n_passes, pa.int32()), len(group))
                return group.drop_columns("n_passes").append_column(
                    "n_passes", pass_counts
                )
            group = group.filter(in_bounds)

    return trim_group


def _trim_distributed(remaining: DataFrame, by: str) -> Iterator[DataFrame]:
    """Run distributed trimming passes, yielding the rows of the groups that converge in each."""
    columns = remaining.columns
    lower_bound, upper_bound = iqr_bounds(col("q1"), col("q3"))
    has_converged = (col("least") >= lower_bound) & (col("greatest") <= upper_bound)
    scratch_dir = create_scratch_folder(remaining.sparkSession, "trimming")
    for n_passes in count():
        if remaining.isEmpty():
            return
        with scratch_scope(remaining.sparkSession):
            group_stats = (
                compute_distribution(remaining, "value", [by], copies="n_rows")
                .groupBy(by)
                .agg(
                    *quartiles(),
                    F.min("value").alias("least"),
                    F.max("value").alias("greatest"),
                )
            )
            inliers = (
                join_on(remaining, group_stats, by)
                .filter(col("value").between(lower_bound, upper_bound))
                .select(*columns, has_converged.alias("is_settled"))
            )
            inliers = write_table(inliers, scratch_dir, str(n_passes % 2))
        converged = inliers.filter("is_settled").select(
            *columns, lit(n_passes).alias("n_passes")
        )
        yield materialize(converged)
        remaining = inliers.filter(~col("is_settled")).select(*columns)
