"""Estimate quartiles, distinct counts and heavy hitters with Spark's mergeable sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    date_format,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    reverse,
    spark_partition_id,
    split,
    when,
)

from tillhouse.functions.cells import is_non_empty
from tillhouse.functions.dates import month_start
from tillhouse.marts.buyers import BUYER_KEY
from tillhouse.operators.quantiles import iqr_bounds
from tillhouse.sources.scratch import materialize

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Number of ranks at which a sketch is sampled. This adds a rank error of half a grid step.
GRID_POINTS = 1_000

# 2^15 registers: at most 32 KiB per sketch, and a standard error of about 0.6%.
HLL_LG_CONFIG_K = 15

# With this many counters, the error in a key's count is at most about 0.02% of all rows.
MAX_TRACKED_KEYS = 10_000
NUM_MERGE_TASKS = 1_000


def estimate_price_quartiles(priced_items_df: DataFrame) -> DataFrame:
    """Estimate price quartiles per ``category`` and overall, with exact count, min and max."""
    quartiles = percentile_approx("item_price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    summary_df = priced_items_df.rollup("category").agg(
        when(grouping("category") == 1, "all").otherwise("category").alias("scope"),
        count("*").alias("n_prices"),
        F.min("item_price").alias("min_price"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("q1", "median", "q3"))
        ),
        F.max("item_price").alias("max_price"),
    )
    return summary_df.select("scope", "category", *summary_df.columns[2:])


def estimate_price_outliers(weighted_items_df: DataFrame) -> DataFrame:
    """Estimate the IQR bounds of ``price`` and return the exact count of prices outside them."""
    prices_df = materialize(weighted_items_df.select("price", "copies").dropna())
    # Approximate quantiles are nondeterministic, so collect them once before counting outliers.
    quartiles = estimate_weighted_quantiles(
        prices_df, "price", "copies", [0.25, 0.75]
    ).first()
    q1, q3 = (lit(quartile).cast("double") for quartile in quartiles)
    lower_bound, upper_bound = iqr_bounds(q1, q3)
    outlier_weight = when(
        ~col("price").between(lower_bound, upper_bound), col("copies")
    )
    return prices_df.agg(
        coalesce(F.sum("copies"), lit(0)).alias("n_prices"),
        q1.alias("q1"),
        q3.alias("q3"),
        lower_bound.alias("lower_fence"),
        upper_bound.alias("upper_fence"),
        coalesce(F.sum(outlier_weight), lit(0)).alias("n_outliers"),
    )


def estimate_weighted_quantiles(
    df: DataFrame, value_column: str, weight_column: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return one row of approximate quantiles of non-null values, weighted by ``weight_column``.

    Spark's sketch does not support weights, so each row is added to one sketch per set bit of its
    weight. Each sketch (at most 63) is sampled at evenly spaced ranks, and the sampled points are
    weighted by the sketch's value count times its bit's place value.
    """
    weight_bits = split(reverse(F.bin(weight_column)), "")
    grid = expr(
        f"array{tuple((step + 0.5) / GRID_POINTS for step in range(GRID_POINTS))}"
    )
    points_df = (
        df.select(value_column, posexplode(weight_bits).alias("place", "digit"))
        .filter(col("digit") == "1")
        .groupBy("place")
        .agg(
            percentile_approx(value_column, grid, QUANTILE_ACCURACY).alias("points"),
            (count(value_column) * F.pow(2, "place")).alias("weight"),
        )
        .select(explode("points").alias("point"), "weight")
    )
    cumulative_window = Window.orderBy("point")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("weight").over(cumulative_window) / F.sum("weight").over(
        full_window
    )
    return points_df.withColumn("share", cumulative_share).agg(
        *(F.min(when(col("share") >= p, col("point"))) for p in probabilities)
    )


def monthly_sketches(sales_df: DataFrame) -> DataFrame:
    """Return one row per month with its item count and HLL sketches of its orders and buyers."""
    buyer_id = when(is_non_empty(col(BUYER_KEY)), col(BUYER_KEY))
    return sales_df.groupBy(month_start(col("date_id")).alias("month")).agg(
        count("*").alias("n_items"),
        hll_sketch_agg("order_id", HLL_LG_CONFIG_K).alias("orders"),
        hll_sketch_agg(buyer_id, HLL_LG_CONFIG_K).alias("buyers"),
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and overall distinct orders and buyers from ``monthly_sketches``."""
    periods = [
        date_format("month", "yyyy-MM"),
        date_format("month", "yyyy"),
        lit("all"),
    ]
    return (
        sketches_df.withColumn("period", explode(array(*periods)))
        .groupBy("period")
        .agg(
            F.sum("n_items").alias("n_items"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("est_orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("est_buyers"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find each column's values that occur in at least ``min_share`` of the rows, in a single pass.

    The threshold is 10% below ``min_share``, so that estimation error causes no false negatives.
    """
    threshold = min_share * 0.9
    max_tracked_keys = lit(MAX_TRACKED_KEYS)
    # Merge the partial sketches in two stages, so that no single task receives all of them.
    merged_df = (
        df.unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", spark_partition_id() % NUM_MERGE_TASKS)
        .agg(
            call_function(
                "approx_top_k_accumulate", "key_value", max_tracked_keys
            ).alias("sketch"),
            count("*").alias("n_rows"),
        )
        .groupBy("column_name")
        .agg(
            call_function("approx_top_k_combine", "sketch", max_tracked_keys).alias(
                "sketch"
            ),
            F.sum("n_rows").alias("total_rows"),
        )
    )
    top_k = call_function("approx_top_k_estimate", "sketch", lit(ceil(2 / threshold)))
    return (
        merged_df.select(
            "column_name", inline(top_k).alias("key_value", "est_rows"), "total_rows"
        )
        .filter(is_non_empty(col("key_value")))
        .filter(col("est_rows") >= col("total_rows") * threshold)
    )
