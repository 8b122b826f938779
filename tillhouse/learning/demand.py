"""Forecast weekly unit sales per category.

Each forecast is a least-squares linear trend over all past weeks, including weeks with no sales.
A category's growth rate is shrunk toward the global rate, more strongly for low-volume categories.
The fit has a closed form based on two sums, so a single aggregation trains all categories.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from tillhouse.functions.money import ratio
from tillhouse.learning.models import ModelStore
from tillhouse.sources.scratch import materialize, write_table

# Unit volume at which a category's growth rate and the global rate have equal weight.
POOLING_UNITS = 5_000


def forecast_demand(sales: DataFrame, cutoff: date, n_weeks: int = 8) -> DataFrame:
    """Return actual, forecast and baseline units per category and week, starting at ``cutoff``.

    Only categories with sales before the cutoff are forecast. ``sales`` must include
    ``product_category_name``. The baseline is the category's historical weekly mean.
    """
    week_offset = floor(datediff("date_id", lit(cutoff)) / 7)
    past_week_offset = when(week_offset < 0, week_offset)
    category_stats = materialize(
        sales.groupBy(col("product_category_name").alias("category"))
        .agg(
            count(past_week_offset).alias("units"),
            F.sum(past_week_offset).alias("week_sum"),
            F.min(past_week_offset).alias("first_week"),
            array(
                *(
                    count_if(week_offset == weeks_ahead)
                    for weeks_ahead in range(n_weeks)
                )
            ).alias("actuals"),
        )
        .filter(col("units") > 0)
    )
    global_stats = category_stats.agg(
        struct(
            (-F.min("first_week")).alias("n_weeks"),
            ratio(F.sum("week_sum"), F.sum("units")).alias("mean_week"),
        )
    ).scalar()
    baseline = col("units") / col("shop.n_weeks")
    return (
        category_stats.select("*", global_stats.alias("shop"))
        .select("*", posexplode("actuals").alias("week", "actual_units"))
        .select(
            "category",
            date_add(lit(cutoff), col("week") * 7).alias("week_start"),
            "actual_units",
            greatest(baseline * _trend_factor(), lit(0.0)).alias("forecast_units"),
            baseline.alias("baseline_units"),
        )
    )


def store_forecasts(forecasts: DataFrame, model_store: ModelStore) -> DataFrame:
    """Write and return the forecasts, reporting total absolute error for forecast and baseline."""
    saved_forecasts = write_table(forecasts, model_store.path, "forecasts")
    error_exprs = (
        F.sum(F.abs(col("actual_units") - col(f"{method}_units"))).alias(
            f"{method}_error"
        )
        for method in ("forecast", "baseline")
    )
    model_store.report(saved_forecasts.agg(*error_exprs).first().asDict())
    return saved_forecasts.drop("baseline_units")


def _trend_factor() -> Column:
    """Return the fitted trend at ``week``, relative to its mean over past weeks -n to -1."""
    n_weeks = col("shop.n_weeks")
    midpoint = -(n_weeks + 1) / 2
    variance = (n_weeks * n_weeks - 1) / 12
    pooled_sum = col("week_sum") + col("shop.mean_week") * POOLING_UNITS
    pooled_mean_week = pooled_sum / (col("units") + POOLING_UNITS)
    growth_rate = coalesce(ratio(pooled_mean_week - midpoint, variance), lit(0.0))
    return 1 + growth_rate * (col("week") - midpoint)
