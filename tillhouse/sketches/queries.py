"""Queries for approximate metrics over an export folder or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.buyers import BUYER_KEY
from tillhouse.marts.prices import get_priced_items
from tillhouse.plans.layers import open_layers
from tillhouse.report.wide_fact import REPORT_INPUTS, build_weighted_items
from tillhouse.sketches import estimates
from tillhouse.sources.scratch import create_scratch_folder, write_table


def approx_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price quartiles from the sales fact table, per category and overall."""
    sales_df = open_layers(spark, folder).sales("product_category_name")
    return estimates.estimate_price_quartiles(get_priced_items(sales_df))


def approx_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sales report's price outliers using approximate quartiles."""
    raw_tables = open_layers(spark, folder).raw.together(REPORT_INPUTS)
    return estimates.estimate_price_outliers(build_weighted_items(raw_tables))


def approx_distinct_buyers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write monthly sketches under ``target`` and estimate distinct orders and buyers per period."""
    sketches_df = estimates.monthly_sketches(
        open_layers(spark, folder).sales(BUYER_KEY)
    )
    stored_df = write_table(
        sketches_df,
        target or create_scratch_folder(spark, "sketches"),
        "monthly_sketches",
    )
    return estimates.estimate_distinct_counts(stored_df)


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sellers and products that occur in at least 0.5% of the raw item rows."""
    items_df = open_layers(spark, folder).raw["order_items"]
    return estimates.find_heavy_hitters(items_df, ("seller_id", "product_id"))
