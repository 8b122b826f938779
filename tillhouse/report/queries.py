"""Queries for the wide fact table and report metrics over an export folder or a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.reshape import union_all
from tillhouse.plans.layers import Tables, open_layers
from tillhouse.report import bridge, figures, inspection, strict_times
from tillhouse.report import wide_fact as wide


def wide_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return uncleaned item rows with their order, product, translation, payment total and flags."""
    return wide.build_wide_fact(_load_report_inputs(spark, folder))


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute GMV, revenue, orders, freight, cancellation and on-time rates, and order value."""
    return figures.compute_sales_kpis(_items(spark, folder))


def null_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return null counts and percentages for ten columns of the wide fact table."""
    return figures.build_null_report(_items(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Count prices more than 1.5 interquartile ranges outside the exact quartiles."""
    return figures.count_price_outliers(
        figures.compute_price_distribution(_items(spark, folder))
    )


def price_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, exact median, minimum, maximum and standard deviation of prices."""
    return figures.compute_price_statistics(
        figures.compute_price_distribution(_items(spark, folder))
    )


def duplicate_item_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate item rows in the wide fact table, which inflate the report's metrics."""
    return figures.count_duplicates(_items(spark, folder))


def zero_payment_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Among orders with items, count those with a zero payment total and those with no payment."""
    raw_tables = open_layers(spark, folder).raw
    orders_df = wide.summarize_orders(raw_tables).join(
        wide.get_item_order_ids(raw_tables), "order_id", "semi"
    )
    return figures.count_unpaid_orders(orders_df)


def gmv_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the report's gross merchandise value (GMV) with the warehouse's, step by step."""
    layers = open_layers(spark, folder)
    return bridge.build_gmv_bridge(layers.raw, layers.untranslated)


def strict_time_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual and estimated delivery timestamps that the sales report cannot parse."""
    return strict_times.unreadable_times(open_layers(spark, folder).raw)


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer column types for the report's five exports, without sampling."""
    return union_all(
        inspection.infer_types(df).select(lit(f"raw.{table}").alias("table_name"), "*")
        for table, df in _load_report_inputs(spark, folder).items()
    )


def orders_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five records of the orders export and its total row count."""
    return inspection.preview(open_layers(spark, folder).raw["orders"])


def _load_report_inputs(spark: SparkSession, folder: str) -> Tables:
    return open_layers(spark, folder).raw.together(wide.REPORT_INPUTS)


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return wide.build_weighted_items(_load_report_inputs(spark, folder))
