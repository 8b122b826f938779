"""Data quality queries for a folder of exports or a warehouse. Issues are returned, not raised."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.orders import DELIVERED_AT, ESTIMATED_DELIVERY_AT, PURCHASED_AT
from tillhouse.plans.cleaning import TRANSLATION_TABLE
from tillhouse.plans.dimensions import dim_date
from tillhouse.plans.fact import FACT_INPUTS, classify_items
from tillhouse.plans.layers import Layers, StoredLayers, open_layers
from tillhouse.quality import consistency, suites
from tillhouse.schemas import CLEAN, DWH
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import materialize

# Clean-layer columns needed by both the fact and its foreign key checks.
_SHARED_COLUMNS = {
    "orders": (
        "order_id",
        "customer_id",
        "order_status",
        PURCHASED_AT,
        DELIVERED_AT,
        ESTIMATED_DELIVERY_AT,
    ),
    "customers": ("customer_id",),
    "products": ("product_id",),
}


def profile_clean_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts, null counts and null rates for the most important clean columns."""
    return suites.profile_clean(open_layers(spark, folder).clean.together())


def validate_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Check the clean layer for empty tables, out-of-range values and orphan keys."""
    return suites.validate_clean(open_layers(spark, folder).clean.together())


def validate_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Check the sales fact for null keys, negative amounts, orphan keys and low item retention."""
    return _find_warehouse_issues(open_layers(spark, folder))


def fact_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of clean items retained in the fact, overall and per purchase month."""
    clean = open_layers(spark, folder).untranslated.together(FACT_INPUTS)
    return suites.compute_monthly_retention(classify_items(clean))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean layer's foreign key values that have no parent row."""
    return suites.find_clean_orphan_keys(
        open_layers(spark, folder).untranslated.together()
    )


def order_timeline_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders whose timestamps conflict with each other or with the order status."""
    return consistency.find_timeline_conflicts(
        open_layers(spark, folder).clean["orders"]
    )


def translation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the categories whose English name is missing, duplicated, ambiguous or unused."""
    layers = open_layers(spark, folder)
    return consistency.find_translation_gaps(
        layers.untranslated["products"], layers.raw[TRANSLATION_TABLE]
    )


def _find_warehouse_issues(layers: Layers) -> DataFrame:
    if isinstance(layers, StoredLayers):
        return suites.validate_warehouse(layers.dwh, layers.clean["order_items"])

    def materialize_if_shared(table: str) -> DataFrame:
        df = layers.untranslated[table]
        return (
            materialize(df.select(*_SHARED_COLUMNS[table]))
            if table in _SHARED_COLUMNS
            else df
        )

    clean = run_in_parallel(SparkSession.active(), materialize_if_shared, FACT_INPUTS)
    # One row per clean item provides both the fact rows and the retention check's source count.
    checked_columns = (*suites.FACT_KEYS, *suites.FACT_AMOUNTS)
    items = materialize(classify_items(clean).select(*checked_columns, "reason"))
    # The checks only look up keys, and the translation join adds no product keys.
    dwh = {
        "fact_sales": items.filter("reason IS NULL"),
        "dim_date": dim_date(clean["orders"]),
        "dim_customer": clean["customers"],
        "dim_product": clean["products"],
    }
    return suites.validate_warehouse(dwh, items)
