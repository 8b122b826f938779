"""Profiling and validation suites for the clean layer and the star schema."""

from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    lit,
)

from tillhouse.functions import orders as order
from tillhouse.functions.money import percent
from tillhouse.operators.reshape import union_all
from tillhouse.quality import checks, profiles

FACT_TABLE_NAME = "dwh.fact_sales"
FACT_KEYS = (
    "order_id",
    "order_item_id",
    "customer_id",
    "product_id",
    "seller_id",
    "date_id",
)
FACT_AMOUNTS = ("item_price", "payment_value_allocated", "freight_value")
SUMMARISED_AMOUNTS = ("item_price", "payment_value_allocated")
FACT_FOREIGN_KEYS = {
    "customer_id": "dim_customer",
    "product_id": "dim_product",
    "date_id": "dim_date",
}

# Warn when the fact retains less than this percentage of the clean items.
MIN_RETENTION_PCT = 80

# Clean columns where nulls affect the reports.
PROFILED_COLUMNS = {
    "orders": (order.PURCHASED_AT, order.DELIVERED_AT, order.ESTIMATED_DELIVERY_AT),
    "order_items": ("price", "freight_value", "product_id", "seller_id"),
    "order_payments": ("payment_value", "payment_installments"),
    "order_reviews": ("review_score",),
    "products": ("product_category_name", "product_weight_g"),
    "customers": ("customer_city", "customer_state"),
    "sellers": ("seller_city", "seller_state"),
}

# Child table -> {foreign key column: parent table}. Only the enforced keys can block a load.
ENFORCED_FOREIGN_KEYS = {
    "order_items": {"order_id": "orders"},
    "order_payments": {"order_id": "orders"},
}
ALL_FOREIGN_KEYS = {
    "orders": {"customer_id": "customers"},
    "order_items": {
        "order_id": "orders",
        "product_id": "products",
        "seller_id": "sellers",
    },
    "order_payments": {"order_id": "orders"},
    "order_reviews": {"order_id": "orders"},
}

_RANGE_CHECKS = {
    "order_items": [
        (checks.at_least, "price", 0),
        (checks.at_least, "freight_value", 0),
    ],
    "order_payments": [
        (checks.at_least, "payment_value", 0),
        (checks.at_least, "payment_installments", 1),
    ],
    "order_reviews": [
        (checks.at_least, "review_score", order.LOWEST_SCORE),
        (checks.at_most, "review_score", order.HIGHEST_SCORE),
    ],
}


def profile_clean(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts and null statistics for the profiled clean columns."""
    return union_all(
        profiles.null_profile(clean[table], f"clean.{table}", columns)
        for table, columns in PROFILED_COLUMNS.items()
    )


def build_clean_checks(table: str) -> list[Column]:
    """Build a clean table's checks: an error if it is empty, warnings for out-of-range values."""
    range_checks = (
        check(column, bound) for check, column, bound in _RANGE_CHECKS.get(table, ())
    )
    return [checks.not_empty(), *range_checks]


def check_clean_foreign_keys(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Return an error for each enforced foreign key that has orphan values."""
    return union_all(
        checks.check_shared_foreign_keys(
            {f"clean.{table}": clean[table] for table in tables},
            _get_parent_tables(clean, keys),
        )
        for keys, tables in groupby(ENFORCED_FOREIGN_KEYS, ENFORCED_FOREIGN_KEYS.get)
    )


def validate_clean(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Return errors for empty clean tables and orphan keys, and warnings for out-of-range values."""
    table_issues = (
        checks.run_checks(df, f"clean.{name}", build_clean_checks(name))
        for name, df in clean.items()
    )
    return union_all([*table_issues, check_clean_foreign_keys(clean)])


def build_fact_checks(clean_items: DataFrame) -> list[Column]:
    """Build checks that fail on an empty fact or null keys and warn on negatives or low retention."""
    return [
        checks.not_empty(),
        *(checks.no_null_keys(name) for name in FACT_KEYS),
        *(checks.at_least(name, 0) for name in FACT_AMOUNTS),
        checks.min_retention(clean_items, MIN_RETENTION_PCT),
    ]


def check_fact_foreign_keys(dwh: Mapping[str, DataFrame]) -> DataFrame:
    """Return an error for each fact foreign key with values missing from its dimension."""
    return checks.check_foreign_keys(
        dwh["fact_sales"], FACT_TABLE_NAME, _get_parent_tables(dwh, FACT_FOREIGN_KEYS)
    )


def validate_warehouse(
    dwh: Mapping[str, DataFrame], clean_items: DataFrame
) -> DataFrame:
    """Return the sales fact's issues. An empty fact produces only the row count error."""
    table_issues = checks.run_checks(
        dwh["fact_sales"], FACT_TABLE_NAME, build_fact_checks(clean_items)
    )
    return table_issues.unionByName(check_fact_foreign_keys(dwh))


def find_clean_orphan_keys(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Return all orphan keys in the clean layer, whether or not a quality gate checks them."""
    return union_all(
        checks.find_orphan_keys(
            clean[table], f"clean.{table}", _get_parent_tables(clean, keys)
        )
        for table, keys in ALL_FOREIGN_KEYS.items()
    )


def compute_monthly_retention(classified_items: DataFrame) -> DataFrame:
    """Compute the fact's retention of clean items per purchase month, ``unknown`` and ``all``."""
    month = coalesce(date_format("date_id", "yyyy-MM"), lit("unknown"))
    monthly = classified_items.groupBy(month.alias("period")).agg(
        count("*").alias("n_items"), count_if(col("reason").isNull()).alias("n_fact")
    )
    default_total = classified_items.sparkSession.sql("SELECT 'all', 0, 0")
    retention_pct = coalesce(percent(col("n_fact"), col("n_items")), lit(0.0))
    return (
        monthly.withColumn("period", explode(array("period", lit("all"))))
        .union(default_total)
        .groupBy("period")
        .agg(F.sum("n_items").alias("n_items"), F.sum("n_fact").alias("n_fact"))
        .withColumns(
            {
                "retention_pct": retention_pct,
                "is_low": retention_pct < MIN_RETENTION_PCT,
            }
        )
    )


def _get_parent_tables(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str]
) -> dict[str, DataFrame]:
    return {column: tables[parent] for column, parent in keys.items()}
