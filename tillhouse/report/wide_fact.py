"""Denormalize order items with their order, product and payment total, keeping duplicates.

Nothing is deduplicated and null join keys match each other, so a key duplicated on both sides of
a join fans out. ``build_wide_fact`` produces those rows. ``build_weighted_items`` only counts them,
which keeps the report's cost linear in the input size regardless of key duplication.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, try_sum

from tillhouse.functions import cells
from tillhouse.functions import orders as order
from tillhouse.operators.joins import left_join_skewed, join_on
from tillhouse.plans.cleaning import TRANSLATION_TABLE, translate_categories
from tillhouse.schemas import EXPORT_COLUMNS, SOURCE_ROW_COLUMN, PRODUCT_MEASURE_COLUMNS

# Columns included in the null report, grouped by source.
ITEM_COLUMNS = ("order_id", "product_id", "price", "freight_value", "payment_value")
ORDER_COLUMNS = (
    "order_status",
    order.PURCHASED_AT,
    order.DELIVERED_AT,
    order.ESTIMATED_DELIVERY_AT,
)
ENGLISH_CATEGORY_COLUMN = "product_category_name_english"
NULL_COUNT_COLUMNS = (*ITEM_COLUMNS, *ORDER_COLUMNS, ENGLISH_CATEGORY_COLUMN)

# The report's five exports and the columns that ``build_weighted_items`` requires from each.
REPORT_INPUTS = {
    "orders": ("order_id", *ORDER_COLUMNS),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        "freight_value",
    ),
    "order_payments": ("order_id", "payment_value"),
    "products": ("product_id", "product_category_name"),
    TRANSLATION_TABLE: EXPORT_COLUMNS[TRANSLATION_TABLE],
}

_PARSERS = {
    "order_item_id": cells.to_integer,
    "payment_value": cells.to_decimal,
    **dict.fromkeys(
        ("price", "freight_value", *PRODUCT_MEASURE_COLUMNS), cells.to_number
    ),
    **dict.fromkeys((order.DELIVERED_AT, order.ESTIMATED_DELIVERY_AT), cells.to_time),
}


def build_wide_fact(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per matching item, order, product and translation row, with three order flags.

    ``payment_value`` is the order total, repeated on each of the order's rows. Items without an
    order are dropped; items without a product or payment are kept, with nulls.
    """
    orders_df = join_on(
        _parse_table(raw_tables, "orders"),
        _sum_payments_by_order(raw_tables),
        "order_id",
        "left",
    )
    translation_df = _parse_table(raw_tables, TRANSLATION_TABLE, SOURCE_ROW_COLUMN)
    products_df = translate_categories(
        _parse_table(raw_tables, "products", SOURCE_ROW_COLUMN), translation_df
    )
    items_df = join_on(_parse_table(raw_tables, "order_items"), orders_df, "order_id")
    product_columns = products_df.drop(SOURCE_ROW_COLUMN, "translation_row").columns
    columns = (
        *EXPORT_COLUMNS["order_items"],
        *EXPORT_COLUMNS["orders"],
        *product_columns,
    )
    return (
        left_join_skewed(items_df, products_df, "product_id")
        .select(*dict.fromkeys(columns), "payment_value")
        .withColumns(_order_flags())
    )


def summarize_orders(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null counts, flags and payment total for each order ID.

    A flag is true if it is true for any of the order's rows.
    """
    summary_df = (
        _parse_table(raw_tables, "orders")
        .groupBy("order_id")
        .agg(
            count("*").alias("order_rows"),
            *(
                count_if(col(name).isNull()).alias(f"null_{name}")
                for name in ORDER_COLUMNS
            ),
            *(bool_or(flag).alias(name) for name, flag in _order_flags().items()),
        )
    )
    return summary_df.join(_sum_payments_by_order(raw_tables), "order_id", "left")


def get_item_order_ids(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct order IDs referenced by items, with missing IDs normalized to null."""
    return _parse_table(raw_tables, "order_items").select("order_id").distinct()


def build_weighted_items(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build a weighted version of the wide fact table, with one row per raw item row.

    ``copies`` is the number of wide fact rows that the item represents. For each column in
    ``NULL_COUNT_COLUMNS``, ``null_COLUMN`` counts its nulls across those rows. A flag is true if it
    is true for any of them.
    """
    translation_counts_df = (
        _parse_table(raw_tables, TRANSLATION_TABLE)
        .groupBy("product_category_name")
        .agg(
            count("*").alias("n_rows"), count(ENGLISH_CATEGORY_COLUMN).alias("n_named")
        )
    )
    product_counts_df = (
        join_on(
            _parse_table(raw_tables, "products"),
            translation_counts_df,
            "product_category_name",
            "left",
        )
        .fillna({"n_rows": 1})
        .groupBy("product_id")
        .agg(
            F.sum("n_rows").alias("product_rows"), F.sum("n_named").alias("named_rows")
        )
    )
    items_df = join_on(
        _parse_table(raw_tables, "order_items"), product_counts_df, "product_id", "left"
    )
    order_rows = col("order_rows")
    product_rows = coalesce("product_rows", lit(1))
    untranslated_rows = product_rows - coalesce("named_rows", lit(0))
    weight = order_rows * product_rows
    return join_on(items_df, summarize_orders(raw_tables), "order_id").withColumns(
        {
            "copies": weight,
            **{
                f"null_{name}": col(name).isNull().cast("int") * weight
                for name in ITEM_COLUMNS
            },
            **{
                f"null_{name}": col(f"null_{name}") * product_rows
                for name in ORDER_COLUMNS
            },
            f"null_{ENGLISH_CATEGORY_COLUMN}": order_rows * untranslated_rows,
        }
    )


def with_unit_weights(wide_df: DataFrame) -> DataFrame:
    """Convert any subset of wide fact rows to the ``build_weighted_items`` format for reporting."""
    null_counts = {
        f"null_{name}": col(name).isNull().cast("int") for name in NULL_COUNT_COLUMNS
    }
    return wide_df.withColumns({"copies": lit(1), **null_counts})


def _parse_table(
    raw_tables: Mapping[str, DataFrame], table: str, *passthrough_columns: str
) -> DataFrame:
    df = raw_tables[table]
    columns = [name for name in EXPORT_COLUMNS[table] if name in df.columns]
    parsed_columns = (
        _PARSERS.get(name, cells.null_if_missing)(col(name)).alias(name)
        for name in columns
    )
    return df.select(
        *parsed_columns, *(name for name in passthrough_columns if name in df.columns)
    )


def _sum_payments_by_order(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    total = coalesce(try_sum("payment_value"), lit(0)).cast("double")
    payments_df = _parse_table(raw_tables, "order_payments").filter(
        col("order_id").isNotNull()
    )
    return payments_df.groupBy("order_id").agg(total.alias("payment_value"))


def _order_flags() -> dict[str, Column]:
    return {
        "is_delivered": order.is_delivered(),
        "is_canceled": order.is_canceled(),
        "is_on_time": order.is_known_on_time(),
    }
