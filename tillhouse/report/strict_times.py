"""Validate the report's delivery timestamps, since unparseable ones would count as not on time."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tillhouse.functions.cells import null_if_missing, to_time
from tillhouse.functions.orders import DELIVERED_AT, ESTIMATED_DELIVERY_AT
from tillhouse.operators.joins import join_on
from tillhouse.report.wide_fact import get_item_order_ids
from tillhouse.schemas import SOURCE_ROW_COLUMN


class UnreadableTimeError(ValueError):
    """An actual or estimated delivery timestamp used by the report is present but unparseable."""


def unreadable_times(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per unparseable actual or estimated delivery timestamp.

    A row is ``blocking`` if its order has items and is therefore included in the report.
    """
    raw_value = col("raw_value")
    unparseable_df = (
        raw_tables["orders"]
        .withColumn("order_id", null_if_missing(col("order_id")))
        .unpivot(
            [SOURCE_ROW_COLUMN, "order_id"],
            [DELIVERED_AT, ESTIMATED_DELIVERY_AT],
            "column_name",
            "raw_value",
        )
        .filter(null_if_missing(raw_value).isNotNull() & to_time(raw_value).isNull())
    )
    orders_with_items_df = get_item_order_ids(raw_tables).withColumn(
        "has_items", lit(True)
    )
    return join_on(unparseable_df, orders_with_items_df, "order_id", "left").select(
        SOURCE_ROW_COLUMN,
        "column_name",
        raw_value,
        col("has_items").isNotNull().alias("blocking"),
    )


def require_parseable_timestamps(unparseable_df: DataFrame) -> None:
    """Strict mode: raise ``UnreadableTimeError`` if any ``unreadable_times`` row is blocking."""
    earliest = F.min(struct(SOURCE_ROW_COLUMN, "column_name", "raw_value"))
    n_errors, first_error = (
        unparseable_df.filter("blocking").agg(count("*"), earliest).first()
    )
    if n_errors:
        raise UnreadableTimeError(
            f"{n_errors} unreadable time(s) in orders with items; the first is "
            f"{first_error.raw_value!r} in {first_error.column_name} of record {first_error[SOURCE_ROW_COLUMN]}"
        )
