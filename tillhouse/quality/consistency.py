"""Find inconsistencies that pass the quality gates but distort the reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from tillhouse.functions import orders as order
from tillhouse.functions.cells import is_non_empty
from tillhouse.schemas import ORDER_TIMESTAMP_COLUMNS


def find_timeline_conflicts(orders: DataFrame) -> DataFrame:
    """Return one row per order and ``conflict`` among its timestamps and status.

    Such orders produce negative delivery times, or count as on time without being delivered.
    """
    purchased, approved, shipped, delivered, estimated = map(
        col, ORDER_TIMESTAMP_COLUMNS
    )
    conflicts = {
        "approved_before_purchase": approved < purchased,
        "handed_over_before_purchase": shipped < purchased,
        "delivered_before_purchase": delivered < purchased,
        "delivered_before_handover": delivered < shipped,
        "estimated_before_purchase_day": estimated.cast("date") < order.purchase_day(),
        "delivered_without_time": order.is_delivered() & delivered.isNull(),
        "time_without_delivered_status": ~order.is_delivered() & delivered.isNotNull(),
    }
    labels = array(*(when(condition, name) for name, condition in conflicts.items()))
    exploded = orders.select(
        "order_id", "order_status", explode(labels).alias("conflict")
    )
    return exploded.dropna(subset="conflict")


def find_translation_gaps(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return one row per category whose translation is unused, missing, ambiguous or duplicated.

    ``n_extra_rows`` is the number of rows that duplicate translations add to the product dimension.
    """
    english_name = col("product_category_name_english")
    combined = products.select(
        "product_category_name", lit(True).alias("is_product")
    ).unionByName(
        translation.select("product_category_name", english_name),
        allowMissingColumns=True,
    )
    n_products = col("n_products")
    n_translations = col("n_translations")
    problem = (
        when(n_products == 0, "unused")
        .when(col("n_names") == 0, "untranslated")
        .when(col("n_names") > 1, "ambiguous")
        .when(n_translations > 1, "repeated")
    )
    return (
        combined.groupBy("product_category_name")
        .agg(
            count("is_product").alias("n_products"),
            count_if(col("is_product").isNull()).alias("n_translations"),
            count_distinct(when(is_non_empty(english_name), english_name)).alias(
                "n_names"
            ),
        )
        .select(
            "product_category_name",
            problem.alias("problem"),
            n_products,
            n_translations,
            (n_products * greatest(n_translations - 1, lit(0))).alias("n_extra_rows"),
        )
        .dropna(subset="problem")
    )
