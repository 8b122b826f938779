"""Build the star schema's five dimension tables from the clean layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.dates import calendar_parts
from tillhouse.functions.money import round2
from tillhouse.functions.orders import delivery_days, delivery_delay_days, purchase_day
from tillhouse.operators.joins import left_join_skewed
from tillhouse.schemas import DWH_TABLES


def dim_date(orders: DataFrame) -> DataFrame:
    """Return the distinct purchase dates, sorted, with their calendar attributes."""
    purchase_dates = orders.select(purchase_day().alias("date_id")).dropna().distinct()
    return purchase_dates.withColumns(calendar_parts(col("date_id"))).orderBy("date_id")


def dim_customer(customers: DataFrame) -> DataFrame:
    """Return one row per customer ID. A buyer with multiple IDs has multiple rows."""
    return customers.select(*DWH_TABLES["dim_customer"])


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Return one row per seller, with its location."""
    return sellers.select(*DWH_TABLES["dim_seller"])


def product_volume() -> Column:
    """Return the package volume in cubic centimetres, or null if any measurement is missing."""
    return round2(
        col("product_length_cm") * col("product_height_cm") * col("product_width_cm")
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Return one row per clean product row, with both category names, weight and volume."""
    with_volume = products.withColumn("product_volume_cm3", product_volume())
    return with_volume.select(*DWH_TABLES["dim_product"])


def dim_order(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return orders with their delivery duration, delay and review score.

    An order has one row per review, so joining the fact table to this one can fan out and inflate
    sums.
    """
    with_delivery_metrics = orders.withColumns(
        {"delivery_days": delivery_days(), "delivery_delay_days": delivery_delay_days()}
    )
    review_scores = reviews.select("order_id", "review_id", "review_score")
    return left_join_skewed(with_delivery_metrics, review_scores, "order_id").select(
        *DWH_TABLES["dim_order"]
    )
