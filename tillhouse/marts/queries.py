"""Entry points that run the star schema reports against an export folder or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.orders import DELIVERED_AT, SHIPPED_AT, PURCHASED_AT
from tillhouse.marts import buyers, delivery, prices, products, sales
from tillhouse.plans.layers import open_layers
from tillhouse.schemas import PRODUCT_SIZE_COLUMNS


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly KPIs with month-over-month growth."""
    return sales.monthly_kpis(open_layers(spark, folder).sales())


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales by year, quarter, customer state and category, with subtotals at every level."""
    layers = open_layers(spark, folder)
    return sales.sales_rollup(layers.sales("customer_state", "product_category_name"))


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily sales with a rolling 7-day sum and a running total."""
    return sales.daily_sales_trend(open_layers(spark, folder).sales())


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly orders and revenue by primary payment method and installment count."""
    return sales.payment_mix(open_layers(spark, folder).sales())


def freight_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return average freight per item and the freight-to-GMV ratio by package volume."""
    return sales.freight_by_volume(
        open_layers(spark, folder).sales(*PRODUCT_SIZE_COLUMNS)
    )


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by GMV for each English category name."""
    layers = open_layers(spark, folder)
    return products.get_top_products(layers.sales(), layers.dwh["dim_product"])


def product_sales_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return all products ranked by GMV, with their cumulative share."""
    return products.compute_sales_concentration(open_layers(spark, folder).sales())


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product pairs that co-occur in at least two orders, with their lift."""
    return products.bought_together(open_layers(spark, folder).sales())


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Return product families: the connected components of the co-purchase graph."""
    return products.product_families(open_layers(spark, folder).sales())


def category_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items whose price is an outlier within their category."""
    return prices.find_category_outliers(
        open_layers(spark, folder).sales("product_category_name")
    )


def price_outliers_repeated(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's price range after iteratively removing outliers until none remain."""
    return prices.compute_trimmed_price_ranges(
        open_layers(spark, folder).sales("product_category_name")
    )


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-seller sales, cancellations, late handovers, late deliveries and review score."""
    layers = open_layers(spark, folder)
    return delivery.seller_scorecard(
        layers.sales("shipping_limit_date", SHIPPED_AT),
        layers.dwh["dim_seller"],
        layers.clean["order_reviews"],
    )


def delivery_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery times and late order counts by seller state and customer state."""
    layers = open_layers(spark, folder)
    return delivery.delivery_by_route(
        layers.sales("customer_state", PURCHASED_AT, DELIVERED_AT),
        layers.dwh["dim_seller"],
    )


def review_score_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return review scores by the number of days a delivery was before or after its estimate."""
    clean = open_layers(spark, folder).clean
    return delivery.review_score_by_delay(clean["orders"], clean["order_reviews"])


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of open and overdue orders."""
    return delivery.compute_open_order_backlog(
        open_layers(spark, folder).clean["orders"]
    )


def buyer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's recency, frequency, spend and spend quintile."""
    return buyers.buyer_value(open_layers(spark, folder).sales(buyers.BUYER_KEY))


def buyer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and revenue for each first-purchase-month cohort."""
    return buyers.buyer_cohorts(open_layers(spark, folder).sales(buyers.BUYER_KEY))
