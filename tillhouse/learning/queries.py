"""Entry points that train and apply each model on an export folder or a warehouse.

The model and its holdout metrics are saved to ``target``, which defaults to a scratch folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import (
    categories,
    cities,
    delivery,
    demand,
    recommendations,
    reviews,
    segments,
)
from tillhouse.learning.models import HASH_BITS, ModelStore
from tillhouse.marts.buyers import BUYER_KEY, compute_buyer_metrics
from tillhouse.plans.layers import open_layers
from tillhouse.sources.scratch import create_scratch_folder

# Default train/test split date: models train on earlier data and are evaluated on the rest.
CUTOFF = date(2024, 1, 1)


def late_delivery_risk(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: date = CUTOFF,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Predict the probability that each new order misses its estimated delivery date."""
    clean = open_layers(spark, folder).untranslated
    return delivery.late_delivery_risk(
        clean, cutoff, _open_model_store(spark, target), hash_bits
    )


def delivery_days_estimate(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: date = CUTOFF,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Predict the delivery time in days for each new order."""
    clean = open_layers(spark, folder).untranslated
    return delivery.delivery_days_estimate(
        clean, cutoff, _open_model_store(spark, target), hash_bits
    )


def low_review_risk(
    spark: SparkSession, folder: str, target: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each new order gets a one- or two-star review."""
    clean = open_layers(spark, folder).clean
    tables = (clean["orders"], clean["order_items"], clean["order_reviews"])
    return reviews.low_review_risk(*tables, cutoff, _open_model_store(spark, target))


def product_category_fill(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Impute a category for each product without one, and for a holdout sample."""
    products = open_layers(spark, folder).untranslated["products"]
    return categories.impute_categories(products, _open_model_store(spark, target))


def buyer_segments(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    buyers = compute_buyer_metrics(open_layers(spark, folder).sales(BUYER_KEY))
    return segments.segment_buyers(buyers, _open_model_store(spark, target))


def category_demand_forecast(
    spark: SparkSession, folder: str, target: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Return forecast and actual units per category for the eight weeks starting at the cutoff."""
    sales = open_layers(spark, folder).sales("product_category_name")
    forecasts = demand.forecast_demand(sales, cutoff)
    return demand.store_forecasts(forecasts, _open_model_store(spark, target))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend up to ten products that each buyer hasn't bought yet, with the reason for each."""
    return recommendations.recommend(_load_purchases(spark, folder))


def recommendation_backtest(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compare the recommendation hit rate for returning buyers with a best-seller baseline."""
    return recommendations.backtest(_load_purchases(spark, folder), cutoff)


def city_name_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Map every customer and seller city spelling to a canonical city name."""
    clean = open_layers(spark, folder).clean
    return cities.match_city_names(clean["customers"], clean["sellers"])


def sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate order count and GMV by canonical customer city, merging spelling variants."""
    layers = open_layers(spark, folder)
    matches = cities.match_city_names(
        layers.clean["customers"], layers.clean["sellers"]
    )
    return cities.sales_by_city(layers.sales("customer_city"), matches)


def _load_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return open_layers(spark, folder, rescan=True).sales(
        BUYER_KEY, "product_category_name"
    )


def _open_model_store(spark: SparkSession, target: str | None) -> ModelStore:
    return ModelStore(spark, target or create_scratch_folder(spark, "model"))
