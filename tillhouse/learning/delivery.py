"""Predict delivery time and late-delivery risk at checkout.

The models train on orders purchased and delivered before a cutoff, and score orders purchased on or
after it. Features use only information available at purchase time.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    month,
    percentile_approx,
    regexp_substr,
    struct,
)

from tillhouse.functions import orders as order
from tillhouse.functions.dates import fractional_days, day_start
from tillhouse.learning import models
from tillhouse.learning.models import HASH_BITS, ModelStore, log_transform
from tillhouse.operators.joins import join_on
from tillhouse.sources.scratch import materialize

FEATURES = (
    "seller_id",
    "seller_state",
    "customer_state",
    "purchase_month",
    "leaves_state",
    "has_several_sellers",
    "zip_distance",
    "promised_days",
    "freight",
    "weight",
)


def build_checkout_features(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Build ``FEATURES`` and labels for each order with a purchase time and a delivery estimate.

    An order is attributed to the seller of its highest-priced item. Missing items, products,
    sellers and customers yield null or 0 features. Products in ``clean`` must be deduplicated.
    """
    product_weights = clean["products"].select("product_id", "product_weight_g")
    basket_features = (
        join_on(clean["order_items"], product_weights, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.max(struct("price", "seller_id"))["seller_id"].alias("seller_id"),
            (F.min("seller_id") != F.max("seller_id")).alias("has_several_sellers"),
            F.max("freight_value").alias("freight"),
            F.max("product_weight_g").alias("weight"),
        )
    )
    orders = clean["orders"].dropna(
        subset=[order.PURCHASED_AT, order.ESTIMATED_DELIVERY_AT]
    )
    orders = orders.join(basket_features, "order_id", "left")
    orders = join_on(orders, clean["sellers"], "seller_id", "left")
    purchased_at = col(order.PURCHASED_AT)
    delivered_at = col(order.DELIVERED_AT)
    zip_distance = F.abs(
        _scale_zip_prefix("customer_zip_code_prefix")
        - _scale_zip_prefix("seller_zip_code_prefix")
    )
    return join_on(orders, clean["customers"], "customer_id", "left").select(
        "order_id",
        purchased_at,
        delivered_at,
        (~order.is_on_time()).alias("is_late"),
        order.delivery_days().alias("delivery_days"),
        "seller_id",
        "seller_state",
        "customer_state",
        month(order.purchase_day()).cast("string").alias("purchase_month"),
        (col("seller_state") != col("customer_state")).alias("leaves_state"),
        "has_several_sellers",
        coalesce(zip_distance, lit(0.0)).alias("zip_distance"),
        log_transform(
            fractional_days(purchased_at, col(order.ESTIMATED_DELIVERY_AT))
        ).alias("promised_days"),
        log_transform(col("freight")).alias("freight"),
        log_transform(col("weight") / 1000).alias("weight"),
    )


def late_delivery_risk(
    clean: Mapping[str, DataFrame],
    cutoff: date,
    folder: ModelStore,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Return the late-delivery probability and actual outcome for orders from ``cutoff`` on."""
    train_df, test_df = _split_by_cutoff(clean, cutoff)
    model = models.fit_risk_model(train_df, FEATURES, "is_late", hash_bits)
    folder.save(model)
    predictions = models.with_risk(model, test_df).select("order_id", "is_late", "risk")
    folder.report(models.evaluate_risk(predictions, "is_late"))
    return predictions


def delivery_days_estimate(
    clean: Mapping[str, DataFrame],
    cutoff: date,
    folder: ModelStore,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Return the predicted and actual delivery days for orders from ``cutoff`` on."""
    train_df, test_df = _split_by_cutoff(clean, cutoff)
    model = models.fit_duration_model(train_df, FEATURES, "delivery_days", hash_bits)
    folder.save(model)
    predictions = models.with_duration(model, test_df, "predicted_days")

    actual_days = col("delivery_days")
    median_days = train_df.agg(percentile_approx(actual_days, 0.5)).scalar()
    metrics = predictions.agg(
        count(actual_days).alias("n_rows"),
        avg(F.abs(actual_days - col("predicted_days"))).alias("mean_absolute_error"),
        avg(F.abs(actual_days - median_days)).alias("baseline_error"),
    )
    folder.report(metrics.first().asDict())
    return predictions.select("order_id", actual_days, "predicted_days")


def _split_by_cutoff(
    clean: Mapping[str, DataFrame], cutoff: date
) -> tuple[DataFrame, DataFrame]:
    orders = materialize(build_checkout_features(clean))
    purchased_before_cutoff = col(order.PURCHASED_AT) < day_start(cutoff)
    delivered_before_cutoff = col(order.DELIVERED_AT) < day_start(cutoff)
    train_df = models.order_deterministically(
        orders.filter(purchased_before_cutoff & delivered_before_cutoff), "order_id"
    )
    return train_df, orders.filter(~purchased_before_cutoff)


def _scale_zip_prefix(prefix_col: str) -> Column:
    """Scale a five-digit zip prefix to [0, 1). Nearby prefixes are geographically close."""
    return regexp_substr(prefix_col, lit(r"\d{5}")).cast("int") / 100_000
