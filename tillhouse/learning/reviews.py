"""Predict the risk of a low review score from order and delivery features."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillhouse.functions import orders as order
from tillhouse.functions.dates import fractional_days, day_start
from tillhouse.functions.money import sum_money
from tillhouse.learning import models
from tillhouse.learning.models import ModelStore, log_transform
from tillhouse.sources.scratch import materialize

FEATURES = (
    "order_status",
    "arrival",
    "days_late",
    "days_under_way",
    "n_items",
    "order_value",
)

# The categorical features are low-cardinality statuses, regardless of the number of orders.
_HASH_BITS = 12


def build_experience_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build ``FEATURES`` for each order with a purchase time, without using review data."""
    basket_features = items.groupBy("order_id").agg(
        count("*").alias("n_items"), sum_money("price").alias("order_value")
    )
    purchased_at = col(order.PURCHASED_AT)
    delivered_at = col(order.DELIVERED_AT)
    arrival_status = when(delivered_at.isNull(), "never").when(
        ~order.is_on_time(), "late"
    )
    return (
        orders.filter(purchased_at.isNotNull())
        .join(basket_features, "order_id", "left")
        .select(
            "order_id",
            purchased_at,
            "order_status",
            arrival_status.alias("arrival"),
            log_transform(
                fractional_days(col(order.ESTIMATED_DELIVERY_AT), delivered_at)
            ).alias("days_late"),
            log_transform(fractional_days(purchased_at, delivered_at)).alias(
                "days_under_way"
            ),
            log_transform(col("n_items")).alias("n_items"),
            log_transform(col("order_value")).alias("order_value"),
        )
    )


def low_review_risk(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    cutoff: date,
    model_store: ModelStore,
) -> DataFrame:
    """Predict the probability of a low minimum review score for orders from ``cutoff`` on.

    The model trains on reviewed orders purchased before the cutoff.
    """
    is_low = F.min(order.valid_score()) <= order.LOW_SCORE
    labels = reviews.groupBy("order_id").agg(is_low.alias("is_low"))
    dataset = materialize(
        build_experience_features(orders, items).join(labels, "order_id", "left")
    )
    purchased_before_cutoff = col(order.PURCHASED_AT) < day_start(cutoff)

    train_df = models.order_deterministically(
        dataset.filter(purchased_before_cutoff).dropna(subset="is_low"), "order_id"
    )
    model = models.fit_risk_model(train_df, FEATURES, "is_low", _HASH_BITS)
    model_store.save(model)
    predictions = models.with_risk(
        model, dataset.filter(~purchased_before_cutoff)
    ).select("order_id", "is_low", "risk")
    model_store.report(models.evaluate_risk(predictions, "is_low"))
    return predictions
