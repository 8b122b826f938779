"""Business rules for order statuses, timestamps and reviews, shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.dates import elapsed_days

PURCHASED_AT = "order_purchase_timestamp"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

# Terminal order statuses, compared by exact match.
DELIVERED_STATUS = "delivered"
CANCELED_STATUSES = ("canceled", "unavailable")

# The valid review score range, and the highest score that counts as a negative review.
LOWEST_SCORE, HIGHEST_SCORE = 1, 5
LOW_SCORE = 2


def purchase_day() -> Column:
    """Return the order's purchase date."""
    return col(PURCHASED_AT).cast("date")


def is_delivered() -> Column:
    """Return whether the status is delivered; false if the status is null."""
    return col("order_status").eqNullSafe(DELIVERED_STATUS)


def is_canceled() -> Column:
    """Return whether the status is canceled or unavailable; false if the status is null."""
    return coalesce(col("order_status").isin(*CANCELED_STATUSES), lit(False))


def is_on_time() -> Column:
    """Return whether delivery was at or before the estimate; null if either timestamp is null."""
    return col(DELIVERED_AT) <= col(ESTIMATED_DELIVERY_AT)


def is_known_on_time() -> Column:
    """Return whether delivery was at or before the estimate; false if either timestamp is null."""
    return coalesce(is_on_time(), lit(False))


def delivery_days() -> Column:
    """Return the number of whole days from purchase to delivery."""
    return elapsed_days(col(PURCHASED_AT), col(DELIVERED_AT))


def delivery_delay_days() -> Column:
    """Return the number of whole days from estimated to actual delivery; positive means late."""
    return elapsed_days(col(ESTIMATED_DELIVERY_AT), col(DELIVERED_AT))


def valid_score() -> Column:
    """Return the review score, or null if it is out of range."""
    score = col("review_score")
    return when(score.between(LOWEST_SCORE, HIGHEST_SCORE), score)
