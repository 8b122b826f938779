"""Delivery performance by seller and route, order backlog, and review scores by delivery delay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    greatest,
    lit,
    when,
)

from tillhouse.functions import orders as order
from tillhouse.functions.money import sum_cents, from_cents, ratio
from tillhouse.operators.joins import join_on
from tillhouse.operators.quantiles import compute_distribution, quantile
from tillhouse.operators.reshape import explode_structs, named_struct
from tillhouse.operators.series import fill_missing_days, calendar_window

_ROUTE_COLUMNS = ("seller_state", "customer_state")


def seller_scorecard(
    sales: DataFrame, dim_seller: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute per-seller sales, cancellations, late handovers and deliveries, and mean score.

    ``sales`` needs ``shipping_limit_date`` and ``order_delivered_carrier_date``. Items are
    aggregated to one row per seller and order before the join, so a review counts once per seller.
    """
    is_late_handover = col(order.SHIPPED_AT) > col("shipping_limit_date")
    orders = sales.groupBy("seller_id", "order_id", "is_canceled", "is_on_time").agg(
        count("*").alias("n_items"),
        sum_cents("item_price").alias("cents"),
        count_if(is_late_handover).alias("late_handover_items"),
    )
    sellers = (
        join_on(orders, _aggregate_reviews_by_order(reviews), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.sum("n_items").alias("n_items"),
            from_cents(F.sum("cents")).alias("gmv"),
            count("*").alias("n_orders"),
            count_if("is_canceled").alias("canceled_orders"),
            count_if(~col("is_on_time")).alias("late_orders"),
            F.sum("late_handover_items").alias("late_handover_items"),
            ratio(F.sum("score_total"), F.sum("n_reviews")).alias("avg_review_score"),
        )
    )
    with_state = sellers.join(
        dim_seller.select("seller_id", "seller_state"), "seller_id", "left"
    )
    return with_state.select("seller_id", "seller_state", *sellers.columns[1:])


def delivery_by_route(sales: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Compute delivery times in days and late order counts by seller state and customer state.

    ``sales`` needs ``customer_state`` and the order's purchase and delivery timestamps.
    """
    delivered = (
        sales.filter("is_delivered")
        .withColumn("days", order.delivery_days())
        .dropna(subset="days")
    )
    order_routes = (
        join_on(
            delivered,
            dim_seller.select("seller_id", "seller_state"),
            "seller_id",
            "left",
        )
        .select("order_id", *_ROUTE_COLUMNS, "days", "is_on_time")
        .distinct()
    )
    n_late = count_if(~col("is_on_time")).alias("n_late")
    return (
        compute_distribution(order_routes, "days", _ROUTE_COLUMNS, also=[n_late])
        .groupBy(*_ROUTE_COLUMNS)
        .agg(
            F.sum("n_rows").alias("n_orders"),
            ratio(F.sum(col("value") * col("n_rows")), F.sum("n_rows")).alias(
                "mean_days"
            ),
            quantile(0.5).alias("median_days"),
            quantile(0.9).alias("p90_days"),
            F.sum("n_late").alias("late_orders"),
        )
    )


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute order and review counts, mean score and low-score share by delivery delay in days."""
    n_reviews = coalesce(F.sum("n_reviews"), lit(0))
    return (
        orders.join(_aggregate_reviews_by_order(reviews), "order_id", "left")
        .groupBy(order.delivery_delay_days().alias("delivery_delay_days"))
        .agg(
            count("*").alias("n_orders"),
            n_reviews.alias("n_reviews"),
            ratio(F.sum("score_total"), n_reviews).alias("avg_score"),
            ratio(F.sum("n_low"), n_reviews).alias("low_share"),
        )
    )


def compute_open_order_backlog(orders: DataFrame) -> DataFrame:
    """Compute daily counts of placed, open and overdue orders, excluding canceled orders.

    To avoid exploding orders into one row per day, each order emits +1 on the day it enters a state
    and -1 on the day it leaves it. The backlog is the running sum of these deltas.
    """
    purchase_date = order.purchase_day()
    delivery_date = col(order.DELIVERED_AT).cast("date")
    estimated_date = col(order.ESTIMATED_DELIVERY_AT).cast("date")
    overdue_date = when(
        estimated_date.isNotNull(), greatest(purchase_date, date_add(estimated_date, 1))
    )
    deltas = [named_struct(date_id=purchase_date, figure="n_placed", step=1)]
    for metric, start_date in (("n_open", purchase_date), ("n_overdue", overdue_date)):
        enters_state = start_date.isNotNull() & (
            delivery_date.isNull() | (delivery_date > start_date)
        )
        deltas.append(
            named_struct(date_id=when(enters_state, start_date), figure=metric, step=1)
        )
        deltas.append(
            named_struct(
                date_id=when(enters_state, delivery_date), figure=metric, step=-1
            )
        )

    daily_deltas = (
        orders.filter(purchase_date.isNotNull() & ~order.is_canceled())
        .select(explode_structs(deltas))
        .dropna()
        .groupBy("date_id")
        .agg(
            *(
                F.sum(when(col("figure") == metric, col("step")).otherwise(0)).alias(
                    metric
                )
                for metric in ("n_placed", "n_open", "n_overdue")
            )
        )
    )
    date_window = calendar_window("date_id")
    last_purchase_date = F.max(when(col("n_placed") > 0, col("date_id"))).over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    in_range = daily_deltas.withColumn(
        "in_range", col("date_id") <= last_purchase_date
    ).filter("in_range")
    return fill_missing_days(in_range.drop("in_range"), "date_id").withColumns(
        {metric: F.sum(metric).over(date_window) for metric in ("n_open", "n_overdue")}
    )


def _aggregate_reviews_by_order(reviews: DataFrame) -> DataFrame:
    score = order.valid_score()
    return reviews.groupBy("order_id").agg(
        count(score).alias("n_reviews"),
        F.sum(score).alias("score_total"),
        count_if(score <= order.LOW_SCORE).alias("n_low"),
    )
