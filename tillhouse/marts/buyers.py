"""Buyers across all their customer ids. ``sales`` has ``customer_unique_id``, the buyer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    months_between,
)

from tillhouse.functions.cells import is_non_empty
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import sum_cents, from_cents, sum_money, ratio
from tillhouse.operators.joins import join_on
from tillhouse.operators.quantiles import compute_distribution
from tillhouse.sources.scratch import materialize

BUYER_KEY = "customer_unique_id"


def compute_buyer_metrics(sales: DataFrame) -> DataFrame:
    """Compute each buyer's first and last purchase date, recency, order count and spend."""
    # Filter out sales without a buyer last, since they may hold the fact table's latest date.
    totals = materialize(
        sales.groupBy(BUYER_KEY).agg(
            F.min("date_id").alias("first_date"),
            F.max("date_id").alias("last_date"),
            count_distinct("order_id").alias("n_orders"),
            sum_money("payment_value_allocated").alias("spend"),
        )
    )
    recency = datediff(totals.agg(F.max("last_date")).scalar(), "last_date").cast(
        "bigint"
    )
    return totals.filter(is_non_empty(col(BUYER_KEY))).select(
        BUYER_KEY,
        "first_date",
        "last_date",
        recency.alias("recency_days"),
        "n_orders",
        "spend",
    )


def buyer_value(sales: DataFrame) -> DataFrame:
    """Return ``compute_buyer_metrics`` with a spend quintile from 1 to 5. Ties share a quintile."""
    buyers = compute_buyer_metrics(sales)
    quintiles = compute_distribution(buyers, "spend").select(
        col("value").alias("spend"),
        expr("int(1 + 5 * (running_values - n_rows) div total_values)").alias(
            "spend_quintile"
        ),
    )
    return join_on(buyers, quintiles, "spend")


def buyer_cohorts(sales: DataFrame) -> DataFrame:
    """Compute monthly active buyers, retention and revenue for each first-purchase-month cohort."""
    monthly_spend = (
        sales.filter(is_non_empty(col(BUYER_KEY)))
        .groupBy(BUYER_KEY, month_start(col("date_id")).alias("month"))
        .agg(sum_cents("payment_value_allocated").alias("cents"))
    )
    # In both windows, a partition holds at most one row per calendar month.
    cohorts = (
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(BUYER_KEY))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("n_buyers"), from_cents(F.sum("cents")).alias("revenue"))
        .withColumn(
            "cohort_size", F.max("n_buyers").over(Window.partitionBy("cohort_month"))
        )
    )
    return cohorts.select(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
        "n_buyers",
        "cohort_size",
        ratio(col("n_buyers"), col("cohort_size")).alias("retention"),
        "revenue",
    )
