"""Sales reports by time period, location, payment method and package size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    floor,
    grouping,
    lag,
    lit,
    quarter,
    struct,
    when,
    year,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import sum_cents, from_cents, sum_money, ratio
from tillhouse.operators.series import fill_missing_days, calendar_window
from tillhouse.plans.dimensions import product_volume

_ROLLUP_LEVELS = ("year", "quarter", "customer_state", "category")


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Compute monthly KPIs and month-over-month growth, counting each payment once."""
    orders = fact.groupBy(
        "order_id", _month(), "is_delivered", "is_canceled", "is_on_time"
    ).agg(
        sum_cents("item_price").alias("gmv"),
        sum_cents("payment_value_allocated").alias("revenue"),
        sum_cents("freight_value").alias("freight"),
    )
    monthly = orders.groupBy("month").agg(
        *(F.sum(name).alias(name) for name in ("gmv", "revenue", "freight")),
        count("*").alias("total_orders"),
        ratio(100 * count_if("is_canceled"), count("*")).alias("cancellation_rate"),
        ratio(100 * count_if("is_on_time"), count_if("is_delivered")).alias(
            "on_time_delivery"
        ),
    )
    prev_row = lag(struct("month", "gmv")).over(calendar_window("month"))
    prev_month_gmv = when(
        add_months(prev_row["month"], 1) == col("month"), prev_row["gmv"]
    )
    return monthly.select(
        "month",
        from_cents(col("gmv")).alias("gmv"),
        from_cents(col("revenue")).alias("revenue"),
        "total_orders",
        from_cents(col("freight")).alias("total_freight"),
        "cancellation_rate",
        "on_time_delivery",
        ratio(from_cents(col("revenue")), col("total_orders")).alias("aov"),
        ratio(100 * (col("gmv") - prev_month_gmv), prev_month_gmv).alias(
            "gmv_growth_pct"
        ),
    )


def sales_rollup(sales: DataFrame) -> DataFrame:
    """Sales by year, quarter, ``customer_state`` and ``product_category_name``, with subtotals.

    An order has one day and one state but may span categories. So the items are reduced to a row
    per order and a row per order and category, and every level's distinct orders are a plain count.
    """
    items = sales.withColumns(
        {
            "year": year("date_id"),
            "quarter": quarter("date_id"),
            "category": col("product_category_name"),
        }
    )
    group_cols = ["order_id", *_ROLLUP_LEVELS]
    orders = items.groupingSets([group_cols, group_cols[:-1]], *group_cols).agg(
        (grouping("category") == 0).alias("has_category"),
        count("*").alias("n_items"),
        sum_cents("item_price").alias("gmv"),
        sum_cents("payment_value_allocated").alias("revenue"),
    )
    depths = when(col("has_category"), lit([4])).otherwise(lit([0, 1, 2, 3]))
    levels = [
        when(col("depth") > index, col(name)).alias(name)
        for index, name in enumerate(_ROLLUP_LEVELS)
    ]
    return (
        orders.withColumn("depth", explode(depths))
        .groupBy("depth", *levels)
        .agg(
            F.sum("n_items").alias("n_items"),
            count("*").alias("n_orders"),
            from_cents(F.sum("gmv")).alias("gmv"),
            from_cents(F.sum("revenue")).alias("revenue"),
        )
    )


def daily_sales_trend(fact: DataFrame) -> DataFrame:
    """Compute gap-filled daily orders and GMV, with a rolling 7-day sum and a running total."""
    orders = fact.groupBy("order_id", "date_id").agg(
        sum_cents("item_price").alias("cents")
    )
    daily = orders.groupBy("date_id").agg(
        count("*").alias("n_orders"), F.sum("cents").alias("cents")
    )
    date_window = calendar_window("date_id")
    return fill_missing_days(daily, "date_id").select(
        "date_id",
        "n_orders",
        from_cents(col("cents")).alias("gmv"),
        from_cents(F.sum("cents").over(date_window.rowsBetween(-6, 0))).alias("gmv_7d"),
        from_cents(F.sum("cents").over(date_window)).alias("gmv_to_date"),
    )


def payment_mix(fact: DataFrame) -> DataFrame:
    """Compute orders and revenue by month, primary payment method and installment count."""
    payment_cols = ("payment_type", "payment_installments")
    orders = fact.groupBy("order_id", _month(), *payment_cols).agg(
        sum_cents("payment_value_allocated").alias("cents")
    )
    mix = orders.groupBy("month", *payment_cols).agg(
        count("*").alias("n_orders"), from_cents(F.sum("cents")).alias("revenue")
    )
    month_orders = F.sum("n_orders").over(Window.partitionBy("month"))
    return mix.withColumn("order_share", ratio(col("n_orders"), month_orders))


def freight_by_volume(sales: DataFrame) -> DataFrame:
    """Compute freight metrics by package volume, rounded down to whole litres.

    ``sales`` needs the product's weight and size columns.
    """
    litres = when(product_volume() > 0, floor(product_volume() / 1000))
    freight = sum_money("freight_value")
    gmv = sum_money("item_price")
    return sales.groupBy(litres.alias("volume_litres")).agg(
        count("*").alias("n_items"),
        freight.alias("total_freight"),
        gmv.alias("gmv"),
        ratio(freight, count("freight_value")).alias("avg_freight"),
        ratio(sum_money("product_weight_g"), count("product_weight_g")).alias(
            "avg_weight_g"
        ),
        ratio(freight, gmv).alias("freight_ratio"),
    )


def _month() -> Column:
    return month_start(col("date_id")).alias("month")
