"""Compute the report's KPIs, quality metrics and price statistics from ``build_weighted_items``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    when,
)

from tillhouse.functions.money import percent, ratio, round2, weighted_sum
from tillhouse.operators.quantiles import (
    compute_distribution,
    iqr_bounds,
    quantile,
    quartiles,
)
from tillhouse.operators.reshape import (
    aggregate_to_rows,
    explode_structs,
    named_struct,
    union_all,
)
from tillhouse.report.wide_fact import NULL_COUNT_COLUMNS
from tillhouse.schemas import ITEM_KEY

_FLAG_COLUMNS = ("is_delivered", "is_canceled", "is_on_time")

# Columns of the ``build_weighted_items`` output that the metrics read.
METRIC_INPUT_COLUMNS = (
    *ITEM_KEY,
    "price",
    "freight_value",
    "payment_value",
    "copies",
    *_FLAG_COLUMNS,
    *(f"null_{name}" for name in NULL_COUNT_COLUMNS),
)


def compute_sales_kpis(
    items: DataFrame, payment_once_per_order: bool = False
) -> DataFrame:
    """Compute the seven sales KPIs as a single row. Division by zero yields null.

    By default ``revenue`` and ``aov`` count an order's payment once for each of its rows; set
    ``payment_once_per_order`` for the amount actually received. ``on_time_delivery`` divides
    on-time orders of any status by delivered orders, so it can exceed 100.
    """
    return _aggregate_by_order(items, payment_once_per_order).agg(*_kpi_columns())


def build_null_report(items: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column in ``NULL_COUNT_COLUMNS``."""
    n_rows = _sum_or_zero("copies")
    null_counts = {name: _sum_or_zero(f"null_{name}") for name in NULL_COUNT_COLUMNS}
    return aggregate_to_rows(
        items,
        (
            named_struct(
                column_name=name,
                n_null=n_null,
                null_pct=round2(percent(n_null, n_rows)),
            )
            for name, n_null in null_counts.items()
        ),
    )


def count_duplicates(items: DataFrame) -> DataFrame:
    """Count all rows and the duplicates beyond the first for each order and item number."""
    key_counts = items.groupBy(*ITEM_KEY).agg(F.sum("copies").alias("copies"))
    return key_counts.agg(
        _sum_or_zero("copies").alias("n_rows"),
        (_sum_or_zero("copies") - count("*")).alias("n_duplicates"),
    )


def count_unpaid_orders(df: DataFrame) -> DataFrame:
    """Count the distinct orders whose payments sum to zero, and those with no payments."""
    payment = col("payment_value")
    is_unpaid = col("order_id").isNotNull() & (payment.isNull() | (payment == 0))
    orders = df.filter(is_unpaid).select("order_id", payment).distinct()
    return orders.agg(
        count(payment).alias("n_zero_payment_orders"),
        count_if(payment.isNull()).alias("n_unpaid_orders"),
    )


def compute_price_distribution(items: DataFrame) -> DataFrame:
    """Compute the price frequencies for ``count_price_outliers`` and ``compute_price_statistics``."""
    return compute_distribution(items, "price", copies="copies")


def count_price_outliers(prices: DataFrame) -> DataFrame:
    """Return exact quartiles and the count and percentage of rows priced outside the IQR bounds."""
    price_quartiles = prices.agg(struct(*quartiles())).scalar()
    lower, upper = iqr_bounds(col("bounds.q1"), col("bounds.q3"))
    n_outliers = _sum_or_zero(when(~col("value").between(lower, upper), col("n_rows")))
    return prices.withColumn("bounds", price_quartiles).agg(
        F.max("bounds.q1").alias("q1"),
        F.max("bounds.q3").alias("q3"),
        n_outliers.alias("n_outliers"),
        round2(percent(n_outliers, _sum_or_zero("n_rows"))).alias("outlier_pct"),
        F.max("value").alias("max_price"),
        round2(_mean_price()).alias("mean_price"),
    )


def compute_price_statistics(prices: DataFrame) -> DataFrame:
    """Compute mean, exact median, min, max and population standard deviation of non-null prices."""
    deviation = col("value") - prices.agg(_mean_price()).scalar()
    variance = ratio(F.sum(F.pow("deviation", 2) * col("n_rows")), _count_prices())
    return prices.withColumn("deviation", deviation).agg(
        round2(_mean_price()).alias("mean_price"),
        round2(quantile(0.5)).alias("median_price"),
        round2(F.min("value")).alias("min_price"),
        round2(F.max("value")).alias("max_price"),
        round2(sqrt(variance)).alias("stddev_price"),
    )


def compute_all_metrics(items: DataFrame) -> DataFrame:
    """Compute the full report as rows of ``metric`` and ``value``.

    ``items`` is grouped three ways: by item key, by price, and by order for all other metrics.
    """
    null_counts = {name: _sum_or_zero(f"null_{name}") for name in NULL_COUNT_COLUMNS}
    is_zero_payment = col("order_id").isNotNull() & (col("payment_value") == 0)
    order_metrics = _aggregate_by_order(items).agg(
        *_kpi_columns(),
        count_if(is_zero_payment).alias("n_zero_payment_orders"),
        *(n.alias(f"n_null.{name}") for name, n in null_counts.items()),
        *(
            round2(percent(n, _sum_or_zero("copies"))).alias(f"null_pct.{c}")
            for c, n in null_counts.items()
        ),
    )
    prices = compute_price_distribution(items)
    sections = [
        count_duplicates(items).withColumnRenamed("n_rows", "fact_rows"),
        order_metrics,
        count_price_outliers(prices).select("n_outliers", "outlier_pct"),
        compute_price_statistics(prices),
    ]
    return union_all(map(as_metrics, sections))


def as_metrics(figures: DataFrame) -> DataFrame:
    """Unpivot a single-row DataFrame into one ``metric`` and ``value`` row per column."""
    metrics = (
        named_struct(metric=c, value=col(f"`{c}`").cast("double"))
        for c in figures.columns
    )
    return figures.select(explode_structs(metrics))


def _aggregate_by_order(
    items: DataFrame, payment_once_per_order: bool = False
) -> DataFrame:
    weight = col("copies")
    if payment_once_per_order:
        payment = F.max("payment_value").try_cast("decimal(27,12)")
    else:
        payment = weighted_sum("payment_value", weight)
    return items.groupBy("order_id").agg(
        weighted_sum("price", weight).alias("price"),
        weighted_sum("freight_value", weight).alias("freight"),
        payment.alias("payment"),
        F.max("payment_value").alias("payment_value"),
        F.sum(weight).alias("copies"),
        *(bool_or(flag).alias(flag) for flag in _FLAG_COLUMNS),
        *(F.sum(f"null_{name}").alias(f"null_{name}") for name in NULL_COUNT_COLUMNS),
    )


def _kpi_columns() -> list[Column]:
    n_orders = count("order_id")
    n_delivered, n_canceled, n_on_time = (
        count(when(col(flag), col("order_id"))) for flag in _FLAG_COLUMNS
    )
    return [
        round2(_sum_or_zero("price").cast("double")).alias("gmv"),
        round2(_sum_or_zero("payment").cast("double")).alias("revenue"),
        n_orders.alias("total_orders"),
        round2(_sum_or_zero("freight").cast("double")).alias("total_freight"),
        round2(percent(n_canceled, n_orders)).alias("cancellation_rate"),
        round2(percent(n_on_time, n_delivered)).alias("on_time_delivery"),
        round2(ratio(_sum_or_zero("payment"), n_orders)).alias("aov"),
    ]


def _sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def _count_prices() -> Column:
    return _sum_or_zero(when(col("value").isNotNull(), col("n_rows")))


def _mean_price() -> Column:
    return ratio(weighted_sum("value", col("n_rows")), _count_prices())
