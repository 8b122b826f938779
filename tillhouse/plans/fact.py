"""Build the sales fact table and audit the items and payments excluded from it.

Order-level data is joined first, at one row per order. The items table, by far the largest, then
needs only two joins: to orders and to products. Order totals use aggregates rather than windows and
are joined back with a salted join, so a skewed order with many items never lands in a single task.

Stored tables are cheap to rescan, so that path first looks up the special-case keys: large orders
and unmatched products and customers. Items, orders and payments are then shuffled once, by order.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions import orders as order
from tillhouse.functions.money import (
    allocate,
    sum_cents,
    from_cents,
    sum_money,
    sum_money_over,
)
from tillhouse.operators.joins import (
    broadcast_if_small,
    join_on,
    join_salted,
    salt_bitmask,
)
from tillhouse.schemas import FACT_COLUMNS, ITEM_KEY
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import materialize

# The clean tables that the fact is built from.
FACT_INPUTS = ("orders", "order_items", "order_payments", "products", "customers")

_MAX_UNSALTED_ITEMS = 256


def summarize_payments(payments: DataFrame) -> DataFrame:
    """Return each order's total paid and the method and instalments of its largest payment.

    Ties go to the lowest sequence number. Null values and null sequence numbers rank last.
    """
    sort_key = struct("payment_value", bitwise_not("payment_sequential"))
    return payments.groupBy("order_id").agg(
        count("*").alias("n_payments"),
        sum_money("payment_value").alias("total_payment"),
        max_by("payment_type", sort_key).alias("payment_type"),
        max_by("payment_installments", sort_key).alias("payment_installments"),
    )


def fact_sales(
    clean: Mapping[str, DataFrame], attributes: Sequence[str] = ()
) -> DataFrame:
    """Build the sales fact: one row per item sold, with its share of the order's payment.

    The payment is allocated pro rata by price across all of the order's clean items. An item
    excluded for an unknown product still counts in ``order_item_count``, and its share is not
    reallocated.

    ``attributes`` lists extra columns of the ``FACT_INPUTS`` to include. They are carried through
    the fact's existing joins, so reports don't need to join the dimensions again.
    """
    is_included = reduce(and_, _inclusion_rules().values())
    return (
        _enrich_items(clean, attributes)
        .filter(is_included)
        .select(*FACT_COLUMNS, *attributes)
    )


def fact_sales_of_stored(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Build ``fact_sales`` with about half the shuffle but a few more scans of ``clean``."""
    is_included = reduce(and_, _inclusion_rules().values())
    return _enrich_stored_items(clean).filter(is_included).select(*FACT_COLUMNS)


def classify_items(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Return every clean item with the fact columns and its exclusion ``reason``, if any."""
    reasons = [
        when(rule, None).otherwise(name) for name, rule in _inclusion_rules().items()
    ]
    return _enrich_items(clean).select(
        *FACT_COLUMNS, coalesce(*reasons).alias("reason")
    )


def find_dropped_items(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Return the clean items excluded from the fact, each with the first reason that applies."""
    dropped = classify_items(clean).filter(col("reason").isNotNull())
    return dropped.select(*ITEM_KEY, col("item_price").alias("price"), "reason")


def reconcile_payments(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the billed, paid and allocated amounts of each order with items or payments."""
    fact_allocation = when(col("reason").isNull(), col("payment_value_allocated"))
    order_totals = (
        classify_items(clean)
        .withColumn("in_fact", fact_allocation)
        .groupBy("order_id")
        .agg(
            (sum_cents("item_price") + sum_cents("freight_value")).alias("billed"),
            sum_cents("in_fact").alias("allocated"),
        )
    )
    payments = (
        clean["order_payments"]
        .groupBy("order_id")
        .agg(sum_cents("payment_value").alias("paid"))
    )
    billed = col("billed")
    paid = col("paid")
    allocated = coalesce("allocated", lit(0))
    return order_totals.join(payments, "order_id", "full").select(
        "order_id",
        from_cents(billed).alias("billed"),
        from_cents(paid).alias("paid"),
        from_cents(allocated).alias("allocated"),
        from_cents(paid - allocated).alias("unallocated"),
        when(billed.isNull(), "no_items")
        .when(paid.isNull(), "no_payment")
        .when(paid > billed, "overpaid")
        .when(paid < billed, "underpaid")
        .otherwise("matched")
        .alias("outcome"),
    )


def _inclusion_rules() -> dict[str, Column]:
    """Return the conditions an item must meet to be in the fact, keyed by exclusion reason."""
    return {
        "unknown_order": col("has_order"),
        "no_purchase_time": col(order.PURCHASED_AT).isNotNull(),
        "no_payment": col("has_payment"),
        "price_total_not_positive": col("price_total") > 0,
        "unknown_product": col("has_product"),
        "unknown_customer": col("has_customer"),
    }


def _enrich_items(
    clean: Mapping[str, DataFrame], attributes: Sequence[str] = ()
) -> DataFrame:
    """Enrich all clean items with their order, payment, customer and product data.

    When the fact's filter is applied, Catalyst converts these outer joins to inner joins.
    """
    items = clean["order_items"].drop(*{"shipping_limit_date"} - set(attributes))
    # Salt only unusually large orders. Because the salt hashes every column, the aggregation and
    # the join need identical input, so Spark cleans the items once for both.
    salt = when(col("order_item_id") > _MAX_UNSALTED_ITEMS, xxhash64(*items.columns))
    customers = _deduplicate_dimension(
        clean["customers"], "customer_id", attributes, "has_customer"
    )
    products = _deduplicate_dimension(
        clean["products"], "product_id", attributes, "has_product"
    )

    per_order = _join_orders_and_payments(
        _aggregate_by_order(items, salt), clean["orders"], clean["order_payments"]
    )
    per_order = join_on(per_order, customers, "customer_id", "left")
    # Compute the salt before the join so that columns the caller never reads can be pruned.
    per_item = join_on(items.withColumn("spread", salt), products, "product_id", "left")
    per_item = join_salted(per_item, per_order, ["order_id"], "spread")
    return _with_amounts(_with_date_and_flags(per_item))


def _enrich_stored_items(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Enrich items like ``_enrich_items``, using a plan optimized for stored tables."""
    items = clean["order_items"].drop("shipping_limit_date")
    # A date and three flags are cheaper to shuffle than the status and timestamps they derive from.
    orders = _with_date_and_flags(clean["orders"])
    # Item numbers are unique within an order, so all other orders are small enough for a window.
    is_large_order = ~col("order_item_id").between(0, _MAX_UNSALTED_ITEMS)
    special_keys = {
        "order_id": items.filter(is_large_order).select("order_id").distinct(),
        "product_id": _find_unmatched_keys(items, clean["products"], "product_id"),
        "customer_id": _find_unmatched_keys(orders, clean["customers"], "customer_id"),
    }
    lookups = run_in_parallel(
        items.sparkSession,
        lambda key: broadcast_if_small(materialize(special_keys[key])),
        special_keys,
    )

    def with_match_flag(df: DataFrame, key: str, flag: str) -> DataFrame:
        df = join_on(df, lookups[key].withColumn(flag, lit(False)), key, "left")
        return df.withColumn(flag, isnull(flag))

    def filter_by_order_size(how: str) -> list[DataFrame]:
        tables = (
            items,
            with_match_flag(orders, "customer_id", "has_customer"),
            clean["order_payments"],
        )
        return [join_on(df, lookups["order_id"], "order_id", how) for df in tables]

    (regular_items, *regular_tables), (skewed_items, *skewed_tables) = (
        filter_by_order_size("anti"),
        filter_by_order_size("semi"),
    )
    order_window = Window.partitionBy("order_id")
    salt = col("order_item_id")
    totals = {
        "price_total": sum_money_over("price", order_window),
        "order_item_count": count("order_item_id").over(order_window),
    }
    skewed_orders = _join_orders_and_payments(
        _aggregate_by_order(skewed_items, salt), *skewed_tables
    )
    per_item = _join_orders_and_payments(
        regular_items.withColumns(totals), *regular_tables
    )
    per_item = per_item.unionByName(
        join_salted(skewed_items, skewed_orders, ["order_id"], salt)
    )
    return _with_amounts(with_match_flag(per_item, "product_id", "has_product"))


def _find_unmatched_keys(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values in ``df`` missing from ``dimension``. Matching is null-safe."""
    foreign_keys = df.select(key, lit(False).alias("is_known"))
    grouped = foreign_keys.union(dimension.select(key, lit(True))).groupBy(key)
    return (
        grouped.agg(bool_or("is_known").alias("is_known"))
        .filter("NOT is_known")
        .select(key)
    )


def _aggregate_by_order(items: DataFrame, salt: Column) -> DataFrame:
    return items.groupBy("order_id").agg(
        sum_money("price").alias("price_total"),
        count("order_item_id").alias("order_item_count"),
        salt_bitmask(salt),
    )


def _join_orders_and_payments(
    df: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    orders = orders.withColumn("has_order", lit(True))
    payments = summarize_payments(payments).withColumn("has_payment", lit(True))
    return df.join(orders, "order_id", "left").join(payments, "order_id", "left")


def _with_amounts(per_item: DataFrame) -> DataFrame:
    share = allocate(col("total_payment"), col("price"), col("price_total"))
    return per_item.withColumns(
        {"item_price": col("price"), "payment_value_allocated": share}
    )


def _with_date_and_flags(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "date_id": order.purchase_day(),
            "is_delivered": order.is_delivered(),
            "is_canceled": order.is_canceled(),
            "is_on_time": order.is_on_time(),
        }
    )


def _deduplicate_dimension(
    dimension: DataFrame, key: str, attributes: Sequence[str], flag: str
) -> DataFrame:
    """Return one row per dimension key, removing duplicates caused by the translation join."""
    columns = [name for name in attributes if name in dimension.columns]
    return dimension.select(key, *columns).distinct().withColumn(flag, lit(True))
