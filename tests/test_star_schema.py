"""Tests for the dimension tables and the sales fact table."""

from datetime import date

import pytest

from tests.support import (
    columns_shuffled,
    items,
    make_layers,
    make_payments,
    rows_shuffled,
    settings,
    values,
)
from tillhouse.plans import dimensions, fact
from tillhouse.plans.layers import build_star_schema
from tillhouse.schemas import DWH_TABLES
from tillhouse.sources.scratch import materialize

PURCHASED_AT = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
ALLOCATED = "payment_value_allocated"


def test_warehouse_tables_match_declared_schemas(spark):
    for table, df in build_star_schema(make_layers(spark).clean).items():
        assert df.dtypes == list(DWH_TABLES[table].items())


def test_dim_date_has_distinct_sorted_purchase_dates(spark):
    timestamps = ["2024-05-09 23:59:59", "2024-05-02", None, "2024-05-09 00:00:01"]
    layers = make_layers(
        spark, orders=[{"order_id": str(t), PURCHASED_AT: t} for t in timestamps]
    )
    days = dimensions.dim_date(layers.clean["orders"].select(PURCHASED_AT)).collect()
    assert [day.date_id for day in days] == [date(2024, 5, 2), date(2024, 5, 9)]


def test_product_volume_requires_all_three_dimensions(spark):
    layers = make_layers(
        spark, products=[{}, {"product_id": "rug", "product_height_cm": "1cm"}]
    )
    assert values(layers.dwh["dim_product"], "product_id", "product_volume_cm3") == [
        ("lamp", 12_000.0),
        ("rug", None),
    ]


def test_delivery_delay_is_floored_to_whole_days(spark):
    deliveries = {
        "early": "2024-03-13 18:00:00",
        "late": "2024-03-14 06:00:00",
        "never": None,
    }
    layers = make_layers(
        spark, orders=[{"order_id": k, DELIVERED_AT: v} for k, v in deliveries.items()]
    )
    assert values(
        layers.dwh["dim_order"], "order_id", "delivery_days", "delivery_delay_days"
    ) == [
        ("early", 9, -1),
        ("late", 9, 0),
        ("never", None, None),
    ]


def test_dim_order_has_one_row_per_review_and_keeps_unreviewed_orders(spark):
    layers = make_layers(
        spark,
        orders=[{}, {"order_id": "B"}],
        order_reviews=[{}, {"review_id": "S"}, {"review_id": "T", "order_id": "gone"}],
    )
    assert values(layers.dwh["dim_order"], "order_id", "review_score") == [
        ("A", 4),
        ("A", 4),
        ("B", None),
    ]


@pytest.mark.parametrize(
    ("prices", "paid", "shares"),
    [
        (["20", "60"], ["30", "10"], [10.0, 30.0]),
        (["5", "5", "5"], ["100"], [33.33, 33.33, 33.33]),
        (["30", "-10", "abc"], ["10"], [-5.0, 15.0, None]),
        (["8"], ["unknown"], [0.0]),
    ],
)
def test_payment_is_allocated_by_price(spark, prices, paid, shares):
    layers = make_layers(
        spark, order_items=items(*prices), order_payments=make_payments(*paid)
    )
    assert values(layers.sales(), ALLOCATED) == shares


def test_dropped_item_counts_toward_allocation_and_item_count(spark):
    known, unknown = items("10", "30")
    layers = make_layers(
        spark,
        order_items=[known, {**unknown, "product_id": "gone"}],
        order_payments=make_payments("60"),
    )
    assert values(layers.sales(), ALLOCATED, "order_item_count") == [(15.0, 2)]


def test_payment_type_comes_from_largest_single_payment(spark):
    rows = [
        *[("split", "1", "voucher", "40"), ("split", "2", "voucher", "40")],
        ("split", "3", "card", "50"),
        *[
            ("tie", None, "unnumbered", "9"),
            ("tie", "4", "later", "9"),
            ("tie", "2", None, "9"),
        ],
        *[("void", "2", "second", "?"), ("void", "1", "first", "?")],
        *[("refund", "1", "unread", "?"), ("refund", "2", "negative", "-5")],
    ]
    columns = ("order_id", "payment_sequential", "payment_type", "payment_value")
    layers = make_layers(
        spark, order_payments=[dict(zip(columns, row)) for row in rows]
    )
    summary_df = fact.summarize_payments(layers.clean["order_payments"])
    assert values(summary_df, "order_id", "total_payment", "payment_type") == [
        ("refund", -5.0, "negative"),
        ("split", 130.0, "card"),
        ("tie", 27.0, None),
        ("void", 0.0, "first"),
    ]


@pytest.mark.parametrize(
    ("reason", "fault"),
    [
        ("unknown_order", {"orders": [{"order_id": "a"}]}),
        ("no_purchase_time", {"orders": [{PURCHASED_AT: "?"}], "order_payments": []}),
        ("no_payment", {"order_payments": []}),
        ("price_total_not_positive", {"order_items": items("0.1", "0.2", "-0.3")}),
        ("unknown_product", {"order_items": [{"product_id": None}], "customers": []}),
        ("unknown_customer", {"customers": [{"customer_id": "ANNA"}]}),
    ],
)
def test_dropped_item_reports_first_matching_reason(spark, reason, fault):
    layers = make_layers(spark, **fault)
    assert layers.sales().isEmpty()
    assert set(values(fact.find_dropped_items(layers.clean), "reason")) == {reason}


def test_canceled_order_with_unknown_seller_and_duplicate_product_yields_one_row(spark):
    layers = make_layers(
        spark,
        orders=[{"order_status": "unavailable", DELIVERED_AT: None}],
        sellers=[],
        product_category_translation=[{}, {"product_category_name_english": "lamps"}],
    )
    flags = values(
        fact.fact_sales(layers.clean), "is_delivered", "is_canceled", "is_on_time"
    )
    assert flags == [(False, True, None)]


@pytest.mark.parametrize(
    ("delivered", "on_time"), [("2024-03-14", True), ("2024-03-14 00:00:01", False)]
)
def test_on_time_compares_full_timestamps(spark, delivered, on_time):
    layers = make_layers(spark, orders=[{DELIVERED_AT: delivered}])
    assert values(layers.sales(), "is_on_time") == [on_time]


def test_fact_requires_only_join_keys_from_dimensions(spark):
    clean = dict(make_layers(spark).clean)
    clean["products"] = clean["products"].select("product_id")
    clean["customers"] = clean["customers"].select("customer_id")
    assert values(fact.fact_sales(clean), "item_price", ALLOCATED) == [(40.0, 46.0)]


def test_materialized_items_are_shuffled_once_and_produce_same_fact(spark):
    invalid_items = [
        {"order_item_id": "", "product_id": None},
        {"order_item_id": "-1", "product_id": "x"},
    ]
    clean = make_layers(
        spark,
        orders=[
            {},
            {"order_id": "B"},
            {"order_id": "C", "customer_id": "x"},
            {"order_id": "D"},
        ],
        order_items=[
            *items(*["2"] * 300),
            *invalid_items,
            *items(*["3"] * 200, "?", order_id="B"),
            *({"order_id": order_id} for order_id in "CDE"),
        ],
        order_payments=[{"order_id": order_id} for order_id in "ABCE"],
    ).clean
    materialized = {name: materialize(df) for name, df in clean.items()}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df = build_star_schema(materialized, stored=True)["fact_sales"]
        assert len(df.collect()) == 501
    assert sum(rows_shuffled(df)) < 700
    assert values(df) == values(fact.fact_sales(materialized))


def test_materialized_orders_are_shuffled_without_status_or_timestamps(spark):
    materialized = {
        name: materialize(df) for name, df in make_layers(spark).clean.items()
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df = fact.fact_sales_of_stored(materialized)
        assert len(df.collect()) == 1
    shuffled_columns = set().union(*columns_shuffled(df))
    assert "date_id" in shuffled_columns
    assert not shuffled_columns & {"order_status", PURCHASED_AT, DELIVERED_AT}
