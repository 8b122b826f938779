"""Tests for the wide fact table and the sales report metrics."""

import pytest

from tests.support import (
    assert_same_rows,
    items,
    make_layers,
    make_payments,
    make_raw_df,
    values,
)
from tillhouse.plans.layers import open_layers
from tillhouse.report import figures, inspection, strict_times
from tillhouse.report.wide_fact import (
    build_weighted_items,
    build_wide_fact,
    with_unit_weights,
)
from tillhouse.sources.scratch import materialize

DELIVERED_AT = "order_delivered_customer_date"


def make_weighted_items(spark, **tables):
    return build_weighted_items(make_layers(spark, **tables).raw)


def test_wide_fact_keeps_rows_dropped_by_sales_fact(spark):
    layers = make_layers(
        spark,
        orders=[{DELIVERED_AT: None}],
        order_items=[{}, {}],
        order_payments=[],
        products=[],
    )
    rows = values(
        build_wide_fact(layers.raw), "payment_value", "product_weight_g", "is_on_time"
    )
    assert rows == [(None, None, False)] * 2


def test_weighted_and_expanded_rows_produce_same_metrics(spark, messy_exports):
    raw = open_layers(spark, messy_exports).raw
    weighted_df = materialize(build_weighted_items(raw))
    expanded_df = materialize(with_unit_weights(build_wide_fact(raw)))
    assert weighted_df.count() < expanded_df.count()
    assert_same_rows(
        figures.compute_all_metrics(weighted_df).collect(),
        figures.compute_all_metrics(expanded_df).collect(),
    )


def test_duplicate_keys_are_weighted_without_join_fan_out(spark):
    duplicates = [{}] * 2_000
    df = make_weighted_items(
        spark, orders=duplicates, order_items=duplicates, products=duplicates
    )
    assert values(figures.count_duplicates(df)) == [(8 * 10**9, 8 * 10**9 - 1)]
    assert values(figures.compute_sales_kpis(df), "gmv") == [40 * 8e9]


def test_revenue_counts_payment_per_row_by_default_and_per_order_on_request(spark):
    df = make_weighted_items(
        spark, order_items=items("10", "20", "30"), order_payments=make_payments("70")
    )
    assert values(figures.compute_sales_kpis(df), "gmv", "revenue", "aov") == [
        (60.0, 210.0, 210.0)
    ]
    assert values(
        figures.compute_sales_kpis(df, payment_once_per_order=True), "revenue"
    ) == [70.0]


@pytest.mark.parametrize(("status", "rate"), [("delivered", 200.0), ("shipped", None)])
def test_on_time_rate_divides_on_time_orders_of_any_status_by_delivered_orders(
    spark, status, rate
):
    df = make_weighted_items(
        spark,
        orders=[
            {"order_status": status},
            {"order_id": "B", "order_status": "canceled"},
        ],
        order_items=[{}, {"order_id": "B"}],
    )
    assert values(
        figures.compute_sales_kpis(df), "on_time_delivery", "cancellation_rate"
    ) == [(rate, 50)]


def test_net_zero_and_missing_payments_are_counted_separately(spark):
    two_orders = [{}, {"order_id": "B"}]
    payments = make_payments("0.1", "0.2005", "-0.3005")
    df = make_weighted_items(
        spark, orders=two_orders, order_items=two_orders, order_payments=payments
    )
    assert values(figures.count_unpaid_orders(df)) == [(1, 1)]


def test_statistics_are_exact_and_skip_null_prices(spark):
    prices_df = figures.compute_price_distribution(
        make_weighted_items(spark, order_items=items("4", "1", "?", "3", "2"))
    )
    assert values(figures.compute_price_statistics(prices_df)) == [
        (2.5, 2.5, 1.0, 4.0, 1.12)
    ]
    assert values(figures.count_price_outliers(prices_df), "q1", "q3") == [(1.75, 3.25)]


@pytest.mark.parametrize(
    ("top", "n_outliers", "share"), [("70", 0, 0.0), ("70.01", 1, 16.67)]
)
def test_price_on_iqr_bound_is_not_an_outlier(spark, top, n_outliers, share):
    df = make_weighted_items(
        spark, order_items=items("10", "20", "30", "40", top, None)
    )
    outliers_df = figures.count_price_outliers(figures.compute_price_distribution(df))
    assert values(outliers_df, "n_outliers", "outlier_pct") == [(n_outliers, share)]


def test_strict_mode_fails_only_on_unparseable_timestamps_used_in_report(spark):
    orders = [
        {DELIVERED_AT: "NULL"},
        {"order_id": "without items", DELIVERED_AT: "soon"},
    ]
    findings_df = strict_times.unreadable_times(make_layers(spark, orders=orders).raw)
    assert values(findings_df) == [(2, DELIVERED_AT, "soon", False)]
    strict_times.require_parseable_timestamps(findings_df)

    findings_df = strict_times.unreadable_times(
        make_layers(spark, orders=[{DELIVERED_AT: "8/3/24"}]).raw
    )
    with pytest.raises(strict_times.UnreadableTimeError, match="'8/3/24'"):
        strict_times.require_parseable_timestamps(findings_df)


def test_inferred_type_fits_all_values_in_column(spark):
    overrides = [
        {"price": "4", "seller_id": "NA"},
        {"price": "", "seller_id": None, "order_id": "7"},
    ]
    typed_df = inspection.with_inferred_types(
        make_raw_df(spark, "order_items", overrides)
    )
    dtypes = dict(typed_df.dtypes)
    assert [
        dtypes[name] for name in ("order_item_id", "price", "seller_id", "order_id")
    ] == [
        "bigint",
        "double",
        "double",
        "string",
    ]
    assert dtypes["shipping_limit_date"] == "string"
    assert values(typed_df, "price") == [4.0, None]
