"""Tests for the marts and audits against hand-computed results for a three-order dataset."""

from datetime import date

import pytest

from tests.support import assert_same_rows, items, make_layers, values, write_exports
from tillhouse.cli import available_queries
from tillhouse.marts import delivery, prices
from tillhouse.quality import consistency
from tillhouse.report.bridge import build_gmv_bridge
from tillhouse.schemas import ORDER_TIMESTAMP_COLUMNS, PRODUCT_SIZE_COLUMNS

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
JAN_30 = date(2024, 1, 30)
JAN_31 = date(2024, 1, 31)
FEB_2 = date(2024, 2, 2)


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def orders(*rows: tuple) -> list[dict]:
    """Build order records from an ID, customer, status and five timestamps, adding the year 2024."""
    dated_rows = ((*row[:3], *(ts and f"2024-{ts}" for ts in row[3:])) for row in rows)
    return records(
        " ".join(["order_id customer_id order_status", *ORDER_TIMESTAMP_COLUMNS]),
        *dated_rows,
    )


SHOP_TABLES = {
    "orders": orders(
        ("A", "anna", "delivered", "01-30", "01-30", "01-31", "02-03", "02-10"),
        ("B", "ben", "delivered", "02-01", "02-01", "02-08", "02-11", "02-10"),
        ("C", "cleo", "canceled", "02-02", None, None, None, "02-20"),
    ),
    "order_items": records(
        "order_id order_item_id product_id seller_id price shipping_limit_date",
        ("A", "1", "lamp", "shop", "40", "2024-02-02"),
        ("A", "2", "bulb", "shop", "10", "2024-02-02"),
        ("B", "1", "lamp", "shop", "30", "2024-02-09"),
        ("B", "2", "bulb", "stall", "10", "2024-02-04"),
        ("C", "1", "rug", "shop", "100", "2024-02-05"),
    ),
    "order_payments": records(
        "order_id payment_type payment_value",
        ("A", "debit_card", "62"),
        ("B", "voucher", "52"),
        ("C", "debit_card", "106"),
    ),
    "order_reviews": records(
        "review_id order_id review_score",
        ("1", "A", "4"),
        ("2", "A", "5"),
        ("3", "B", "1"),
    ),
    "customers": records(
        "customer_id customer_unique_id customer_state",
        ("anna", "loyal", "PA"),
        ("ben", "loyal", "VN"),
        ("cleo", "new", "PA"),
    ),
    "sellers": [{}],
    "products": records(
        " ".join(["product_id product_category_name", *sorted(PRODUCT_SIZE_COLUMNS)]),
        ("lamp", "luzes", "40", "25", "800", "12"),
        ("bulb", "luzes", "10", "10", "50", "5"),
        ("rug", "tapetes", None, "90", "3000", "60"),
    ),
    "product_category_translation": [{}],
}

EXPECTED = {
    "monthly_kpis": [
        (JANUARY, 50, 62, 1, 12, 0, 100, 62, None),
        (FEBRUARY, 140, 158, 2, 18, 50, 0, 79, 180),
    ],
    "sales_rollup": [
        (0, None, None, None, None, 5, 3, 190, 220),
        (1, 2024, None, None, None, 5, 3, 190, 220),
        (2, 2024, 1, None, None, 5, 3, 190, 220),
        (3, 2024, 1, "PA", None, 3, 2, 150, 168),
        (3, 2024, 1, "VN", None, 2, 1, 40, 52),
        (4, 2024, 1, "PA", "luzes", 2, 1, 50, 62),
        (4, 2024, 1, "PA", "tapetes", 1, 1, 100, 106),
        (4, 2024, 1, "VN", "luzes", 2, 1, 40, 52),
    ],
    "daily_sales_trend": [
        (JAN_30, 1, 50, 50, 50),
        (JAN_31, 0, 0, 50, 50),
        (FEBRUARY, 1, 40, 90, 90),
        (FEB_2, 1, 100, 190, 190),
    ],
    "payment_mix": [
        (JANUARY, "debit_card", 2, 1, 62, 1),
        (FEBRUARY, "debit_card", 2, 1, 106, 0.5),
        (FEBRUARY, "voucher", 2, 1, 52, 0.5),
    ],
    "freight_by_volume": [
        (0, 2, 12, 20, 6, 50, 0.6),
        (12, 2, 12, 70, 6, 800, 12 / 70),
        (None, 1, 6, 100, 6, 3000, 0.06),
    ],
    "top_products_by_category": [
        ("lights", 1, "lamp", 2, 70),
        ("lights", 2, "bulb", 2, 20),
        (None, 1, "rug", 1, 100),
    ],
    "product_sales_concentration": [
        ("rug", 100, 1, 100, 10 / 19),
        ("lamp", 70, 2, 170, 17 / 19),
        ("bulb", 20, 3, 190, 1),
    ],
    "products_bought_together": [("bulb", "lamp", 2, 2, 2, 1.5)],
    "product_families": [("bulb", "bulb", 2), ("lamp", "bulb", 2), ("rug", "rug", 1)],
    "seller_scorecard": [
        ("shop", "VN", 4, 180, 3, 1, 1, 0, 10 / 3),
        ("stall", None, 1, 10, 1, 0, 1, 1, 1),
    ],
    "delivery_by_route": [
        ("VN", "PA", 1, 4, 4, 4, 0),
        ("VN", "VN", 1, 10, 10, 10, 1),
        (None, "VN", 1, 10, 10, 10, 1),
    ],
    "review_score_by_delay": [
        (-7, 1, 2, 4.5, 0),
        (1, 1, 1, 1, 1),
        (None, 1, 0, None, None),
    ],
    "buyer_value": [
        ("loyal", JAN_30, FEBRUARY, 1, 2, 114, 3),
        ("new", FEB_2, FEB_2, 0, 1, 106, 1),
    ],
    "buyer_cohorts": [
        (JANUARY, 0, 1, 1, 1, 62),
        (JANUARY, 1, 1, 1, 1, 52),
        (FEBRUARY, 0, 1, 1, 1, 106),
    ],
    # The denominator is 5 purchases plus a smoothing constant of 10.
    "product_recommendations": [
        ("loyal", 1, "rug", 1 / 15, "best_seller", None),
        ("new", 1, "bulb", 2 / 15, "best_seller", None),
        ("new", 2, "lamp", 2 / 15, "best_seller", None),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("shop"), SHOP_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_mart_returns_expected_rows(spark, shop, name):
    assert_same_rows(available_queries()[name](spark, shop).collect(), EXPECTED[name])


def test_price_on_iqr_bound_is_trimmed_only_after_bounds_tighten(spark):
    # The quartiles are initially 10 and 14, then 10 and 13.25 once the highest price is removed.
    order_items = items("10", "10", "10", "11", "12", "13", "14", "20", "90")
    sales_df = make_layers(spark, order_items=order_items).sales(
        "product_category_name"
    )
    assert values(prices.find_category_outliers(sales_df)) == [
        ("A", 9, "luzes", 90, 10, 14, "high")
    ]
    ranges = prices.compute_trimmed_price_ranges(sales_df).collect()
    assert_same_rows(ranges, [("luzes", 2, 2, 7, 10, 14, 80 / 7)])


def test_order_is_overdue_from_day_after_estimate_until_delivery(spark):
    rows = orders(
        ("A", "anna", "delivered", "01-30", None, None, "02-02", "01-31"),
        ("B", "anna", "shipped", "02-02", None, None, None, None),
        ("C", "anna", "canceled", "01-01", None, None, None, "01-02"),
    )
    backlog_df = delivery.compute_open_order_backlog(
        make_layers(spark, orders=rows).clean["orders"]
    )
    expected = [
        (JAN_30, 1, 1, 0),
        (JAN_31, 0, 1, 0),
        (FEBRUARY, 0, 1, 1),
        (FEB_2, 1, 1, 0),
    ]
    assert values(backlog_df) == expected


def test_timeline_conflicts(spark):
    rows = orders(
        (
            "A",
            "anna",
            "delivered",
            "03-05 10:00:00",
            "03-06",
            "03-07",
            "03-07",
            "03-05",
        ),
        ("B", "anna", "shipped", "03-05", "03-04", "03-03", "03-02", "03-01"),
        ("C", "anna", "delivered", "03-05", None, None, None, None),
    )
    conflicts_df = consistency.find_timeline_conflicts(
        make_layers(spark, orders=rows).clean["orders"]
    )
    assert values(conflicts_df, "order_id", "conflict") == [
        ("B", "approved_before_purchase"),
        ("B", "delivered_before_handover"),
        ("B", "delivered_before_purchase"),
        ("B", "estimated_before_purchase_day"),
        ("B", "handed_over_before_purchase"),
        ("B", "time_without_delivered_status"),
        ("C", "delivered_without_time"),
    ]


def test_translation_gaps(spark):
    products = records("product_id product_category_name", *zip("12345", "abbcd"))
    translations = records(
        "product_category_name product_category_name_english", *zip("abbcce", "ABBCKE")
    )
    layers = make_layers(
        spark, products=products, product_category_translation=translations
    )
    translation_df = layers.raw["product_category_translation"]
    assert values(
        consistency.find_translation_gaps(
            layers.untranslated["products"], translation_df
        )
    ) == [
        ("b", "repeated", 2, 2, 2),
        ("c", "ambiguous", 1, 2, 1),
        ("d", "untranslated", 1, 0, 0),
        ("e", "unused", 0, 1, 0),
    ]


def test_gmv_bridge_isolates_one_cause_per_step(spark):
    order_items = [
        {"price": "40"},
        {"price": "7"},
        {"order_item_id": "2", "price": "5", "freight_value": ""},
        {"order_id": "unknown", "price": "100"},
    ]
    layers = make_layers(spark, orders=[{}, {}], order_items=order_items)
    assert values(
        build_gmv_bridge(layers.raw, layers.untranslated), "step", "n_rows", "gmv"
    ) == [
        (1, 6, 104),
        (2, 3, 52),
        (3, 4, 152),
        (4, 3, 147),
        (5, 2, 140),
        (6, 1, 40),
    ]
