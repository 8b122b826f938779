"""Tests for cleaning raw tables and auditing the data that cleaning drops."""

from datetime import datetime

import pytest

from tests.support import (
    items,
    make_layers,
    make_payments,
    make_raw_df,
    rows_shuffled,
    values,
)
from tillhouse.plans import cleaning, cleaning_audit, queries
from tillhouse.plans.layers import open_layers
from tillhouse.schemas import CLEAN_TABLES
from tillhouse.sources.exports import MissingColumnsError


def clean_table(spark, table, overrides, **other_tables):
    return make_layers(spark, **{table: overrides}, **other_tables).clean[table]


def test_clean_tables_match_declared_schemas(spark):
    for table, clean_df in cleaning.build_clean_layer(make_layers(spark).raw).items():
        assert clean_df.dtypes == list(CLEAN_TABLES[table].items())


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("customers", "customer_id"),
        ("sellers", "seller_id"),
        ("products", "product_id"),
        ("orders", "order_id"),
        ("orders", "customer_id"),
        ("order_reviews", "review_id"),
        ("order_reviews", "order_id"),
        ("order_items", "order_id"),
        ("order_payments", "order_id"),
    ],
)
def test_drops_null_and_empty_ids_but_keeps_whitespace_ids(spark, table, column):
    clean_df = clean_table(spark, table, [{column: None}, {column: ""}, {column: " "}])
    assert values(clean_df, column) == [" "]


@pytest.mark.parametrize("kind", ["customer", "seller"])
def test_normalizes_city_and_state_and_preserves_zip_prefix(spark, kind):
    city_col = f"{kind}_city"
    state_col = f"{kind}_state"
    zip_col = f"{kind}_zip_code_prefix"
    clean_df = clean_table(
        spark,
        f"{kind}s",
        [{city_col: "\xa0SÃO Brás\t", state_col: " na ", zip_col: "00042"}],
    )
    assert values(clean_df, city_col, state_col, zip_col) == [
        ("são brás", "NA", "00042")
    ]


def test_deduplication_keeps_first_source_row_intact_regardless_of_input_order(spark):
    duplicates = [
        {"source_row": position, "customer_city": "later"} for position in range(9, 60)
    ]
    duplicates.insert(
        20, {"source_row": 3, "customer_city": None, "customer_state": "ZZ"}
    )
    raw_df = make_raw_df(spark, "customers", duplicates).repartition(5)
    clean_df = cleaning.clean_export(raw_df, "customers")
    assert values(clean_df, "customer_city", "customer_state") == [(None, "ZZ")]


def test_incomplete_rows_are_dropped_before_deduplication(spark):
    clean_df = clean_table(
        spark, "orders", [{"customer_id": ""}, {"customer_id": "second"}, {}]
    )
    assert values(clean_df, "customer_id") == ["second"]


def test_unparseable_timestamps_become_null_without_dropping_the_row(spark):
    clean_df = clean_table(spark, "orders", [{"order_approved_at": "soon"}, {}])
    assert values(clean_df, "order_purchase_timestamp", "order_approved_at") == [
        (datetime(2024, 3, 4, 9, 30), None)
    ]


def test_drops_items_with_missing_amounts_but_keeps_unparseable_ones(spark):
    overrides = [
        *items("", "abc", "17.30", "-2"),
        {"order_item_id": "9", "freight_value": None},
    ]
    clean_df = clean_table(spark, "order_items", overrides)
    assert values(clean_df, "order_item_id", "price") == [
        (2, None),
        (3, 17.3),
        (4, -2.0),
    ]


def test_item_ids_are_cast_before_deduplication(spark):
    item_ids = ["01", "1", "", "x", None]
    overrides = [
        {"order_item_id": item_id, "price": str(i)}
        for i, item_id in enumerate(item_ids)
    ]
    assert values(
        clean_table(spark, "order_items", overrides), "order_item_id", "price"
    ) == [
        (1, 0.0),
        (None, 2.0),
    ]


def test_only_missing_or_unparseable_installments_default_to_one(spark):
    payments = make_payments("1", "1", "1", "1", "")
    for payment, installments in zip(payments, [None, "3x", "0", "12", "5"]):
        payment["payment_installments"] = installments
    clean_df = clean_table(spark, "order_payments", payments)
    assert values(clean_df, "payment_sequential", "payment_installments") == [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 12),
    ]


def test_reviews_are_deduplicated_by_review_id_only(spark):
    overrides = [
        {"review_score": "10"},
        {"order_id": "B"},
        {"review_id": "S", "review_score": "4.5"},
    ]
    clean_df = clean_table(spark, "order_reviews", overrides)
    assert values(clean_df, "review_id", "order_id", "review_score") == [
        ("R", "A", 10),
        ("S", "A", None),
    ]


def test_translations_are_joined_without_deduplication_or_normalization(spark):
    category_col = "product_category_name"
    english_col = "product_category_name_english"
    clean_df = clean_table(
        spark,
        "products",
        [
            {},
            {"product_id": "odd", category_col: "LUZES"},
            {"product_id": "bare", category_col: None},
        ],
        product_category_translation=[
            {},
            {},
            {category_col: None, english_col: "other"},
        ],
    )
    assert values(clean_df, "product_id", english_col) == [
        ("bare", "other"),
        ("lamp", "lights"),
        ("lamp", "lights"),
        ("odd", None),
    ]


def test_missing_column_raises_only_when_required(spark):
    reviews_df = make_raw_df(spark, "order_reviews", [{}])
    assert (
        cleaning.clean_export(
            reviews_df.drop("review_comment_title"), "order_reviews"
        ).count()
        == 1
    )
    with pytest.raises(MissingColumnsError, match="raw.order_reviews .* review_score"):
        cleaning.clean_export(reviews_df.drop("review_score"), "order_reviews")


def test_quarantine_contains_raw_values_of_all_dropped_rows(
    spark, messy_exports, tmp_path
):
    queries.cleaning_rejects(spark, messy_exports, str(tmp_path))
    raw_df = open_layers(spark, messy_exports).raw["order_items"]
    retained_df = cleaning.get_first_row_per_key(raw_df, "order_items").select(
        "source_row"
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/order_items"))
    assert values(quarantined_df, *raw_df.columns) == values(
        raw_df.join(retained_df, "source_row", "anti")
    )


def test_null_and_empty_string_conflict_but_exact_duplicates_do_not(spark):
    overrides = [
        {"seller_city": None},
        {"seller_city": ""},
        {"seller_id": "b"},
        {"seller_id": "b"},
    ]
    raw_df = make_raw_df(spark, "sellers", overrides)
    conflicts_df = cleaning_audit.find_conflicting_duplicates(raw_df, "sellers")
    assert values(conflicts_df) == [("raw.sellers", 1, 2, 2, "seller_city")]


def test_clean_layer_shuffles_only_rows_with_duplicate_keys(spark):
    raw_tables = make_layers(
        spark, order_items=[*items(*["5"] * 200), {"price": "9"}]
    ).raw
    clean_df = cleaning.build_clean_layer(raw_tables)["order_items"]
    assert [row.price for row in clean_df.collect()] == [5] * 200
    assert sum(rows_shuffled(clean_df)) <= 2


def test_timestamp_formats_apply_to_shuffled_and_unshuffled_rows(spark):
    purchases = [("A", "01/02/2023"), ("B", "02/02/2023"), ("B", "03/02/2023")]
    orders = [
        {"order_id": order_id, "order_purchase_timestamp": timestamp}
        for order_id, timestamp in purchases
    ]
    clean_df = cleaning.build_clean_layer(
        make_layers(spark, orders=orders).raw, ["DD/MM/YYYY"]
    )["orders"]
    timestamps_by_order = {
        row.order_id: row.order_purchase_timestamp for row in clean_df.collect()
    }
    assert timestamps_by_order == {"A": datetime(2023, 2, 1), "B": datetime(2023, 2, 2)}
    assert sum(rows_shuffled(clean_df)) <= 2
