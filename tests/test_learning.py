"""Tests for the ML models: holdout quality, data leakage, and reuse of saved models."""

from collections import defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tests.support import (
    assert_same_rows,
    columns_shuffled,
    make_layers,
    rows_shuffled,
    settings,
    values,
)
from tillhouse.learning import (
    categories,
    cities,
    delivery,
    demand,
    models,
    queries,
    recommendations,
    reviews,
    segments,
)
from tillhouse.learning.models import ModelStore
from tillhouse.learning.queries import CUTOFF
from tillhouse.plans.layers import open_layers
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import materialize

IS_SCORED = f"order_purchase_timestamp >= '{CUTOFF}'"


@pytest.fixture
def folder(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path))


@pytest.fixture(scope="module")
def messy(spark, messy_exports):
    clean = open_layers(spark, messy_exports).untranslated
    return run_in_parallel(spark, lambda table: materialize(clean[table]), clean)


def pairwise_auc(rows) -> float:
    positive = np.array([risk for _, label, risk in rows if label is True])[:, None]
    negative = np.array([risk for _, label, risk in rows if label is False])
    return float(np.mean((positive > negative) + (positive == negative) / 2))


def collect_predictions(scored_df) -> dict:
    return {row[0]: row[-1] for row in scored_df.collect()}


@pytest.mark.parametrize(
    "job", [delivery.late_delivery_risk, delivery.delivery_days_estimate]
)
def test_scored_order_outcomes_do_not_leak_into_predictions(messy, folder, job):
    outcome_columns = (
        "order_status",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    )
    masked_df = messy["orders"].withColumns(
        {c: when(~expr(IS_SCORED), col(c)) for c in outcome_columns}
    )
    expected = collect_predictions(job(messy, CUTOFF, folder))
    assert len(set(expected.values())) > 1
    assert collect_predictions(
        job({**messy, "orders": masked_df}, CUTOFF, folder)
    ) == pytest.approx(expected)


def test_scored_order_reviews_do_not_leak_into_predictions(messy, folder):
    def predict_risks(reviews_df):
        inputs = (messy["orders"], messy["order_items"], reviews_df)
        return collect_predictions(reviews.low_review_risk(*inputs, CUTOFF, folder))

    train_reviews_df = messy["order_reviews"].join(
        messy["orders"].filter(IS_SCORED), "order_id", "anti"
    )
    assert predict_risks(train_reviews_df) == pytest.approx(
        predict_risks(messy["order_reviews"])
    )


@pytest.mark.parametrize("n_training", [0, 1])
@pytest.mark.parametrize(
    "job", [delivery.late_delivery_risk, delivery.delivery_days_estimate]
)
def test_predicts_constant_with_insufficient_training_data(
    spark, folder, job, n_training
):
    past_order = {
        "order_purchase_timestamp": "2023-05-01",
        "order_delivered_customer_date": "2023-05-04",
    }
    training = [{**past_order, "order_id": "P"}] * n_training
    clean = make_layers(
        spark, orders=[{}, {"order_id": "B", "customer_id": "?"}, *training]
    ).clean
    first, second = collect_predictions(job(clean, CUTOFF, folder)).values()
    assert 0 <= first == second < 4


def test_category_model_beats_majority_class_baseline(spark, sample_exports, folder):
    rows = queries.product_category_fill(spark, sample_exports, folder.path).collect()
    holdout = [row for row in rows if row.role == "holdout"]
    assert {row.product_id[-1] for row in holdout} == set("012")
    assert not any(row.product_category_name for row in rows if row.role == "missing")
    accuracy = np.mean(
        [row.product_category_name == row.predicted_category for row in holdout]
    )
    assert accuracy == pytest.approx(folder.quality()["accuracy"])
    assert accuracy > 2.5 * folder.quality()["baseline_accuracy"]

    products_df = open_layers(spark, sample_exports).untranslated["products"]
    loaded_model = categories.CategoryModel.load(folder)
    rescored_df = loaded_model.transform(
        products_df.drop("product_category_name"), block_size=30
    )
    predictions = {(row.product_id, row.predicted_category) for row in rows}
    assert predictions < set(values(rescored_df, "product_id", "predicted_category"))


@pytest.mark.parametrize(("training", "predicted"), [([{}], "luzes"), ([], None)])
def test_predicts_only_categories_seen_in_training(spark, folder, training, predicted):
    products_to_score = [
        {"product_id": "p1", "product_category_name": "secret"},
        {"product_id": "p9", "product_category_name": "", "product_length_cm": "-4"},
    ]
    products_df = make_layers(
        spark, products=[*training, *products_to_score]
    ).untranslated["products"]
    assert values(categories.impute_categories(products_df, folder)) == [
        ("p1", "holdout", "secret", predicted),
        ("p9", "missing", "", predicted),
    ]


def test_segments_are_compact_and_saved_model_reproduces_them(
    spark, sample_exports, folder
):
    segmented_df = queries.buyer_segments(spark, sample_exports, folder.path)
    matrix = np.array([row[1:] for row in segmented_df.collect()])
    features, labels = np.log1p(np.maximum(matrix[:, :3], 0)), matrix[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) > 0.97
    assert ((features - centroids[labels]) ** 2).sum() < 0.42 * (features**2).sum()

    rescored_df = folder.load().transform(segmented_df.drop("segment"))
    assert collect_predictions(
        rescored_df.select("customer_unique_id", "segment")
    ) == collect_predictions(segmented_df)


@pytest.mark.parametrize("n_buyers", [0, 1, 3])
def test_identical_buyers_share_one_segment(spark, folder, n_buyers):
    buyers_df = spark.range(n_buyers).selectExpr(
        "string(id) customer_unique_id",
        "4L recency_days",
        "1L n_orders",
        "double(-id) spend",
    )
    assert (
        values(segments.segment_buyers(buyers_df, folder), "segment") == [0] * n_buyers
    )


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        ([1, 2, 3, 4], [5, 6, 7]),
        ([7, 5, 3], [1, 0, 0]),
        ([3], [3, 3, 3]),
        ([2, 0, 0, 2], [1, 1, 1]),
    ],
)
def test_forecast_extrapolates_trend_and_ignores_sales_after_cutoff(
    spark, history, expected
):
    weekly_units = enumerate([*history, 50], start=-len(history))
    rows = [
        (None, CUTOFF + timedelta(weeks=week, days=6))
        for week, n in weekly_units
        for _ in range(n)
    ]
    sales_df = spark.createDataFrame(rows, "product_category_name string, date_id date")
    forecast = values(
        demand.forecast_demand(sales_df, CUTOFF, 3), "week_start", "forecast_units"
    )
    assert [units for _, units in forecast] == pytest.approx(expected)


def test_recommendations_match_brute_force_scoring(spark, messy_exports):
    sales_df = open_layers(spark, messy_exports).sales(
        "customer_unique_id", "product_category_name"
    )
    columns = ("customer_unique_id", "order_id", "product_id", "product_category_name")
    purchases_df = materialize(sales_df.select(*columns).distinct())
    ranked_entries = recommendations.build_ranked_lists(purchases_df).collect()
    purchased = defaultdict(set)
    list_keys = defaultdict(lambda: {("best_seller", None)})
    for buyer, _, product, category in purchases_df.collect():
        if buyer:
            purchased[buyer].add(product)
            list_keys[buyer] |= {
                ("bought_together", product),
                ("same_category", category),
            }

    expected = []
    for buyer, products in purchased.items():
        scores = defaultdict(float)
        for reason, because_of, product, score in ranked_entries:
            if (reason, because_of) in list_keys[buyer] and product not in products:
                scores[product] = max(scores[product], score)
        top_k = sorted((-score, product) for product, score in scores.items())[:10]
        expected += [
            (buyer, rank, product) for rank, (_, product) in enumerate(top_k, start=1)
        ]
    actual_df = recommendations.recommend(purchases_df)
    assert_same_rows(
        values(actual_df, "customer_unique_id", "position", "product_id"), expected
    )


def random_sales(spark):
    """Generate six purchases for each of 100 buyers, with the last on the cutoff date."""
    return spark.range(600, numPartitions=2).selectExpr(
        "string(id % 100) customer_unique_id",
        "string(id % 200) order_id",
        "string(pmod(hash(id), 80)) product_id",
        "nullif(string(pmod(hash(id), 4)), '0') product_category_name",
        f"date_sub(date'{CUTOFF}', int(id < 500)) date_id",
    )


def test_top_k_selection_does_not_shuffle_candidates(spark):
    result_df = recommendations.recommend(random_sales(spark))
    rows = result_df.collect()
    assert max(rows_shuffled(result_df)) < len(rows) == 1_000
    mostly_paged_df = recommendations.recommend(random_sales(spark), few_purchases=5)
    assert_same_rows(mostly_paged_df.collect(), rows)


def test_backtest_shuffle_size_is_bounded_by_recommendation_count(spark):
    result_df = recommendations.backtest(random_sales(spark), CUTOFF)
    assert result_df.collect()[0].n_buyers > 80
    assert max(rows_shuffled(result_df)) <= 1_000


def test_backtest_shuffles_recommendations_only_for_returning_buyers(spark):
    sales_df = random_sales(spark).filter(
        f"date_id < '{CUTOFF}' OR int(customer_unique_id) < 10"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = recommendations.backtest(sales_df, CUTOFF)
        assert 5 < result_df.collect()[0].n_buyers <= 10
    assert max(rows_shuffled(result_df)) <= sales_df.count()


def test_seller_and_freight_columns_are_pruned_before_shuffle(spark, messy_exports):
    columns = (
        "customer_unique_id",
        "product_category_name",
        "order_id",
        "product_id",
        "date_id",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        purchases_df = (
            open_layers(spark, messy_exports, rescan=True)
            .sales(*columns[:2])
            .select(*columns)
        )
        actual = purchases_df.collect()
    assert not set().union(*columns_shuffled(purchases_df)) & {
        "seller_id",
        "freight_value",
    }
    assert_same_rows(
        actual, values(open_layers(spark, messy_exports).sales(*columns[:2]), *columns)
    )


def test_baseline_excludes_already_purchased_best_sellers(spark):
    history = {"ann": "a", "bo": "ab", "cy": "abc", "di": "a"}
    rows = [
        (buyer, buyer, product, "all", date(2023, 1, 1))
        for buyer in history
        for product in history[buyer]
    ]
    rows += [("ann", "later", "b", "all", CUTOFF), ("di", "latest", "c", "all", CUTOFF)]
    columns = [
        "customer_unique_id",
        "order_id",
        "product_id",
        "product_category_name",
        "date_id",
    ]
    result_df = recommendations.backtest(
        spark.createDataFrame(rows, columns), CUTOFF, per_buyer=1
    )
    assert values(result_df) == [(2, 0.5, 0.5)]


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, large_exports):
    (result,) = queries.recommendation_backtest(
        spark, large_exports, date(2024, 1, 1)
    ).collect()
    assert result.n_buyers > 1_000
    assert result.hit_rate > 1.2 * result.baseline_hit_rate


def match_cities(spark, locations: list[tuple]):
    def make_locations_df(entity: str, rows: list[tuple]):
        columns = ("city", "zip_code_prefix", "state")
        return spark.createDataFrame(
            rows, ", ".join(f"{entity}_{name} string" for name in columns)
        )

    return cities.match_city_names(
        make_locations_df("customer", locations[3:]),
        make_locations_df("seller", locations[:3]),
    )


def test_city_spellings_merge_but_distinct_cities_do_not(spark):
    # Synthetic cities with deliberate misspellings: (city, zip prefix, row count, matched name, match type).
    cases = [
        ("são brás", "10001", 12, "são brás", "same"),
        ("sao  bras", "10002", 2, "são brás", "variant"),
        ("são brás, centro", None, 1, "são brás", "variant"),
        (" / ".join(["são brás"] * 200), "10003", 1, "são brás", "variant"),
        ("são bás", "10004-000", 1, "são brás", "typo"),
        ("são bárs", "10005", 1, "são brás", "typo"),
        ("são brái", "77000", 1, "são brái", "same"),
        ("vila rica", "20000", 5, "vila rica", "same"),
        ("vila rita", "20001", 4, "vila rita", "same"),
        ("smart", "30000", 30, "smart", "same"),
        ("marta", "30000", 6, "marta", "same"),
        ("marto", "30000", 1, "marta", "typo"),
        ("campinas", "40000", 9, "campinas", "same"),
        ("campnas", "40000", 3, "campinas", "typo"),
        ("campns", "40000", 1, "campinas", "typo"),
        ("campinaz", "4x", 1, "campinas", "typo"),
        ("n/a", "10001", 1, None, "blank"),
        ("", "10001", 1, None, "blank"),
    ]
    locations = [
        (city, prefix, "PA")
        for city, prefix, n_rows, *_ in cases
        for _ in range(n_rows)
    ]
    expected = [
        (city, matched_city, match_type, n_rows)
        for city, _, n_rows, matched_city, match_type in cases
    ]
    assert_same_rows(
        match_cities(spark, [*locations, (None, None, None)]).collect(), expected
    )


def test_city_typo_correction_has_high_precision_and_recall(spark):
    # Synthetic cities, each with a typo injected into one row.
    rng, locations, corrections = Random(15), [], {}
    syllables = "ba ca da fe go lu mi no pa ri sa to".split()
    city_names = sorted(
        {"".join(rng.choices(syllables, k=rng.randint(3, 4))) for _ in range(400)}
    )
    for city in city_names:
        prefix = f"{rng.randrange(200):03}00"
        state = rng.choice("ABCDEFGH")
        pos = rng.randrange(5)
        edits = [
            city[pos + 1],
            f"k{city[pos + 1]}",
            f"w{city[pos : pos + 2]}",
            city[pos + 1] + city[pos],
        ]
        corrections[typo := city[:pos] + rng.choice(edits) + city[pos + 2 :]] = city
        locations += [(city, prefix, state)] * rng.randint(2, 20)
        locations.append((typo, rng.choice([prefix, prefix, prefix, None]), state))

    actual = values(
        match_cities(spark, locations).filter("match = 'typo'"), "city", "matched_city"
    )
    n_correct = len(set(actual) & set(corrections.items()))
    assert n_correct > 0.98 * len(actual)
    assert n_correct > 0.98 * len(corrections)


def test_city_name_mapping_is_idempotent(spark, large_exports):
    mapping = dict(
        values(queries.city_name_matching(spark, large_exports), "city", "matched_city")
    )
    canonical_names = set(mapping.values()) - {None}
    assert all(mapping.get(name, name) == name for name in canonical_names)
    assert 850 < len(canonical_names) < 920 < len(mapping)
