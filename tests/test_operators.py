"""Tests for the DataFrame operators against pure Python reference implementations."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc, lit

from tests.support import assert_same_rows, settings, values
from tillhouse.operators import cooccurrence
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import keep_first_stored
from tillhouse.operators.joins import (
    broadcast_if_small,
    left_join_skewed,
    join_on,
    join_salted,
    salt_bitmask,
)
from tillhouse.operators.ordered import with_running_totals, with_previous_row
from tillhouse.operators.quantiles import compute_distribution, quantile
from tillhouse.operators.trimming import trim_outliers


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable partition coalescing so that small inputs still cross range partition boundaries."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def samples() -> dict[str | None, list[int]]:
    rng = Random(1)
    sizes = {"hot": 900, "small": 40, None: 25, "single": 1}
    return {
        g: [int(rng.lognormvariate(3, 1)) - 9 for _ in range(n)]
        for g, n in sizes.items()
    }


def make_grouped_df(spark, samples):
    rows = [(g, n, x) for g, sample in samples.items() for n, x in enumerate(sample)]
    return spark.createDataFrame(rows, "g string, n int, x bigint")


@pytest.mark.parametrize(
    ("how", "keys"),
    [
        ("inner", ["a", "a", None]),
        ("left", ["", "a", "a", None]),
        ("semi", ["a", None]),
        ("anti", [""]),
    ],
)
def test_join_matches_null_with_null_but_not_with_empty_string(spark, how, keys):
    left_df = spark.createDataFrame([("a",), ("",), (None,)], "k string")
    right_df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3), ("z", 4)], "k string, v int"
    )
    assert values(join_on(left_df, right_df, "k", how), "k") == keys


def test_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        join_on(spark.range(3), spark.range(3).select(col("id").cast("int")), "id")


def test_salted_join_matches_each_row_to_its_group_aggregate_once(spark, samples):
    samples = {**samples, "blank": [None, None]}
    df = make_grouped_df(spark, samples)
    joined_df = join_salted(
        df, df.groupBy("g").agg(count("*"), salt_bitmask("x")), ["g"], "x"
    )
    expected = [
        (g, n, x, len(xs)) for g, xs in samples.items() for n, x in enumerate(xs)
    ]
    assert_same_rows(joined_df.collect(), expected)


def test_broadcast_hint_is_applied_only_within_size_limit(spark):
    df = spark.range(1_000)
    assert broadcast_if_small(df, limit_bytes=1_000) is df
    assert broadcast_if_small(df) is not df


def test_running_totals_carry_across_partitions(spark, samples):
    totals_df = with_running_totals(
        make_grouped_df(spark, samples), [desc("n")], {"x": col("x")}, ["g"]
    )
    expected = [
        (g, len(sample) - 1 - index, running_total, sum(sample))
        for g, sample in samples.items()
        for index, running_total in enumerate(accumulate(reversed(sample)))
    ]
    assert_same_rows(values(totals_df, "g", "n", "running_x", "total_x"), expected)


def test_previous_values_carry_across_partitions(spark, samples):
    lagged_df = with_previous_row(make_grouped_df(spark, samples), ["n"], ["x"], ["g"])
    expected = [
        (g, n, previous)
        for g, sample in samples.items()
        for n, previous in enumerate([None, *sample[:-1]])
    ]
    assert_same_rows(values(lagged_df, "g", "n", "previous.x"), expected)


def test_quantiles_are_exact_and_ignore_nulls(spark, samples):
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    df = make_grouped_df(
        spark, {**samples, "hot": [*samples["hot"], None], "blank": [None]}
    )
    actual_df = (
        compute_distribution(df, "x", ["g"])
        .groupBy("g")
        .agg(*map(quantile, probabilities))
    )
    expected = [
        (g, *map(float, np.quantile(sample, probabilities)))
        for g, sample in samples.items()
    ]
    assert_same_rows(
        actual_df.collect(), [*expected, ("blank", *[None] * len(probabilities))]
    )


@pytest.mark.parametrize("task_limit", [1_000, 30])
def test_single_task_and_distributed_trimming_match_reference(
    spark, samples, task_limit
):
    expected = []
    for g, sample in samples.items():
        inliers, n_passes = sample, -1
        while n_passes < 0 or len(inliers) < len(previous):
            q1, q3 = np.quantile(previous := inliers, [0.25, 0.75])
            inliers = [
                x for x in previous if q1 - 1.5 * (q3 - q1) <= x <= q3 + 1.5 * (q3 - q1)
            ]
            n_passes += 1
        expected += [
            (g, x, n, n_passes, len(sample)) for x, n in Counter(inliers).items()
        ]
    assert max(row[3] for row in expected) > 2

    trimmed_df = trim_outliers(make_grouped_df(spark, samples), "g", "x", task_limit)
    assert_same_rows(
        values(trimmed_df, "g", "value", "n_rows", "n_passes", "n_initial"), expected
    )


@pytest.fixture
def baskets() -> list[set[int]]:
    rng = Random(2)
    small = [set(rng.sample(range(400), rng.randint(1, 4))) for _ in range(250)]
    with_hot_member = [basket | {0} for basket in small[:80]]
    large = [set(range(150)), set(range(130, 200)), set(range(130, 200))]
    return [*small[80:], *with_hot_member, *large]


def make_memberships_df(spark, baskets):
    rows = [
        (group_id, member)
        for group_id, basket in enumerate(baskets)
        for member in basket
    ]
    return spark.createDataFrame(rows, "group int, member int")


def reference_cooccurrences(baskets) -> list[tuple[int, int, int]]:
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return [(a, b, n) for (a, b), n in counts.items() if n > 1]


def test_cooccurring_pairs_match_brute_force_counts(spark, baskets):
    pairs_df = cooccurrence.find_cooccurring_pairs(
        make_memberships_df(spark, baskets), block_size=8
    )
    assert_same_rows(pairs_df.collect(), reference_cooccurrences(baskets))


def test_large_groups_generate_pairs_only_for_shared_members(spark):
    first_df = spark.range(300_000).select(
        lit(1).alias("group"), col("id").alias("member")
    )
    second_df = spark.range(299_997, 600_000).select(lit(2), "id")
    assert values(cooccurrence.find_cooccurring_pairs(first_df.union(second_df))) == [
        (299_997, 299_998, 2),
        (299_997, 299_999, 2),
        (299_998, 299_999, 2),
    ]


def reference_components(edges) -> set[frozenset]:
    component = {}
    for a, b, *_ in edges:
        merged = component.get(a, frozenset([a])) | component.get(b, frozenset([b]))
        component.update(dict.fromkeys(merged, merged))
    return set(component.values())


def test_spanning_edges_preserve_cooccurrence_components(spark, baskets):
    edges = cooccurrence.find_spanning_edges(
        make_memberships_df(spark, baskets)
    ).collect()
    assert reference_components(edges) == reference_components(
        reference_cooccurrences(baskets)
    )


def test_spanning_edges_avoid_all_pairs_for_identical_large_groups(spark):
    identical_groups_df = spark.range(200_000).selectExpr(
        "id % 2 AS group", "id div 2 AS member"
    )
    assert cooccurrence.find_spanning_edges(identical_groups_df).count() == 99_999


def test_connected_components_handles_long_chains_stars_and_self_loops(spark):
    rng = Random(3)
    edges = [(n, n + 1) for n in range(200)] + [(1_000, n) for n in range(1_001, 1_300)]
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(150)
    ]
    edges += [(5_000, 5_000), (1, 0)]
    components = defaultdict(set)
    labels_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    for vertex, label in labels_df.collect():
        components[label].add(vertex)
    assert set(map(frozenset, components.values())) == reference_components(edges)


def test_skewed_left_join_matches_plain_left_join(spark):
    parents = [("hot", 1), ("hot", 2), (None, 3), ("few", 4), ("childless", 5)]
    keys = ["hot"] * 300 + [None] * 300 + ["orphan"] * 300 + ["few"] * 2
    children = [(key, child_id) for child_id, key in enumerate(keys)]
    joined_df = left_join_skewed(
        spark.createDataFrame(parents, "k string, p int"),
        spark.createDataFrame(children, "k string, c int"),
        "k",
    )
    expected = [
        (key, parent, child)
        for key, parent in parents
        for child in [child_id for child_key, child_id in children if child_key == key]
        or [None]
    ]
    assert_same_rows(joined_df.collect(), expected)


@pytest.mark.parametrize("limit_bytes", [0, 10_000])
def test_deduplication_keeps_first_row_per_key_despite_hash_collisions(
    spark, limit_bytes
):
    # Spark's hash skips nulls, so the first two keys collide.
    expected = [(None, 1, 1), (1, None, 2), (None, None, 3), (2, 2, 4)]
    df = spark.createDataFrame(
        [(None, None, 9), (1, None, 8), *expected], "a int, b int, rank int"
    )
    assert_same_rows(
        keep_first_stored(df, ["a", "b"], "rank", limit_bytes).collect(), expected
    )
