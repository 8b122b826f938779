"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, spark_partition_id

from tests.support import VALID_RECORDS, executed_operators, make_layers, settings
from tillhouse.cli import available_queries
from tillhouse.learning.recommendations import select_top_candidates
from tillhouse.marts.prices import find_category_outliers
from tillhouse.operators.joins import join_salted, salt_bitmask
from tillhouse.plans import queries
from tillhouse.plans.cleaning_audit import find_rejected_rows
from tillhouse.plans.layers import DerivedLayers
from tillhouse.report.wide_fact import build_weighted_items, build_wide_fact
from tillhouse.schemas import EXPORT_COLUMNS
from tillhouse.session import run_in_parallel

# Lower Spark's size thresholds so that the test tables are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}
# Disable AQE so that the join keys alone determine partitioning, with no splitting or coalescing.
SALTING_ONLY_CONF = {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": "false"}
LAZY_PACKAGES = ("plans", "quality", "report", "marts", "sketches")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def skewed(spark) -> DerivedLayers:
    """Build layers in which one hot key accounts for a third of the rows in every child table."""
    unique_key = "md5(string(id))"
    uniform_key = "md5(string(pmod(hash(id, {0}), 30000)))"

    def skewed_key(seed: int) -> str:
        return (
            f"if(pmod(hash(id, -{seed}), 3) = 0, md5('0'), {uniform_key.format(seed)})"
        )

    overrides = {
        "orders": {"order_id": unique_key, "customer_id": skewed_key(1)},
        "order_items": {
            "order_id": skewed_key(2),
            "order_item_id": "id",
            "product_id": skewed_key(3),
        },
        "order_payments": {"order_id": unique_key},
        "order_reviews": {
            "review_id": unique_key,
            "order_id": skewed_key(4),
            "review_score": "xxhash64(id) >> 16",
        },
        "customers": {"customer_id": unique_key},
        "products": {"product_id": unique_key, "product_category_name": skewed_key(5)},
        "product_category_translation": {"product_category_name": unique_key},
    }
    raw = {}
    for table, columns in EXPORT_COLUMNS.items():
        column_exprs = {
            name: repr(VALID_RECORDS[table].get(name, "")) for name in columns
        }
        column_exprs |= overrides.get(table, {})
        raw[table] = spark.range(
            30_000 if table in overrides else 1, numPartitions=8
        ).selectExpr(
            "id source_row",
            *(f"string({expr}) {name}" for name, expr in column_exprs.items()),
        )
    return DerivedLayers(raw)


def largest_task_share(df: DataFrame) -> float:
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_sales_fact_splits_product_and_customer_skew_and_salts_hot_order(spark, skewed):
    with settings(spark, LARGE_DATA_CONF):
        assert get_final_plan(skewed.sales()).count("(skew=true)") == 2
    with settings(spark, SALTING_ONLY_CONF):
        assert largest_task_share(skewed.sales()) < 0.1


def test_aqe_splits_partitions_still_skewed_after_salting(spark, skewed):
    items_df = skewed.raw["order_items"]
    constant_salt = length("order_id")
    orders_df = items_df.groupBy("order_id").agg(salt_bitmask(constant_salt))
    with settings(spark, LARGE_DATA_CONF):
        assert "(skew=true)" in get_final_plan(
            join_salted(items_df, orders_df, ["order_id"], constant_salt)
        )


def test_rejected_duplicates_are_distributed_across_tasks(spark, skewed):
    constant_id = length("customer_id").cast("string")
    duplicates_df = skewed.raw["customers"].withColumn("customer_id", constant_id)
    with settings(spark, SALTING_ONLY_CONF):
        assert largest_task_share(find_rejected_rows(duplicates_df, "customers")) < 0.15


def test_report_uses_skew_joins_for_order_product_and_category(spark, skewed):
    with settings(spark, LARGE_DATA_CONF):
        assert (
            get_final_plan(build_weighted_items(skewed.raw)).count("(skew=true)") == 3
        )


def test_order_dimension_distributes_skewed_reviews_across_tasks(spark, skewed):
    with settings(spark, SALTING_ONLY_CONF):
        assert largest_task_share(skewed.dwh["dim_order"]) < 0.1


@pytest.mark.parametrize("repeated", ["products", "product_category_translation"])
def test_wide_fact_distributes_duplicate_rows_across_tasks(spark, repeated):
    wide_df = build_wide_fact(make_layers(spark, **{repeated: [{}] * 5000}).raw)
    with settings(spark, SALTING_ONLY_CONF):
        assert largest_task_share(wide_df) < 0.1


def test_outlier_detection_distributes_hot_category_across_tasks(spark):
    sales_df = spark.range(10_000).selectExpr(
        "string(id) order_id",
        "1L order_item_id",
        "left(string(id), 0) product_category_name",
        "double(if(id % 9 = 0, 99, 1)) item_price",
    )
    with settings(spark, SALTING_ONLY_CONF):
        assert largest_task_share(find_category_outliers(sales_df)) < 0.15


def test_best_seller_candidates_are_distributed_across_tasks(spark):
    columns = ("customer_unique_id", "product_id", "product_category_name")
    purchases_df = spark.range(3000).selectExpr(
        *(f"string(id) {name}" for name in columns)
    )
    entries_df = spark.range(10).selectExpr(
        "if(id >= 0, 'best_seller', '') reason",
        "if(id >= 0, null, '') because_of",
        "string(id) product_id",
        "id + 1 running_entries",
    )
    with settings(spark, SALTING_ONLY_CONF):
        assert (
            largest_task_share(
                select_top_candidates(purchases_df, entries_df, per_buyer=3)
            )
            < 0.15
        )


@pytest.mark.parametrize(
    ("name", "n_scans", "n_shuffles"), [("fact_sales", 5, 13), ("dim_order", 2, 5)]
)
def test_each_input_is_cleaned_once(spark, sample_exports, name, n_scans, n_shuffles):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df = available_queries()[name](spark, sample_exports)
        df.collect()
    node_counts = Counter(
        node.getClass().getSimpleName() for node in executed_operators(df)
    )
    assert (node_counts["FileSourceScanExec"], node_counts["ShuffleExchangeExec"]) == (
        n_scans,
        n_shuffles,
    )


def test_no_query_forces_broadcast_cross_join_or_python_udf(spark, messy_exports):
    lazy_queries = {
        name: query
        for name, query in available_queries().items()
        if query.__module__.split(".")[1] in LAZY_PACKAGES
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = run_in_parallel(
            spark,
            lambda name: get_physical_plan(lazy_queries[name](spark, messy_exports)),
            lazy_queries,
        )
    forbidden_operators = re.compile("Broadcast|CartesianProduct|BatchEvalPython")
    assert [
        name for name, plan in plans.items() if forbidden_operators.search(plan)
    ] == []


def test_scans_prune_columns_and_push_down_required_field_filters(
    spark, sample_exports
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(queries.fact_sales(spark, sample_exports))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {"product_id:string", "customer_id:string"} <= set(read_schemas)
    assert not re.search(
        "shipping_limit_date|order_approved_at", " ".join(read_schemas)
    )
    assert "PushedFilters: []" not in plan
    assert "Window" not in plan
