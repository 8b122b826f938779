"""Tests for the data quality checks, validation suites and quality gate."""

import logging

import pytest
from pyspark.sql.functions import explode, lit

from tests.support import items, make_layers, rows_shuffled, values
from tillhouse.quality import checks, suites
from tillhouse.sources.scratch import materialize

FINDING_COLUMNS = ("check_name", "column_name", "bound", "level", "n_rows")


def column(spark, *data, kind="int"):
    return spark.createDataFrame([(value,) for value in data], f"x {kind}")


@pytest.fixture(scope="module")
def sound(spark):
    """Build a star schema containing a single valid sale."""
    return {name: materialize(df) for name, df in make_layers(spark).dwh.items()}


def test_range_checks_allow_nulls_and_boundary_values_and_count_violations_per_bound(
    spark,
):
    rules = [checks.not_empty(), checks.at_least("x", 1), checks.at_most("x", 5)]
    assert checks.run_checks(column(spark, 1, 5, None), "t", rules).isEmpty()
    assert values(
        checks.run_checks(column(spark, 0, -7, 3, 9), "t", rules), *FINDING_COLUMNS
    ) == [
        ("range", "x", "max", "warn", 1),
        ("range", "x", "min", "warn", 2),
    ]


def test_foreign_key_check_reports_column_and_unmatched_row_count(spark):
    child_df = column(spark, 1, 2, 2, 3, None)
    parent_df = column(spark, 1, 1, 8)
    (issue,) = checks.check_foreign_keys(child_df, "t", {"x": parent_df}).collect()
    assert (issue.table_name, issue.level, issue.n_rows) == ("t", "error", 4)
    assert issue.detail == "x has no match in 4 rows"
    assert checks.check_foreign_keys(child_df, "t", {"x": child_df}).isEmpty()


def test_valid_layers_have_no_issues(spark, sound):
    clean = make_layers(spark).clean
    assert suites.validate_clean(clean).isEmpty()
    assert suites.validate_warehouse(sound, clean["order_items"]).isEmpty()


def test_empty_fact_table_reports_exactly_one_issue(spark, sound):
    warehouse = {**sound, "fact_sales": sound["fact_sales"].limit(0)}
    issues_df = suites.validate_warehouse(warehouse, spark.range(50))
    assert values(issues_df, *FINDING_COLUMNS) == [
        ("row_count", "*", "none", "error", 0)
    ]


def test_null_customer_id_fails_null_key_and_referential_integrity_checks(spark, sound):
    fact_df = sound["fact_sales"].withColumn("customer_id", lit(None).cast("string"))
    issues_df = suites.validate_warehouse(
        {**sound, "fact_sales": fact_df}, spark.range(1)
    )
    assert values(issues_df, "check_name", "column_name") == [
        ("null_key", "customer_id"),
        ("referential_integrity", "customer_id"),
    ]


@pytest.mark.parametrize(("n_items", "lost"), [(100, []), (101, [21])])
def test_retention_warns_only_strictly_below_eighty_percent(
    spark, sound, n_items, lost
):
    fact_df = sound["fact_sales"].withColumn(
        "order_item_id", explode(lit(list(range(80))))
    )
    issues_df = suites.validate_warehouse(
        {**sound, "fact_sales": fact_df}, spark.range(n_items)
    )
    assert values(issues_df, "n_rows") == lost


def test_item_and_payment_foreign_key_checks_shuffle_orders_once(spark):
    keys_by_table = {
        "orders": [str(i) for i in range(100)],
        "order_items": ["1", "x", "x", None],
        "order_payments": ["1", "2", "x", "y"],
    }
    clean = {
        table: column(spark, *keys, kind="string").toDF("order_id")
        for table, keys in keys_by_table.items()
    }
    issues_df = suites.check_clean_foreign_keys(clean)
    actual = sorted((issue.table_name, issue.n_rows) for issue in issues_df.collect())
    assert actual == [("clean.order_items", 3), ("clean.order_payments", 2)]
    assert sum(rows_shuffled(issues_df)) < 150
