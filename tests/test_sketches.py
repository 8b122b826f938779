"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import run_sql, values
from tillhouse.sketches import estimates, queries
from tillhouse.statements import statement


@pytest.fixture(params=["large_exports", "messy_exports", "empty_exports"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(exports_dir: str, columns: str, query_name: str) -> list[tuple]:
    return run_sql(exports_dir, f"SELECT {columns} FROM ({statement(query_name)})")[1]


def assert_near_quantile(
    estimate: float, probability: float, sorted_values: list[float]
) -> None:
    assert (
        bisect_left(sorted_values, estimate)
        <= (probability + 0.001) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (probability - 0.001) * len(sorted_values) - 1
    )


def test_order_item_heavy_hitters_are_within_error_bounds(spark, folder):
    columns, rows = run_sql(folder, "SELECT seller_id, product_id FROM raw_order_items")
    exact_counts = Counter(key for row in rows for key in zip(columns, row) if key[1])
    heavy_hitters = {
        row[:2]: row for row in queries.approx_heavy_hitters(spark, folder).collect()
    }
    assert heavy_hitters.keys() >= {
        key for key, n in exact_counts.items() if n >= 0.005 * len(rows)
    }
    for key, row in heavy_hitters.items():
        assert exact_counts[key] >= 0.004 * len(rows)
        assert abs(row.est_rows - exact_counts[key]) <= 0.001 * len(rows)
        assert row.total_rows == len(rows)


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    key_expr = "if(id % 200 = 0, 'on the line', if(id % 260 = 1, 'below', hex(id)))"
    (row,) = estimates.find_heavy_hitters(
        spark.range(10**6).selectExpr(f"{key_expr} k"), ["k"]
    ).collect()
    assert row.key_value == "on the line"
    assert row.est_rows == pytest.approx(5_000, abs=1_000)
