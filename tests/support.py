"""Helpers for building small test tables and comparing results. All records are synthetic."""

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.layers import DerivedLayers, LazyTables
from tillhouse.schemas import (
    EXPORT_COLUMNS,
    LANDING_FILES_SCHEMA,
    ORDER_UPDATES_SCHEMA,
    RAW_TABLES,
)

SCHEMAS = {
    **RAW_TABLES,
    "order_updates": ORDER_UPDATES_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
}

_ORDER = {
    "order_id": "A",
    "customer_id": "anna",
    "order_status": "delivered",
    "order_purchase_timestamp": "2024-03-04 09:30:00",
    "order_approved_at": "2024-03-04 09:45:00",
    "order_delivered_carrier_date": "2024-03-05 16:00:00",
    "order_delivered_customer_date": "2024-03-08 12:00:00",
    "order_estimated_delivery_date": "2024-03-14",
}

# One valid record per table. Together they form one sale that passes both quality gates.
VALID_RECORDS = {
    "orders": _ORDER,
    "order_updates": {**_ORDER, "updated_at": datetime(2024, 4, 1)},
    "order_items": {
        "order_id": "A",
        "order_item_id": "1",
        "product_id": "lamp",
        "seller_id": "shop",
        "shipping_limit_date": "2024-03-07 09:30:00",
        "price": "40.00",
        "freight_value": "6.00",
    },
    "order_payments": {
        "order_id": "A",
        "payment_sequential": "1",
        "payment_type": "debit_card",
        "payment_installments": "2",
        "payment_value": "46.00",
    },
    "order_reviews": {
        "review_id": "R",
        "order_id": "A",
        "review_score": "4",
        "review_creation_date": "2024-03-09",
        "review_answer_timestamp": "2024-03-10 08:00:00",
    },
    "customers": {
        "customer_id": "anna",
        "customer_unique_id": "buyer",
        "customer_zip_code_prefix": "00420",
        "customer_city": "porto azul",
        "customer_state": "PA",
    },
    "sellers": {
        "seller_id": "shop",
        "seller_zip_code_prefix": "07700",
        "seller_city": "vila nova",
        "seller_state": "VN",
    },
    "products": {
        "product_id": "lamp",
        "product_category_name": "luzes",
        "product_photos_qty": "2",
        "product_weight_g": "800",
        "product_length_cm": "25",
        "product_height_cm": "40",
        "product_width_cm": "12",
    },
    "product_category_translation": {
        "product_category_name": "luzes",
        "product_category_name_english": "lights",
    },
    "landing_files": {"feed": "order_reviews", "file_name": "drop.csv"},
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

RowOverrides = Sequence[Mapping[str, object]]


def make_arrow_table(table: str, overrides: RowOverrides) -> pa.Table:
    """Build an Arrow table with one row per override, using the valid record as defaults."""
    records = [
        {
            "source_row": row_number,
            "file_id": row_number,
            **VALID_RECORDS[table],
            **override,
        }
        for row_number, override in enumerate(overrides, start=1)
    ]
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist(records, schema)


def make_raw_df(spark: SparkSession, table: str, overrides: RowOverrides) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(table, overrides))


def make_layers(spark: SparkSession, **tables: RowOverrides) -> DerivedLayers:
    """Build layers from the given raw tables. Omitted tables default to one valid record."""
    return DerivedLayers(
        LazyTables(
            RAW_TABLES, lambda table: make_raw_df(spark, table, tables.get(table, [{}]))
        )
    )


def items(*prices: str | None, **overrides: object) -> list[dict]:
    """Build order item rows with the given prices, numbered from 1."""
    return [
        {"order_item_id": str(item_id), "price": price, **overrides}
        for item_id, price in enumerate(prices, start=1)
    ]


def make_payments(*amounts: str | None, **overrides: object) -> list[dict]:
    """Build payment rows with the given amounts, numbered from 1."""
    return [
        {
            "payment_sequential": str(sequence_number),
            "payment_value": amount,
            **overrides,
        }
        for sequence_number, amount in enumerate(amounts, start=1)
    ]


def export_path(folder: Path | str, table: str) -> Path:
    """Return the path of a table's Parquet file in an export folder."""
    name = table if table == "landing_files" else f"raw_{table}"
    return Path(folder, f"{name}.parquet")


def write_exports(folder: Path, tables: Mapping[str, RowOverrides]) -> str:
    """Write a folder of Parquet exports. Omitted tables are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), export_path(folder, table)
        )
    return str(folder)


def write_csv_exports(folder: Path, **tables: RowOverrides | None) -> str:
    """Write CSV exports without ``source_row``. Pass ``None`` for a table to skip its file."""
    folder.mkdir()
    for table, columns in EXPORT_COLUMNS.items():
        if (overrides := tables.get(table, [{}])) is not None:
            with open(
                folder / f"{table}.csv", "w", newline="", encoding="utf-8"
            ) as file:
                writer = csv.DictWriter(file, columns)
                writer.writeheader()
                writer.writerows(
                    {**VALID_RECORDS[table], **override} for override in overrides
                )
    return str(folder)


def data_files(folder: Path) -> set[tuple[Path, int]]:
    """Return the path and modification time of each Parquet file under a folder."""
    return {(path, path.stat().st_mtime_ns) for path in folder.rglob("*.parquet")}


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows (nulls last) as tuples, or as scalars if one column is requested."""
    rows = _sort_rows((df.select(*columns) if columns else df).collect())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def executed_operators(collected_df: DataFrame) -> Iterator:
    """Yield the physical operators executed for a collected DataFrame, including subqueries."""
    stack = [collected_df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            stack.append(node.plan())
        for child_plans in node.children(), node.subqueries():
            stack += map(child_plans.apply, range(child_plans.size()))


def rows_scanned(collected_df: DataFrame) -> int:
    """Return the total number of rows output by a collected DataFrame's Parquet scans."""
    scans = (
        node
        for node in executed_operators(collected_df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def rows_shuffled(collected_df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle of a collected DataFrame."""
    shuffles = (
        node
        for node in executed_operators(collected_df)
        if node.nodeName() == "Exchange"
    )
    return [
        shuffle.metrics().apply("shuffleRecordsWritten").value() for shuffle in shuffles
    ]


def columns_shuffled(collected_df: DataFrame) -> list[set[str]]:
    """Return the column names in each shuffle of a collected DataFrame."""
    shuffles = (
        node
        for node in executed_operators(collected_df)
        if node.nodeName() == "Exchange"
    )
    return [set(shuffle.schema().fieldNames()) for shuffle in shuffles]


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against an export folder and return the column names and rows."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = export_path(folder, table)
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB result of ``sql``."""
    columns, expected = run_sql(folder, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected, folder)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], label: str = ""
) -> None:
    """Assert that the rows match in any order, within a small floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{label}: {len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{label}: {actual_row} is not {expected_row}"


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and other is not None:
        return math.isclose(value, other, rel_tol=1e-12, abs_tol=1e-12)
    return value == other


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return (
            value is None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return sorted(map(tuple, rows), key=lambda row: tuple(map(sort_key, row)))
