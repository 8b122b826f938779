"""End-to-end tests for the refresh, publish and report jobs and the CLI, using CSV input."""

import json
import logging
from datetime import date
from os.path import relpath
from pathlib import Path
from shutil import copytree

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    items,
    values,
    write_csv_exports,
)
from tillhouse import cli
from tillhouse.jobs.sales_report import build_sales_report
from tillhouse.marts.queries import delivery_by_route
from tillhouse.plans.layers import DerivedLayers, StoredLayers, open_layers
from tillhouse.report.wide_fact import REPORT_INPUTS
from tillhouse.sources.warehouse import Warehouse

# The third row duplicates the first item's key, so deduplication must drop it.
SALE_TABLES = {
    "order_items": [*items("30", "10"), {"price": "999"}],
    "product_category_translation": [{}, {}],
}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> str:
    return write_csv_exports(tmp_path_factory.mktemp("sale") / "csv", **SALE_TABLES)


@pytest.fixture(scope="module")
def refreshed(spark, delivery, tmp_path_factory) -> Warehouse:
    root = str(tmp_path_factory.mktemp("warehouse"))
    assert (
        cli.main(["refresh", delivery, relpath(root), "--register", "refreshed"]) == 0
    )
    return Warehouse(spark, root)


@pytest.fixture
def filled(spark, refreshed, tmp_path) -> Warehouse:
    """Return a copy of the refreshed warehouse that a test can safely modify."""
    return Warehouse(spark, str(copytree(refreshed.root, tmp_path / "warehouse")))


def test_stored_layers_match_layers_derived_from_raw_tables(spark, refreshed):
    stored_layers = open_layers(spark, refreshed.root)
    assert isinstance(stored_layers, StoredLayers)
    columns = (
        "customer_state",
        "product_category_name",
        "order_approved_at",
        "shipping_limit_date",
    )
    derived_df = DerivedLayers(stored_layers.raw).sales(*columns)
    assert stored_layers.sales(*columns).columns == derived_df.columns
    assert_same_rows(stored_layers.sales(*columns).collect(), derived_df.collect())


def test_report_reads_files_listed_in_manifest(spark, tmp_path, capsys):
    folder = Path(write_csv_exports(tmp_path / "csv", order_items=[]))
    (folder / "lines-2024.csv").write_text(
        "price,freight_value,order_id,order_item_id,product_id,seller_id,shipping_limit_date\n"
        "1234.5,1,A,1,lamp,shop,\n"
    )
    manifest = {
        f"{table}.csv": table for table in REPORT_INPUTS if table != "order_items"
    }
    (tmp_path / "files.json").write_text(
        json.dumps({**manifest, "lines-2024.csv": "order_items"})
    )

    assert (
        cli.main(["report", str(folder), "--manifest", str(tmp_path / "files.json")])
        == 0
    )
    metrics = dict(line.split() for line in capsys.readouterr().out.splitlines())
    assert (len(metrics), metrics["gmv"], metrics["revenue"]) == (
        38,
        "1,234.50",
        "46.00",
    )


def test_report_fails_on_unparseable_delivery_timestamp(spark, tmp_path, capsys):
    folder = write_csv_exports(
        tmp_path / "csv", orders=[{"order_estimated_delivery_date": "soon"}]
    )
    assert cli.main(["report", folder]) == 1
    assert "'soon' in order_estimated_delivery_date" in capsys.readouterr().err
    assert values(build_sales_report(spark, folder, strict=False)) == [
        ("unreadable_times", 1.0)
    ]


def test_cli_lists_queries_and_prints_or_writes_results(
    spark, refreshed, tmp_path, capsys
):
    assert cli.main(["queries"]) == 0
    assert cli.main(["query", "dim_seller", refreshed.root]) == 0
    stdout = capsys.readouterr().out
    assert "seller_scorecard" in stdout and "vila nova" in stdout

    output_path = str(tmp_path / "kpis")
    assert (
        cli.main(["query", "monthly_kpis", refreshed.root, "--output", output_path])
        == 0
    )
    assert values(spark.read.parquet(output_path), "gmv", "revenue") == [(40.0, 46.0)]
