"""Tests for scratch space, table storage layouts and catalog registration."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    data_files,
    make_layers,
    values,
)
from tillhouse.schemas import DWH
from tillhouse.session import run_in_parallel
from tillhouse.sources import scratch
from tillhouse.sources.monthly_table import MonthlyTable
from tillhouse.sources.warehouse import Warehouse

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def make_fake_session(master: str, conf: dict[str, str]):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_space_uses_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://shared/work/"}
    )
    assert scratch.get_checkpoint_dir(cluster_session) == "hdfs://shared/work"


def test_checkpoint_dir_falls_back_to_local_path_only_in_local_mode():
    assert scratch.get_checkpoint_dir(make_fake_session("local[2]", {})).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_fake_session("yarn", {}))


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    def create_folder(_: str) -> Path:
        return Path(
            scratch.create_scratch_folder(spark, "test").removeprefix("file://")
        )

    existing_folder = create_folder("before")
    with scratch.scratch_scope(spark):
        scoped_folders = [
            create_folder("here"),
            *run_in_parallel(spark, create_folder, ["elsewhere"]).values(),
        ]
        assert all(folder.exists() for folder in scoped_folders)
    assert existing_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )


def test_monthly_table_modifies_only_specified_partitions(spark, tmp_path):
    def make_df(*records):
        return spark.createDataFrame(records, "day date, v int")

    table = MonthlyTable(spark, str(tmp_path), {"day": "date", "v": "int"}, "day")
    table.replace(make_df((JANUARY, 1), (FEBRUARY, 2)))
    initial_files = data_files(tmp_path)
    table.append(make_df((FEBRUARY, 3), (MARCH, 4)))
    assert initial_files < data_files(tmp_path)

    table.replace_months(
        make_df((JANUARY, 9), (date(2024, 2, 29), 5)), [FEBRUARY, MARCH]
    )
    assert values(table.read(), "v") == [1, 5]
    assert values(table.read([FEBRUARY]), "v") == [5]
    assert data_files(tmp_path / "month=2024-01-01") < initial_files


def test_monthly_table_replace_does_not_repartition(spark, tmp_path):
    df = spark.range(4, numPartitions=2).select(lit(MARCH).alias("day"), "id")
    MonthlyTable(spark, str(tmp_path), {"day": "date", "id": "bigint"}, "day").replace(
        df
    )
    ids_by_file = [
        values(spark.read.parquet(str(path)), "id") for path, _ in data_files(tmp_path)
    ]
    assert sorted(ids_by_file) == [[0, 1], [2, 3]]


def test_register_reflects_reload_and_rejects_conflicting_location(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"))
    for purchase_date in ("2024-01-09", "2024-02-09"):
        layers = make_layers(
            spark, orders=[{"order_purchase_timestamp": purchase_date}]
        )
        warehouse.replace(DWH, layers.dwh)
        warehouse.register(DWH, "shop")
    sales_df = spark.sql(
        "SELECT * FROM shop.fact_sales JOIN shop.dim_date USING (date_id)"
    )
    assert values(sales_df, "month_name", "item_price") == [("February", 40.0)]

    warehouse.append(DWH, "dim_seller", layers.dwh["dim_seller"])
    assert warehouse.read(DWH, "dim_seller").count() == 2
    with pytest.raises(ValueError, match="another location"):
        Warehouse(spark, str(tmp_path / "other")).register(DWH, "shop")
