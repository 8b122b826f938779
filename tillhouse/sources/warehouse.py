"""Parquet storage for the three warehouse layers, laid out as ``ROOT/LAYER/TABLE``."""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.orders import PURCHASED_AT
from tillhouse.schemas import CLEAN, DWH, LAYERS, to_ddl
from tillhouse.session import run_in_parallel
from tillhouse.sources import files
from tillhouse.sources.monthly_table import MONTH_COLUMN, MonthlyTable

# Tables affected by order updates, mapped to the column that determines their month partition.
MONTHLY_TABLES = {
    (CLEAN, "orders"): PURCHASED_AT,
    (DWH, "dim_order"): PURCHASED_AT,
    (DWH, "fact_sales"): "date_id",
}


class LayerStore(Protocol):
    """Storage backend for the layers: a file-based ``Warehouse`` or a relational ``Database``."""

    spark: SparkSession

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table from the given layer."""

    def replace(self, layer: str, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables in a layer."""

    def append(self, layer: str, table: str, df: DataFrame) -> None:
        """Append rows to a table."""


@dataclass(frozen=True)
class Warehouse:
    """Layer store on a file system or object store. Orders and sales are partitioned by month."""

    spark: SparkSession
    root: str

    @property
    def fact(self) -> MonthlyTable:
        """The sales fact table, for jobs that update individual month partitions."""
        return self.monthly(DWH, "fact_sales")

    def monthly(self, layer: str, table: str) -> MonthlyTable:
        """Return the ``MonthlyTable`` for a table listed in ``MONTHLY_TABLES``."""
        path = self.path(layer, table)
        columns = LAYERS[layer][table]
        return MonthlyTable(self.spark, path, columns, MONTHLY_TABLES[layer, table])

    def exists(self) -> bool:
        """Return whether any layer exists under the warehouse root."""
        return any(files.exists(self.spark, f"{self.root}/{layer}") for layer in LAYERS)

    def path(self, layer: str, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{layer}/{table}"

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table from the given layer."""
        if (layer, table) in MONTHLY_TABLES:
            return self.monthly(layer, table).read()
        return self.spark.read.schema(to_ddl(LAYERS[layer][table])).parquet(
            self.path(layer, table)
        )

    def replace(self, layer: str, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables in a layer in parallel."""
        run_in_parallel(
            self.spark,
            lambda name: self.replace_table(layer, name, tables[name]),
            tables,
        )

    def replace_table(self, layer: str, table: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, discarding any partial output of an interrupted write."""
        if (layer, table) in MONTHLY_TABLES:
            self.monthly(layer, table).replace(df)
        else:
            path = self.path(layer, table)
            df.write.parquet(path, mode="overwrite", compression=files.PARQUET_CODEC)

    def append(self, layer: str, table: str, df: DataFrame) -> None:
        """Append rows to a table."""
        if (layer, table) in MONTHLY_TABLES:
            self.monthly(layer, table).append(df)
        else:
            path = self.path(layer, table)
            df.write.parquet(path, mode="append", compression=files.PARQUET_CODEC)

    def register(self, layer: str, database: str) -> None:
        """Register a layer's tables in the catalog as external tables named ``database.TABLE``.

        Call after each load. Raises ``ValueError`` if a name is registered for another location.
        """
        # The catalog resolves relative paths against its own directory, not the working directory.
        db_location = _quote_string_literal(
            files.qualify_path(self.spark, f"{self.root}/catalog/{database}")
        )
        self._sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION {db_location}",
            database,
        )
        for table, columns in LAYERS[layer].items():
            name = f"{database}.{table}"
            path = files.qualify_path(self.spark, self.path(layer, table))
            partition_clause = (
                f"PARTITIONED BY ({MONTH_COLUMN} date)"
                if (layer, table) in MONTHLY_TABLES
                else ""
            )
            if not self.spark.catalog.tableExists(name):
                definition = f"({to_ddl(columns)}) USING parquet {partition_clause} LOCATION {_quote_string_literal(path)}"
                self._sql(f"CREATE TABLE IDENTIFIER(:name) {definition}", name)
            elif self._location_of(name) != path:
                raise ValueError(f"{name} is already registered for another location")
            self._refresh_name(layer, table, name)

    @contextmanager
    def registered(self, layer: str) -> Iterator[str]:
        """Register a layer in a temporary database, yield its name, and drop it on exit."""
        database = f"{layer}_{uuid4().hex}"
        try:
            self.register(layer, database)
            yield database
        finally:
            self._sql("DROP DATABASE IF EXISTS IDENTIFIER(:name) CASCADE", database)

    def refresh_names(self) -> None:
        """Refresh this warehouse's registered catalog tables so that queries see current data."""
        for database in files.list_subfolders(self.spark, f"{self.root}/catalog"):
            for layer, tables in LAYERS.items():
                for table in tables:
                    if self.spark.catalog.tableExists(name := f"{database}.{table}"):
                        self._refresh_name(layer, table, name)

    def _refresh_name(self, layer: str, table: str, name: str) -> None:
        path = files.qualify_path(self.spark, self.path(layer, table))
        if (layer, table) in MONTHLY_TABLES and self._location_of(name) == path:
            self._sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", name)
        self.spark.catalog.refreshTable(name)

    def _location_of(self, name: str) -> str:
        (metadata_json,) = self._sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", name
        ).first()
        return files.qualify_path(
            self.spark, json.loads(metadata_json).get("location", "/")
        )

    def _sql(self, command: str, name: str) -> DataFrame:
        return self.spark.sql(command, args={"name": name})


def _quote_string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
