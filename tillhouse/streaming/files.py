"""Ingest landed CSV files into raw tables and record each file's status in a ledger."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, when

from tillhouse.operators.reshape import empty_dataframe, union_all
from tillhouse.schemas import EXPORT_COLUMNS, LANDING_FILES_SCHEMA, to_ddl
from tillhouse.session import run_in_parallel, persisted
from tillhouse.sources import files
from tillhouse.sources.landed_files import (
    LOADED,
    REJECTED,
    extract_feed_records,
    parse_landed_files,
    get_rejected_files,
)
from tillhouse.sources.scratch import write_table
from tillhouse.streaming.job import StreamJob

_COUNT_COLUMN_TYPES = {"n_records": "bigint", "n_null_cells": "bigint"}
_LEDGER_COLUMN_TYPES = {
    "file_id": "bigint",
    "feed": "string",
    "status": "string",
    **_COUNT_COLUMN_TYPES,
}


class FileIngestJob(StreamJob):
    """Appends each landed file's records to ``raw/FEED`` exactly once.

    Each batch writes to its own ``batch=N`` partition of each table, so a replay overwrites its
    earlier output. Rejected files are stored in full in ``rejected``. ``ledger`` is written last.
    """

    def plan(self, landed_files: DataFrame) -> DataFrame:
        return parse_landed_files(landed_files)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_partition(df: DataFrame, table: str) -> DataFrame:
            return write_table(df, self.target, f"{table}/batch={batch_id}")

        def load_feed(feed: str) -> DataFrame:
            n_null = sum(
                col(name).isNull().cast("int") for name in EXPORT_COLUMNS[feed]
            )
            return (
                write_partition(extract_feed_records(batch_df, feed), f"raw/{feed}")
                .groupBy("file_id")
                .agg(count("*").alias("n_records"), F.sum(n_null).alias("n_null_cells"))
            )

        status = col("status")
        with persisted(batch_df):
            feeds, n_rejected = batch_df.agg(
                collect_set(when(status == LOADED, col("feed"))),
                count_if(status == REJECTED),
            ).first()
            if n_rejected:
                write_partition(get_rejected_files(batch_df), "rejected")
            empty_counts = empty_dataframe(
                self.spark, {"file_id": "bigint", **_COUNT_COLUMN_TYPES}
            )
            counts = union_all(
                [empty_counts, *run_in_parallel(self.spark, load_feed, feeds).values()]
            )
            ledger = batch_df.select("file_id", "feed", "status").join(
                counts, "file_id", "left"
            )
            write_partition(ledger.fillna(0, list(_COUNT_COLUMN_TYPES)), "ledger")

    def read(self) -> DataFrame:
        """Read the ledger: one row per file, with its status, record count and null cell count."""
        return self._stored("ledger", _LEDGER_COLUMN_TYPES)

    def records(self, feed: str) -> DataFrame:
        """Read a feed's raw table, including each record's file ID and record number."""
        feed_columns = dict.fromkeys(EXPORT_COLUMNS[feed], "string")
        return self._stored(
            f"raw/{feed}", {"file_id": "bigint", "record_no": "bigint", **feed_columns}
        )

    def rejected(self) -> DataFrame:
        """Read the rejected files, each with the number of its first overlong record."""
        return self._stored(
            "rejected", {**LANDING_FILES_SCHEMA, "overlong_record": "bigint"}
        )

    def _stored(self, table: str, columns: Mapping[str, str]) -> DataFrame:
        path = f"{self.target}/{table}"
        if not files.exists(self.spark, path):
            return empty_dataframe(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(path).select(*columns)
