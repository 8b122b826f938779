"""Batch and streaming readers for a folder of raw Parquet exports.

Each export is a file or folder named ``raw_NAME.parquet``, containing ``source_row`` and its string
columns. Landed CSV files are stored as rows of ``landing_files.parquet``.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import (
    LANDING_FILES_SCHEMA,
    ORDER_UPDATES_SCHEMA,
    RAW_TABLES,
    to_ddl,
)
from tillhouse.sources import files

_EXPORT_SCHEMAS = {**RAW_TABLES, "order_updates": ORDER_UPDATES_SCHEMA}


class MissingColumnsError(ValueError):
    """A source is missing columns that a job requires."""


def require_columns(
    source: str, actual_columns: Iterable[str], required_columns: Iterable[str]
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    missing_columns = sorted(set(required_columns) - set(actual_columns))
    if missing_columns:
        raise MissingColumnsError(
            f"{source} lacks the columns {', '.join(missing_columns)}"
        )


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an export with its stored schema, so that missing columns aren't read as nulls."""
    return spark.read.parquet(f"{folder}/raw_{name}.parquet")


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed CSV files, one file per row."""
    return spark.read.parquet(f"{folder}/landing_files.parquet")


def stream_export(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read an export as a stream that picks up new files as they arrive.

    By default, a micro-batch includes all available files. A large batch touches most of a job's
    stored data, so a backlog is cheapest to process in one batch. Set ``bytes_per_batch`` to limit
    the batch size anyway.
    """
    return _read_parquet_stream(
        spark, folder, f"raw_{name}.parquet", _EXPORT_SCHEMAS[name], bytes_per_batch
    )


def stream_landing_files(
    spark: SparkSession, folder: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the landed CSV files as a stream."""
    return _read_parquet_stream(
        spark, folder, "landing_files.parquet", LANDING_FILES_SCHEMA, bytes_per_batch
    )


def _read_parquet_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: Mapping[str, str],
    bytes_per_batch: int | None,
) -> DataFrame:
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = f"{{{name}}}" if files.is_file(spark, f"{folder}/{name}") else name
    options = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    return (
        spark.readStream.schema(to_ddl(schema))
        .options(**options)
        .parquet(f"{folder}/{pattern}")
    )
