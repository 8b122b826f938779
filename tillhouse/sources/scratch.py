"""Scratch space on storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import (
    PARQUET_CODEC,
    make_temporary_folder,
    remove_own_folder,
)

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_SCOPED_SCRATCH_FOLDERS: ContextVar[list[str]] = ContextVar("scratch folders")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder in the checkpoint directory that is deleted on scope or application exit."""
    folder = f"{get_checkpoint_dir(spark)}/tillhouse-{purpose}-{uuid4().hex}"
    make_temporary_folder(spark, folder)
    _SCOPED_SCRATCH_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created within this block on exit.

    DataFrames backed by those folders must not be used after the block.
    """
    token = _SCOPED_SCRATCH_FOLDERS.set(created_folders := [])
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDERS.reset(token)
        for folder in created_folders:
            remove_own_folder(spark, folder)


def write_table(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Overwrite one Parquet table and read it back, leaving the rest of ``folder`` unchanged."""
    path = f"{folder}/{table}"
    df.write.parquet(path, mode="overwrite", compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to scratch storage and reading it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics.
    """
    return write_table(df, create_scratch_folder(df.sparkSession, "step"), "rows")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
    )
