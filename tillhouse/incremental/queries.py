"""Queries that incrementally load exports into an empty ``target`` and return the result."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.orders import purchase_day
from tillhouse.operators.dedup import keep_last
from tillhouse.plans.layers import open_layers
from tillhouse.schemas import SOURCE_ROW_COLUMN
from tillhouse.session import persisted
from tillhouse.sources.exports import read_export
from tillhouse.sources.scratch import materialize, create_scratch_folder, write_table
from tillhouse.sources.warehouse import Warehouse


def _split_into_batches(raw_df: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split an export into batches by contiguous ranges of source row numbers."""
    min_row, max_row = raw_df.agg(
        F.min(SOURCE_ROW_COLUMN), F.max(SOURCE_ROW_COLUMN)
    ).first()
    if min_row is not None:
        stride = (max_row - min_row) // n_batches + 1
        for start in range(min_row, max_row + 1, stride):
            yield raw_df.filter(
                col(SOURCE_ROW_COLUMN).between(start, min(start + stride - 1, max_row))
            )
