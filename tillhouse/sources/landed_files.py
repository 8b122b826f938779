"""Parse small CSV files stored as rows of a landing table, each with its own header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    posexplode,
    size,
    transform,
    when,
)

from tillhouse.functions.cells import null_if_missing
from tillhouse.functions.csv_text import split_cells, split_records, unquote
from tillhouse.schemas import EXPORT_COLUMNS, LANDING_FILES_SCHEMA

LOADED = "loaded"
REJECTED = "rejected"
IGNORED = "ignored"


def parse_landed_files(landed_df: DataFrame) -> DataFrame:
    """Add each file's parsed ``records`` (header first) and its ``status``, without a shuffle.

    Files from unknown feeds are ignored. If a record has more fields than the header, the entire
    file is rejected and ``overlong_record`` holds the index of the first such record.
    """
    is_known_feed = col("feed").isin(*EXPORT_COLUMNS)
    records = when(is_known_feed, transform(split_records(col("content")), split_cells))
    has_extra_fields = transform(
        "records", lambda fields: size(fields) > size(get("records", 0))
    )
    status = when(col("overlong_record") > 0, REJECTED).when(is_known_feed, LOADED)
    return (
        landed_df.withColumn("records", records)
        .withColumn("overlong_record", array_position(has_extra_fields, True) - 1)
        .withColumn("status", status.otherwise(IGNORED))
    )


def extract_feed_records(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return records from a feed's loaded files: ``file_id``, ``record_no`` and the feed's columns."""
    columns = EXPORT_COLUMNS[feed]
    header = transform(get("records", 0), unquote)
    column_indices = array(
        *(array_position(header, name).cast("int") - 1 for name in columns)
    )
    records_df = (
        parsed_df.filter((col("feed") == feed) & (col("status") == LOADED))
        .withColumn("places", column_indices)
        .select("file_id", "places", posexplode("records").alias("record_no", "cells"))
        .filter(col("record_no") > 0)
    )
    fields = [
        null_if_missing(unquote(get("cells", col("places")[index]))).alias(name)
        for index, name in enumerate(columns)
    ]
    return records_df.select("file_id", col("record_no").cast("bigint"), *fields)


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return each rejected file unchanged, with the index of its first record with extra fields."""
    return parsed_df.filter(col("status") == REJECTED).select(
        *LANDING_FILES_SCHEMA, "overlong_record"
    )
