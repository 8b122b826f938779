"""Compute the sales report metrics directly from five CSV exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.jobs.ingest import DEFAULT_MANIFEST, log_row_counts, read_delivery
from tillhouse.report.figures import (
    METRIC_INPUT_COLUMNS,
    compute_all_metrics,
    as_metrics,
)
from tillhouse.report.strict_times import require_parseable_timestamps, unreadable_times
from tillhouse.report.wide_fact import REPORT_INPUTS, build_weighted_items
from tillhouse.schemas import SOURCE_ROW_COLUMN, RAW
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import materialize


def build_sales_report(
    spark: SparkSession,
    csv_folder: str,
    manifest: Mapping[str, str] = DEFAULT_MANIFEST,
    strict: bool = True,
) -> DataFrame:
    """Return KPIs, quality findings and price statistics as (``metric``, ``value``) rows.

    Quality findings never fail the report, but an unparseable actual or estimated delivery
    timestamp raises ``UnreadableTimeError``. With ``strict=False``, the report instead contains
    only the ``unreadable_times`` row.
    """
    source_tables = read_delivery(spark, csv_folder, manifest, REPORT_INPUTS)

    def materialize_input(table: str) -> DataFrame:
        return materialize(
            source_tables[table].select(SOURCE_ROW_COLUMN, *REPORT_INPUTS[table])
        )

    raw = run_in_parallel(spark, materialize_input, source_tables)
    log_row_counts(RAW, raw)
    blocking_errors_df = materialize(unreadable_times(raw).filter("blocking"))
    if strict:
        require_parseable_timestamps(blocking_errors_df)
    report_df = as_metrics(blocking_errors_df.agg(count("*").alias("unreadable_times")))
    if not blocking_errors_df.isEmpty():
        return report_df
    return report_df.unionByName(
        compute_all_metrics(
            materialize(build_weighted_items(raw).select(*METRIC_INPUT_COLUMNS))
        )
    )
