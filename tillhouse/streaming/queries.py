"""Entry points that run each streaming job on all available files in an export folder.

Calling again with the same ``target`` processes only the files added since the previous run.
They form a single micro-batch unless ``bytes_per_batch`` limits the batch size.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.layers import open_layers
from tillhouse.sources.exports import stream_export, stream_landing_files
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.streaming.files import FileIngestJob
from tillhouse.streaming.items import CleanItemsJob, SellerQualityJob
from tillhouse.streaming.orders import DailyOrdersJob, OrderStateJob
from tillhouse.streaming.sales import STREAMED_TABLES, FactSalesJob


def stream_file_ingest(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Load landed CSV files into their raw tables, and return the ledger of all files."""
    job = FileIngestJob(spark, target or create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_landing_files(spark, folder, bytes_per_batch))


def stream_clean_order_items(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the clean order items table, deduplicating across batches."""
    job = CleanItemsJob(spark, target or create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_export(spark, folder, "order_items", bytes_per_batch))


def stream_seller_quality(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Count incoming item rows and data quality failures per seller."""
    products = open_layers(spark, folder).untranslated["products"]
    job = SellerQualityJob(
        spark, target or create_scratch_folder(spark, "stream"), products
    )
    return job.catch_up(stream_export(spark, folder, "order_items", bytes_per_batch))


def stream_daily_orders(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Count placed, delivered, canceled and on-time orders per purchase day."""
    job = DailyOrdersJob(spark, target or create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_export(spark, folder, "orders", bytes_per_batch))


def stream_order_state(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Track each order's latest status, and flag the orders that have stalled."""
    job = OrderStateJob(spark, target or create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_export(spark, folder, "order_updates", bytes_per_batch))


def stream_fact_sales(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the sales fact table from orders, items and payments that arrive in any order."""
    clean_tables = open_layers(spark, folder).untranslated
    target = target or create_scratch_folder(spark, "stream")
    job = FactSalesJob(
        spark, target, clean_tables["products"], clean_tables["customers"]
    )
    streams = (
        stream_export(spark, folder, table, bytes_per_batch)
        for table in STREAMED_TABLES
    )
    return job.catch_up(*streams)
