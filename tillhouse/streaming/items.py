"""Streaming jobs for raw order items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tillhouse.functions.cells import is_non_empty, is_number, to_amount
from tillhouse.operators.joins import join_on
from tillhouse.plans.cleaning import CLEANING_RULES, get_first_row_per_key
from tillhouse.schemas import CLEAN_TABLES, ITEM_KEY, SOURCE_ROW_COLUMN
from tillhouse.session import persisted
from tillhouse.streaming.job import StatefulJob, StreamJob

_COUNT_COLUMNS = (
    "n_rows",
    "n_missing",
    "n_unreadable",
    "n_negative",
    "n_unknown_product",
)


class CleanItemsJob(StatefulJob):
    """Cleans and deduplicates items with the batch job's aggregation, retaining ``source_row``."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        columns = {**CLEAN_TABLES["order_items"], SOURCE_ROW_COLUMN: "bigint"}
        self.result = self.table("order_items", columns, ITEM_KEY)

    def plan(self, raw_items: DataFrame) -> DataFrame:
        return get_first_row_per_key(raw_items, "order_items")


class SellerQualityJob(StreamJob):
    """Counts each seller's raw item rows and how many fail each data quality check."""

    def __init__(self, spark: SparkSession, target: str, products: DataFrame):
        super().__init__(spark, target)
        self.products = self.known_keys(products, "product_id")
        columns = {"seller_id": "string", **dict.fromkeys(_COUNT_COLUMNS, "bigint")}
        self.counts = self.table("seller_quality", columns, ["seller_id"])

    def plan(self, raw_items: DataFrame) -> DataFrame:
        price = col("price")
        freight = col("freight_value")
        return raw_items.select(
            "seller_id",
            "product_id",
            (~CLEANING_RULES["order_items"].is_complete()).alias("is_missing"),
            (_is_unreadable(price) | _is_unreadable(freight)).alias("is_unreadable"),
            ((to_amount(price) < 0) | (to_amount(freight) < 0)).alias("is_negative"),
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to one row per seller and product so that hot keys don't skew the join.
        seller_product_counts = batch_df.groupBy("seller_id", "product_id").agg(
            count("*").alias("n_rows"),
            count_if("is_missing").alias("n_missing"),
            count_if("is_unreadable").alias("n_unreadable"),
            count_if("is_negative").alias("n_negative"),
        )
        n_unknown = when(col("is_known"), 0).otherwise(col("n_rows"))
        with persisted(seller_product_counts):
            known_products = self.products.lookup(
                seller_product_counts.select("product_id").distinct()
            )
            known_products = known_products.withColumn("is_known", lit(True))
            joined_df = join_on(
                seller_product_counts, known_products, "product_id", "left"
            )
            self.counts.add(
                joined_df.withColumn("n_unknown_product", n_unknown), batch_id
            )

    def read(self) -> DataFrame:
        return self.counts.read()


def _is_unreadable(amount: Column) -> Column:
    return is_non_empty(amount) & ~is_number(amount)
