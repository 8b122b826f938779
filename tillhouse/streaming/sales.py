"""Build the sales fact table from separate streams of orders, items and payments."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillhouse.operators.changes import CHANGE, DELETE, changes_between
from tillhouse.operators.reshape import union_all
from tillhouse.plans.cleaning import (
    CLEANING_RULES,
    first_row_priority,
    parse_complete_rows,
)
from tillhouse.plans.fact import fact_sales_of_stored
from tillhouse.schemas import CLEAN_TABLES, FACT_COLUMNS, ITEM_KEY, SOURCE_ROW_COLUMN
from tillhouse.session import run_in_parallel, persisted
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.job import StreamJob

STREAMED_TABLES = ("orders", "order_items", "order_payments")


class FactSalesJob(StreamJob):
    """Updates the sales fact table whenever new data arrives for an order.

    Stream-stream joins are append-only, but a late item or payment changes all rows of its order.
    The three inputs are therefore stored as clean tables, which buffer unmatched rows. Each
    micro-batch recomputes the affected orders with the batch job's plan and writes the changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        products: DataFrame,
        customers: DataFrame,
    ):
        super().__init__(spark, target)
        self.products = self.known_keys(products, "product_id")
        self.customers = self.known_keys(customers, "customer_id")
        self.inputs = {
            name: self.table(
                name,
                {**CLEAN_TABLES[name], SOURCE_ROW_COLUMN: "bigint"},
                CLEANING_RULES[name].key,
            )
            for name in STREAMED_TABLES
        }
        self.fact = self.table("fact_sales", FACT_COLUMNS, ITEM_KEY)

    def plan(
        self, orders: DataFrame, items: DataFrame, payments: DataFrame
    ) -> DataFrame:
        """Union the input streams, with one struct column each, so that they share a checkpoint."""
        tagged_streams = (
            parse_complete_rows(raw_df, name).select(struct("*").alias(name))
            for name, raw_df in zip(STREAMED_TABLES, (orders, items, payments))
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            tagged_streams,
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The first batch, usually the whole backlog, needs no lookups as there is no earlier data.
        is_first_batch = all(
            table.starts_at(batch_id) for table in self.inputs.values()
        )

        def merge_input(name: str) -> DataFrame:
            input_df = batch_df.filter(col(name).isNotNull()).select(f"{name}.*")
            return self.inputs[name].merge(input_df, first_row_priority(), batch_id)

        def get_affected_rows(name: str) -> DataFrame:
            if is_first_batch:
                return merged_inputs[name].drop(SOURCE_ROW_COLUMN)
            return materialize(
                self.inputs[name].lookup(affected_order_ids).drop(SOURCE_ROW_COLUMN)
            )

        def lookup_keys(key_table: KeyedTable, df: DataFrame) -> DataFrame:
            return (
                key_table.read()
                if is_first_batch
                else key_table.lookup(df.select(*key_table.key).distinct())
            )

        with persisted(batch_df):
            merged_inputs = run_in_parallel(self.spark, merge_input, self.inputs)
        affected_order_ids = union_all(
            df.select("order_id") for df in merged_inputs.values()
        ).distinct()
        with persisted(affected_order_ids):
            affected_inputs = run_in_parallel(
                self.spark, get_affected_rows, self.inputs
            )
            products = lookup_keys(self.products, affected_inputs["order_items"])
            customers = lookup_keys(self.customers, affected_inputs["orders"])
            rebuilt_fact = fact_sales_of_stored(
                {**affected_inputs, "products": products, "customers": customers}
            )
            changes = changes_between(
                self.fact.lookup(affected_order_ids, batch_id), rebuilt_fact, ITEM_KEY
            )
            self.fact.write(changes, batch_id, deleted=col(CHANGE) == DELETE)

    def read(self) -> DataFrame:
        return self.fact.read()
