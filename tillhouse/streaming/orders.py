"""Streaming jobs for raw orders and order updates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from tillhouse.functions import orders as order
from tillhouse.incremental.orders import recency, valid_updates
from tillhouse.plans.cleaning import first_row_priority, parse_complete_rows
from tillhouse.schemas import SOURCE_ROW_COLUMN
from tillhouse.streaming.job import StatefulJob, StreamJob

# An open order is stalled if its last update lags the stream's latest event time by more than this.
STALL_THRESHOLD = timedelta(hours=168)

_DAILY_COUNT_COLUMN_TYPES = dict.fromkeys(
    ("n_orders", "n_delivered", "n_canceled", "n_on_time"), "bigint"
)


class DailyOrdersJob(StreamJob):
    """Counts placed, delivered, canceled and on-time orders per purchase day.

    Each order's contribution to the counts is stored. When a row with a lower ``source_row``
    arrives, the old contribution is retracted, even from another day, and the new one is added.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        daily_columns = {"date_id": "date", **_DAILY_COUNT_COLUMN_TYPES}
        contribution_columns = {
            "order_id": "string",
            SOURCE_ROW_COLUMN: "bigint",
            **daily_columns,
        }
        self.contributions = self.table(
            "contributions", contribution_columns, ["order_id"]
        )
        self.days = self.table("daily_orders", daily_columns, ["date_id"])

    def plan(self, raw_orders: DataFrame) -> DataFrame:
        flags = (
            lit(True),
            order.is_delivered(),
            order.is_canceled(),
            order.is_known_on_time(),
        )
        return parse_complete_rows(raw_orders, "orders").select(
            "order_id",
            SOURCE_ROW_COLUMN,
            order.purchase_day().alias("date_id"),
            *(
                flag.cast("bigint").alias(name)
                for name, flag in zip(_DAILY_COUNT_COLUMN_TYPES, flags)
            ),
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = self.contributions.merge(batch_df, first_row_priority(), batch_id)
        replaced_df = self.contributions.lookup(
            upserted_df.select("order_id"), before=batch_id
        )
        retractions = replaced_df.withColumns(
            {name: -col(name) for name in _DAILY_COUNT_COLUMN_TYPES}
        )
        self.days.add(
            upserted_df.unionByName(retractions).dropna(subset="date_id"), batch_id
        )

    def read(self) -> DataFrame:
        return self.days.read().filter(col("n_orders") > 0)


class OrderStateJob(StatefulJob):
    """Tracks each order's latest status, first and last update times, and whether it is stalled."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        columns = {
            "order_id": "string",
            "order_status": "string",
            "first_update": "timestamp_ntz",
            "last_update": "timestamp_ntz",
            "n_versions": "bigint",
        }
        self.result = self.table("order_states", columns, ["order_id"])

    def plan(self, raw_updates: DataFrame) -> DataFrame:
        updates = valid_updates(raw_updates).select(
            "order_id", "updated_at", SOURCE_ROW_COLUMN, "order_status"
        )
        # Streaming doesn't support distinct counts. Instead, union in one flagged copy of each
        # version and count the flags, so an order's aggregation state stays one fixed-size row.
        new_versions = updates.dropDuplicates(["order_id", "updated_at"])
        return (
            updates.unionByName(
                new_versions.withColumn("is_new", lit(True)), allowMissingColumns=True
            )
            .groupBy("order_id")
            .agg(
                max_by("order_status", recency()).alias("order_status"),
                F.min("updated_at").alias("first_update"),
                F.max("updated_at").alias("last_update"),
                count("is_new").alias("n_versions"),
            )
        )

    def read(self) -> DataFrame:
        """Read order states, deriving ``is_stalled`` here since orders stall without an update."""
        states = self.result.read()
        stall_cutoff = states.agg(F.max("last_update")).scalar() - lit(STALL_THRESHOLD)
        is_open = ~order.is_delivered() & ~order.is_canceled()
        return states.withColumn(
            "is_stalled", is_open & (col("last_update") < stall_cutoff)
        )
