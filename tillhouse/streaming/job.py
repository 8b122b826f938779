"""Base classes for streaming jobs with a target folder, checkpoint and idempotent batch handler."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import unless_set
from tillhouse.sources.keyed_table import BUCKET_BYTES, KeyedTable
from tillhouse.sources.scratch import create_scratch_folder, scratch_scope

# State is never evicted, so keep it off-heap in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``target``, on shared storage.

    Restarting with the same target resumes from the checkpoint. Spark then replays the in-flight
    batch, so ``store_batch`` must be idempotent.
    """

    output_mode = "append"
    bucket_bytes = BUCKET_BYTES

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target
        self._tables: list[KeyedTable] = []

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store_batch``."""

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute") or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with unless_set(self.spark, STATE_SETTINGS):
            return (
                self.plan(*streams)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.target}/checkpoint")
                .trigger(**trigger)
                .foreachBatch(self._run_batch)
                .start()
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def table(
        self, name: str, columns: Mapping[str, str], key: Sequence[str]
    ) -> KeyedTable:
        """Define a keyed table under ``target`` and track it for cleanup after each batch."""
        table = KeyedTable(
            self.spark, f"{self.target}/{name}", columns, key, self.bucket_bytes
        )
        self._tables.append(table)
        return table

    def known_keys(self, df: DataFrame, key: str) -> KeyedTable:
        """Write a static DataFrame's distinct keys to a lookup table reused by every batch."""
        folder = create_scratch_folder(self.spark, "keys")
        table = KeyedTable(
            self.spark, folder, {key: "string"}, [key], self.bucket_bytes
        )
        table.write(df.select(key).distinct(), version=0)
        return table

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store_batch(batch_df, batch_id)
        for table in self._tables:
            table.release_superseded()


class StatefulJob(StreamJob):
    """A streaming aggregation whose updates are upserted into a keyed table.

    The state store holds one row per key, so a batch's cost scales with the keys it updates.
    """

    output_mode = "update"
    result: KeyedTable

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.result.has_version(batch_id):
            # The batch is already written, but it must still be evaluated to advance the state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.result.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.result.read()
