"""Helpers for joining decisions computed on narrow rows back to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count_if, isnull, struct, xxhash64

from tillhouse.operators.joins import (
    broadcast_if_small,
    join_on,
    join_salted,
    estimate_size_bytes,
    salt_bitmask,
)
from tillhouse.sources.scratch import materialize

# Broadcast up to this size to avoid shuffling the texts. Above it, they are shuffled once.
BROADCAST_BYTES = 64 * 2**20


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64("text").alias("text_hash")


def dedup_sort_key(*order_by: Column) -> Column:
    """Build a sort key that orders duplicates by ``order_by``, then ascending ID, nulls last."""
    return struct(*order_by, isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")


def apply_dedup_decisions(
    documents: DataFrame,
    decisions: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``documents`` marked ``kept`` in ``decisions``, preserving all columns.

    Rows with the same ID and text are deduplicated to one. Only keys with rows to drop are joined,
    and the texts are not shuffled for the join if those keys are small enough to broadcast.
    """
    keys_to_filter = (
        decisions.groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(count_if("kept").alias("n_kept"))
        .filter("n_kept != 1")
    )
    keys_to_filter = materialize(keys_to_filter)
    join_key = struct(
        col(id_column).alias("doc_id"), xxhash64(text_column).alias("text_hash")
    )
    keyed_df = documents.select(struct("*").alias("row"), join_key.alias("key"))

    def join_with_keys(keys: DataFrame, how: str) -> DataFrame:
        return keyed_df.join(
            broadcast_if_small(keys.select("key"), broadcast_bytes), "key", how
        )

    deduped_df = join_with_keys(keys_to_filter, "anti")
    duplicate_keys = keys_to_filter.filter("n_kept > 1")
    if not duplicate_keys.isEmpty():
        deduped_df = deduped_df.unionByName(
            join_with_keys(duplicate_keys, "semi").dropDuplicates(["key"])
        )
    return deduped_df.select("row.*")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    salt_by: Column | str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left join to a lookup table with unique keys.

    Uses a broadcast join if the table's estimated size allows, and a salted join otherwise.
    """
    if estimate_size_bytes(lookup_df) <= broadcast_bytes:
        return join_on(df, broadcast(lookup_df), join_keys, "left")
    return join_lookup_salted(df, lookup_df, join_keys, salt_by)


def join_lookup_salted(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], salt_by: Column | str
) -> DataFrame:
    """Left join to a lookup table with unique keys, salting to handle key skew in ``df``."""
    salt_masks = df.groupBy(*join_keys).agg(salt_bitmask(salt_by))
    return join_salted(
        df, join_on(salt_masks, lookup_df, join_keys, "left"), join_keys, salt_by
    )
