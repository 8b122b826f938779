"""Deduplicate to one row per key, selected by rank.

``keep_first`` and ``keep_last`` use aggregates rather than window functions. Partial aggregation
removes duplicates before the shuffle, they support streaming, and Catalyst prunes unused columns:
selecting only the keys costs the same as a plain ``distinct``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, max_by, min_by, xxhash64

from tillhouse.operators.joins import BROADCAST_LIMIT_BYTES, estimate_size_bytes
from tillhouse.sources.scratch import materialize

_KEY_HASH_COLUMN = "_key_hash"


def keep_first(rows: DataFrame, key: Sequence[str], rank: Column | str) -> DataFrame:
    """Return the row with the lowest rank for each key. Null keys are treated as equal.

    The rank must be non-null, and distinct rows with the same key must have different ranks.
    """
    return _deduplicate_by_rank(rows, key, rank, min_by)


def keep_last(rows: DataFrame, key: Sequence[str], rank: Column | str) -> DataFrame:
    """Return the row with the highest rank for each key. See ``keep_first`` for constraints."""
    return _deduplicate_by_rank(rows, key, rank, max_by)


def keep_first_stored(
    rows: DataFrame,
    key: Sequence[str],
    rank: Column | str,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Deduplicate like ``keep_first``, but shuffle only the rows with duplicate keys.

    Use this for input that is cheap to rescan. A first pass counts key hashes. Rows with a unique
    hash have a unique key and skip the shuffle. The rest are deduplicated on the actual key, so
    hash collisions do not affect the result. Falls back to ``keep_first`` on all rows if there
    are too many duplicate hashes to broadcast.
    """
    key_hash = xxhash64(*key)
    hash_counts = rows.groupBy(key_hash.alias(_KEY_HASH_COLUMN)).count()
    duplicate_hashes = materialize(
        hash_counts.filter(col("count") > 1).select(_KEY_HASH_COLUMN)
    )
    if estimate_size_bytes(duplicate_hashes) > limit_bytes:
        return keep_first(rows, key, rank)
    hash_matches = key_hash == col(_KEY_HASH_COLUMN)
    unique_rows, candidates = (
        rows.join(broadcast(duplicate_hashes), hash_matches, how)
        for how in ("anti", "semi")
    )
    return unique_rows.unionByName(keep_first(candidates, key, rank))


def _deduplicate_by_rank(
    rows: DataFrame,
    key: Sequence[str],
    rank: Column | str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    agg_exprs = [
        agg_func(name, rank).alias(name) for name in rows.columns if name not in key
    ]
    return rows.groupBy(*key).agg(*agg_exprs).select(*rows.columns)
