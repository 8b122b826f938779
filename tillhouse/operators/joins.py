"""Skew-tolerant equi-joins that distribute hot keys across tasks."""

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Size limit for explicit broadcasts, and the estimated per-row overhead on top of its string size.
BROADCAST_LIMIT_BYTES = 256 * 2**20
_ROW_OVERHEAD_BYTES = 64

# Salts per hot key (also the child count above which a key is hot), and the most hot keys to salt.
_CHILD_SALTS, _CROWDED_KEYS = 256, 256

_SALT, _SALTS = "_salt", "_salts"
_SALT_BIT_MASKS_SQL = f"array({', '.join(f'1L << {bit}' for bit in range(64))})"


def join_on(
    left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the join key from ``left``.

    Use this wherever ``left`` may be skewed on the key. ``how`` is ``inner``, ``left``,
    ``semi`` or ``anti``.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly
    from the join's own shuffle. An input that was just grouped or joined on the same key is not
    reshuffled, so the entire hot key silently ends up in one task. The extra hash condition does
    not change the result, but forces a partitioning that no upstream step has. No join hint is
    set, so Spark can still broadcast a side that it finds to be small.
    """
    key_cols = [key] if isinstance(key, str) else list(key)
    for name in key_cols:
        if dict(left.dtypes)[name] != dict(right.dtypes)[name]:
            raise TypeError(f"the join key {name} has a different type on each side")
    right_aliases = {name: f"_right_{name}" for name in key_cols}
    hash_seed = lit(crc32(" ".join([how, *right.columns]).encode()))
    condition = [
        xxhash64(hash_seed, *key_cols) == xxhash64(hash_seed, *right_aliases.values()),
        *(col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()),
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salt_bitmask(salt_by: Column | str) -> Column:
    """Aggregate the salts of a group's rows into a bitmask for ``join_salted``."""
    return bit_or(_salt(salt_by)).alias(_SALTS)


def merge_salt_bitmasks() -> Column:
    """Return an aggregate that rolls ``salt_bitmask`` values up to a coarser grouping."""
    return bit_or(_SALTS).alias(_SALTS)


def join_salted(
    df: DataFrame, aggregates: DataFrame, key: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Join ``df`` back to its per-group aggregates, using up to 64 salts per group.

    ``aggregates`` must be computed from ``df`` with ``salt_bitmask(salt_by)``. Each aggregate row
    is replicated only for the salts present in its group, so small groups add little overhead.
    This also distributes rows that compress too well to be detected as skewed; AQE splits
    partitions further where needed.
    """
    bitmask, salt = col(_SALTS), col(_SALT)
    candidate_salts = when(bit_count(bitmask) == 1, array(bitmask)).otherwise(
        expr(_SALT_BIT_MASKS_SQL)
    )
    replicated = aggregates.withColumn(_SALT, explode(candidate_salts)).filter(
        bitmask.bitwiseAND(salt) != 0
    )
    salted = df.withColumn(_SALT, _salt(salt_by))
    return join_on(salted, replicated.drop(_SALTS), [*key, _SALT]).drop(_SALT)


def left_join_skewed(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join one-to-many, returning a row per child and a null-padded row per unmatched parent.

    Spark cannot split skewed partitions on the right side of a left join, so children of the
    hottest keys are salted and their parents replicated for each salt. Any other key holds under
    0.4% of the children. The salt is a hash of all columns, so include a column that
    distinguishes otherwise identical children.
    """
    key_hash = xxhash64(key)
    row_hash = xxhash64(*children.columns)
    # Reading the same columns here as in the join lets Spark compute the children only once.
    hot_key_hashes = (
        children.groupBy(key_hash.alias("key"))
        .agg(count("*").alias("n"), F.max(row_hash).alias("tie"))
        .filter(col("n") > _CHILD_SALTS)
        .orderBy(desc("n"), "tie", "key")
        .limit(_CROWDED_KEYS)
        .agg(collect_list("key"))
        .scalar()
    )
    n_salts = (
        when(array_contains(hot_key_hashes, key_hash), _CHILD_SALTS)
        .otherwise(1)
        .cast("long")
    )
    replicated = parents.withColumn(_SALTS, n_salts).withColumn(
        _SALT, explode(sequence(lit(0), col(_SALTS) - 1))
    )
    salted = children.withColumns(
        {_SALT: pmod(row_hash, n_salts), "_is_child": lit(True)}
    )
    joined = join_on(replicated, salted, [key, _SALT], "left")
    return joined.filter(col("_is_child") | (col(_SALTS) == 1)).drop(
        _SALT, _SALTS, "_is_child"
    )


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` fits in ``limit_bytes``; otherwise leave it to be shuffled."""
    return broadcast(df) if estimate_size_bytes(df) <= limit_bytes else df


def estimate_size_bytes(
    df: DataFrame, row_overhead_bytes: int = _ROW_OVERHEAD_BYTES
) -> int:
    """Estimate the memory needed to hold ``df`` on a single node."""
    string_cols = (col(name).cast("string") for name in df.columns)
    row_bytes = octet_length(concat_ws("", *string_cols)) + row_overhead_bytes
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _salt(salt_by: Column | str) -> Column:
    return get(expr(_SALT_BIT_MASKS_SQL), pmod(F.hash(salt_by), 64))
