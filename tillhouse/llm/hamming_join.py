"""Find all pairs of 64-bit fingerprints within a given Hamming distance using a trie self-join.

Nodes are traversed in pairs. The distance of a pair increases by one wherever its nodes take
different branches, and a pair that exceeds the maximum distance is pruned with its subtrees.

Spark traverses the top of the trie four bits at a time by joining node pairs to their children. It
continues until both nodes of a pair are small, so dense regions caused by near-duplicates are
simply split further. Tasks then traverse the rest of each candidate pair one bit at a time.
"""

from collections.abc import Iterator
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    conv,
    least,
    length,
    lit,
    lpad,
)

from tillhouse.llm.decisions import BROADCAST_BYTES
from tillhouse.llm.tasks import map_batches
from tillhouse.operators.joins import broadcast_if_small, join_on
from tillhouse.operators.reshape import union_all
from tillhouse.sources.scratch import materialize

BITS = 64

_STRIDE = 4
_MAX_PENDING_PAIRS = 2**15
_PAIRS_PER_TASK = 8


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, leaf_size: int = 2**16
) -> DataFrame:
    """Return each unordered pair ``a``, ``b`` of fingerprints within ``max_distance`` bits once.

    The values of ``fingerprint`` must be distinct. A task holds at most two nodes of ``leaf_size``
    fingerprints at a time. ``leaf_size`` affects the query plan but never the result.
    """
    spark = fingerprints.sparkSession
    levels, leaves = _build_trie(fingerprints.select("fingerprint"), leaf_size)
    pairs = levels[0].select(_parent().alias("a"), _parent().alias("b")).distinct()
    for nodes in levels:
        pairs = materialize(_expand_node_pairs(pairs, nodes, max_distance))

    n_tasks = max(
        spark.sparkContext.defaultParallelism, pairs.count() // _PAIRS_PER_TASK
    )
    for side in ("a", "b"):
        pairs = join_on(pairs, leaves.toDF(side, f"under_{side}"), side)

    def match_leaf_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for left, right in zip(batch["under_a"], batch["under_b"]):
                sides = (
                    side.values.to_numpy().view(np.uint64) for side in (left, right)
                )
                for a, b in find_close_pairs(*sides, max_distance):
                    yield {"a": a.view(np.int64), "b": b.view(np.int64)}

    return map_batches(
        pairs.repartition(n_tasks, "a", "b"), match_leaf_pairs, "a long, b long"
    )


class _Trie:
    """An implicit binary trie over a sorted array, where each node is an index range."""

    def __init__(self, values: np.ndarray):
        self.values = np.sort(values)
        self._ones_before: dict[int, np.ndarray] = {}

    def children(
        self, start: np.ndarray, stop: np.ndarray, depth: int
    ) -> tuple[tuple, tuple]:
        """Return the index ranges of the 0-bit and 1-bit children of the nodes at ``depth``."""
        if depth not in self._ones_before:
            bits = self.values >> np.uint64(BITS - 1 - depth) & np.uint64(1)
            self._ones_before[depth] = np.r_[0, np.cumsum(bits)].astype(np.int32)
        cumulative_ones = self._ones_before[depth]
        split = stop - (cumulative_ones.take(stop) - cumulative_ones.take(start))
        return (start, split), (split, stop)


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs within ``max_distance`` bits whose ``left`` value is the smaller one.

    Both inputs must be non-empty and free of duplicates. Node pairs are traversed depth first in
    batches of bounded size. Two single-value nodes are compared directly.
    """
    tries = _Trie(left), _Trie(right)
    pending = [(0, np.array([[0], [len(left)], [0], [len(right)], [0]], np.int32))]
    while pending:
        depth, pairs = pending.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = tries[0].values.take(pairs[0][is_leaf_pair])
        b = tries[1].values.take(pairs[2][is_leaf_pair])
        is_match = (a < b) & (np.bitwise_count(a ^ b) <= max_distance)
        if is_match.any():
            yield a[is_match], b[is_match]
        if is_leaf_pair.all():
            continue

        pairs = pairs.compress(~is_leaf_pair, axis=1)
        left_children = tries[0].children(pairs[0], pairs[1], depth)
        right_children = tries[1].children(pairs[2], pairs[3], depth)
        candidates = []
        for left_bit, right_bit in product((0, 1), repeat=2):
            distances = pairs[4] + (left_bit ^ right_bit)
            child_pairs = np.stack(
                [*left_children[left_bit], *right_children[right_bit], distances]
            )
            is_candidate = (
                (child_pairs[0] < child_pairs[1])
                & (child_pairs[2] < child_pairs[3])
                & (distances <= max_distance)
            )
            if left_bit > right_bit:
                # If this were the first differing bit, the left values would be the larger ones.
                is_candidate &= pairs[4] > 0
            candidates.append(child_pairs.compress(is_candidate, axis=1))
        child_pairs = np.concatenate(candidates, axis=1)
        for start in range(0, child_pairs.shape[1], _MAX_PENDING_PAIRS):
            pending.append(
                (depth + 1, child_pairs[:, start : start + _MAX_PENDING_PAIRS])
            )


def _build_trie(
    fingerprints: DataFrame, leaf_size: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the nodes of each level, keyed by hex prefix, and the fingerprints in each leaf."""
    hex_digits = lpad(F.hex("fingerprint"), BITS // _STRIDE, "0")
    levels = []
    leaf_rows = []
    remaining = fingerprints
    for prefix_length in count(1):
        rows = remaining.select(
            F.left(hex_digits, lit(prefix_length)).alias("node"), "fingerprint"
        )
        levels.append(materialize(rows.groupBy("node").count()))
        oversized_nodes = levels[-1].filter(col("count") > leaf_size).select("node")
        if prefix_length == BITS // _STRIDE or oversized_nodes.isEmpty():
            leaves = (
                union_all([*leaf_rows, rows])
                .groupBy("node")
                .agg(collect_list("fingerprint"))
            )
            return levels, materialize(leaves.toDF("node", "fingerprints"))
        oversized_nodes = broadcast_if_small(oversized_nodes, BROADCAST_BYTES)
        leaf_rows.append(join_on(rows, oversized_nodes, "node", "anti"))
        remaining = materialize(join_on(rows, oversized_nodes, "node", "semi"))


def _parent() -> Column:
    return F.left("node", length("node") - 1)


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Replace each non-leaf node with its children and keep the pairs within ``max_distance``."""
    for side in ("a", "b"):
        children = nodes.select(_parent().alias(side), "node")
        pairs = join_on(pairs, children, side, "left")
        pairs = pairs.withColumn(side, coalesce("node", side)).drop("node")
    min_length = least(length("a"), length("b"))

    def prefix_bits(side: str) -> Column:
        return conv(F.left(side, min_length), 16, -10).cast("long")

    distance = bit_count(prefix_bits("a").bitwiseXOR(prefix_bits("b")))
    return pairs.filter((col("a") <= col("b")) & (distance <= max_distance))
