"""Find member pairs that share at least two groups, without enumerating all pairs per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import join_on, join_salted, salt_bitmask
from tillhouse.sources.scratch import materialize

# Approximate number of members per block in a group's self-join. Each block is a separate join key.
BLOCK_SIZE = 128


def find_cooccurring_pairs(
    memberships: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return member pairs ``a`` < ``b`` whose shared group count, ``n_shared``, is at least 2.

    The input must contain distinct (``group``, ``member``) rows.

    This is an exact set-similarity join with a prefix filter. With groups ranked by size, two
    members that share two groups must share one that is not the largest for either, so each
    member's largest group is excluded from candidate generation. A very large group therefore
    only pairs members that also belong to a larger one. One lookup per pair then adds the
    excluded group back to the count.
    """
    prefixes = _build_prefix_index(memberships)
    group_sizes = prefixes.groupBy("group").agg(
        count("*").alias("size"), salt_bitmask("member")
    )
    block_counts = group_sizes.withColumn("n_blocks", ceil(col("size") / block_size))
    candidates = join_salted(
        prefixes, block_counts.filter(col("size") > 1), ["group"], "member"
    )
    ranked_member = struct("largest", "member")
    replicated = candidates.select(
        "group",
        explode(sequence(lit(1), "n_blocks")).alias("block"),
        ranked_member.alias("x"),
    )
    partitioned = candidates.select(
        "group",
        (pmod(xxhash64("member"), "n_blocks") + 1).alias("block"),
        ranked_member.alias("y"),
    )
    # Force a sort-merge join to spread the blocks across all tasks, even if one side could be
    # broadcast. Of a pair's two largest groups, only the smaller (x's) can contain both members.
    pairs = (
        replicated.join(partitioned.hint("merge"), ["group", "block"])
        .filter(col("x") < col("y"))
        .groupBy(col("x.member").alias("partner"), "x.largest.group", "y.member")
        .count()
    )
    membership_lookup = memberships.select("group", "member", lit(1).alias("sat_out"))
    return (
        join_on(pairs, membership_lookup, ["group", "member"], "left")
        .select(
            least("member", "partner").alias("a"),
            greatest("member", "partner").alias("b"),
            (col("count") + coalesce("sat_out", lit(0))).alias("n_shared"),
        )
        .filter(col("n_shared") > 1)
    )


def find_spanning_edges(memberships: DataFrame) -> DataFrame:
    """Return a subset of ``find_cooccurring_pairs`` edges (``a``, ``b``) with the same connectivity.

    Two members and two shared groups form a 4-cycle. Each cycle is found from its highest-degree
    vertex, so a row's join fan-out is bounded by the degree of its lower-degree endpoint. If that
    vertex is a group, the members it shares with another group are linked to one hub member
    instead of pairwise. Two very large groups with the same members therefore take linear work.
    """
    group_sizes = memberships.groupBy("group").agg(count("*").alias("group_rows"))
    member_degrees = memberships.groupBy("member").agg(count("*").alias("member_rows"))
    edges = join_on(memberships, group_sizes.filter(col("group_rows") > 1), "group")
    edges = materialize(
        join_on(edges, member_degrees.filter(col("member_rows") > 1), "member")
    )
    starts_at_member = col("member_rows") >= col("group_rows")

    def find_two_hop_paths(end_col: str, via_col: str, is_start: Column) -> DataFrame:
        """Return paths from a start vertex ``top`` via ``via_col`` to a lower-ranked ``end_col``."""
        rank = struct(f"{end_col}_rows", end_col)
        first_hops = edges.filter(is_start).select(via_col, rank.alias("top"))
        paths = join_on(edges, first_hops, via_col).filter(rank < col("top"))
        return paths.select(col("top")[end_col].alias("top"), via_col, end_col)

    member_pairs = (
        find_two_hop_paths("member", "group", starts_at_member)
        .groupBy("top", "member")
        .count()
    )
    overlaps = find_two_hop_paths("group", "member", ~starts_at_member)
    hubs = overlaps.groupBy("top", "group").agg(
        F.min("member").alias("hub"), count("*").alias("n")
    )
    hub_pairs = join_on(overlaps, hubs.filter(col("n") > 1), ["top", "group"])
    return (
        member_pairs.filter(col("count") > 1)
        .select("top", "member")
        .union(hub_pairs.filter(col("hub") != col("member")).select("hub", "member"))
        .toDF("a", "b")
    )


def _build_prefix_index(memberships: DataFrame) -> DataFrame:
    """Return each member's non-singleton groups except its largest, which goes in ``largest``."""
    group_sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    group_sizes = materialize(group_sizes.filter(col("size") > 1))
    rank = struct("size", "group")
    ranked = join_on(memberships, group_sizes, "group")
    largest_groups = ranked.groupBy("member").agg(F.max(rank).alias("largest"))
    prefixes = join_on(ranked, largest_groups, "member").filter(rank < col("largest"))
    return materialize(prefixes.select("group", "member", "largest"))
