"""Connected components by randomised contraction.

In each iteration every vertex merges into the vertex with the lowest hash among itself and its
neighbours. Each iteration removes a constant fraction of the vertices regardless of topology, so
even a long chain converges in O(log n) iterations. No step collects a vertex's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tillhouse.operators.joins import join_on
from tillhouse.operators.reshape import explode_structs, named_struct
from tillhouse.sources.scratch import materialize, create_scratch_folder, write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign an opaque ``component`` label to each ``vertex`` of undirected edges (``a``, ``b``)."""
    # Alternate between two scratch tables, so each iteration's edges are overwritten two later.
    scratch_dir = create_scratch_folder(edges.sparkSession, "edges")
    edges = write_table(edges.select("a", "b"), scratch_dir, "0")
    merge_history = []
    while not merge_history or not edges.isEmpty():
        merges = materialize(_select_merge_targets(edges, seed=len(merge_history)))
        merge_history.append(merges)
        edges = write_table(
            _contract_edges(edges, merges), scratch_dir, str(len(merge_history) % 2)
        )

    # Label each component with its final vertex and the iteration that contracted its last edge.
    labels = None
    for iteration, merges in reversed(list(enumerate(merge_history))):
        label = named_struct(last_pass=iteration, last_vertex=col("target"))
        if labels is not None:
            merges = join_on(
                merges, labels.withColumnRenamed("vertex", "target"), "target", "left"
            )
            label = coalesce("component", label)
        labels = merges.select("vertex", label.alias("component"))
    return labels


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (col("a"), col("b"))
    candidates = edges.select(
        explode_structs(
            named_struct(vertex=v, target=t) for v in endpoints for t in endpoints
        )
    )
    priority = struct(xxhash64("target", lit(seed)), "target")
    return candidates.groupBy("vertex").agg(F.min(priority)["target"].alias("target"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_on(edges, merges.toDF(endpoint, f"new_{endpoint}"), endpoint)
    return (
        edges.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
