"""Connected components, both distributed over an edge DataFrame and in memory within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.shuffles import lookup, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from ``(node, root)`` edges that point to the smaller node.

    Returns one row per node, except the smallest node of each component, which is the ``root`` of
    the others. In each iteration a node keeps the edge to its smallest neighbour and reattaches its
    other edges to that neighbour. Pointer jumping then halves the length of long paths.
    """
    edges = materialize(edges.distinct(), "links")
    while True:
        min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
        is_reattached = F.col("root") != F.col("least")
        hooked_edges = edges.join(min_roots, "node").select(
            F.when(is_reattached, F.col("root")).otherwise(F.col("node")).alias("node"),
            F.col("least").alias("root"),
            is_reattached.alias("moved"),
        )
        # Deduplicate to avoid skew: many nodes may emit the same edge, and duplicates share a salt.
        hooked_edges = hooked_edges.distinct()
        with_grandparents = lookup(
            hooked_edges, min_roots.withColumnRenamed("node", "root"), "root"
        )
        has_changed = F.bool_or(F.col("moved") | F.col("least").isNotNull()).alias(
            "moved"
        )
        compressed_edges = with_grandparents.groupBy(
            "node", F.coalesce("least", "root").alias("root")
        ).agg(has_changed)
        compressed_edges = materialize(compressed_edges, "links")
        edges = compressed_edges.drop("moved")
        if not compressed_edges.filter("moved").count():
            return edges


def find_local_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Map each node in ``0 .. n_nodes - 1`` to the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
