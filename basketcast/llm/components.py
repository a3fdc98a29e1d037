"""Connected components for in-memory edge lists and distributed graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from basketcast.operators.lookup import join_lookup
from basketcast.workspace import materialize


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union node pairs. `roots` and the result map each node to its component's smallest node."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes are omitted.

    The input edges use the same two columns and are rewired by alternating large-star and
    small-star steps (Kiveris et al., SoCC 2014). The edge count never grows, a chain converges in a
    logarithmic number of steps, and the edges of high-degree nodes are distributed across tasks.
    """
    edges = edges.filter("node != root")
    edges = edges.selectExpr(
        "greatest(node, root) as node", "least(node, root) as root"
    )
    edges = materialize(edges.distinct())
    while True:
        edges, large_star_changed = _rewire_edges(
            edges, "root", "node", "ifnull(lowest, root)"
        )
        edges, small_star_changed = _rewire_edges(
            edges, "node", "if(root = lowest, node, root)", "lowest"
        )
        if not large_star_changed and not small_star_changed:
            return edges


def _rewire_edges(
    edges: DataFrame, join_key: str, node_expr: str, root_expr: str
) -> tuple[DataFrame, bool]:
    """Rewrite edges with the given SQL expressions and report whether any changed.

    The expressions can reference `lowest`, the smallest node that the `join_key` endpoint points to.
    """
    min_neighbors = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )
    joined = join_lookup(
        edges, min_neighbors, [join_key], spread_by=struct("node", "root")
    )
    rewired = joined.groupBy(
        expr(node_expr).alias("node"), expr(root_expr).alias("root")
    )
    rewired = rewired.agg(expr(f"max({root_expr} != root) as changed"))
    materialized = materialize(rewired)
    return materialized.drop("changed"), not materialized.filter("changed").isEmpty()
