"""Distributed connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from flowsift.llm.frames import join_lookup
from flowsift.operators.lookup import Lookup, join_lookups
from flowsift.runtime import RollingCheckpoint


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to a star forest: one edge from each non-root node to the smallest in its component."""
    nodes, indices = np.unique(np.concatenate((left, right)), return_inverse=True)
    left, right = indices[: len(left)], indices[len(left) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _with_min_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the minimum parent of the node in ``endpoint_col``, to each edge."""
    min_parents = edges.groupBy(col("node").alias(endpoint_col)).agg(
        F.min("parent").alias("lowest")
    )
    return join_lookup(edges, min_parents, endpoint_col, salt_by="node, parent")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, parent, 0) AS (node, is_child)"
    ).groupBy("node")
    return (
        endpoints.agg(expr("max(is_child) = 1 AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Apply a large-star step followed by a small-star step."""
    large_star = _with_min_parent(edges, "parent").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )
    small_star = _with_min_parent(large_star, "node").selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return small_star.distinct()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given ``node, other`` edges, map each non-root ``node`` to ``root``, the smallest node in its component."""
    directed_edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS parent"
    )
    checkpoint = RollingCheckpoint(directed_edges)
    checkpoint.advance(lambda df: df.distinct())
    while not _is_star_forest(checkpoint.frame):
        checkpoint.advance(_contract_edges)
    return checkpoint.frame.withColumnRenamed("parent", "root")


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id`` (the smallest ``first_id`` in the component) to each ``node``.

    Each node represents ``n_copies`` rows. Isolated nodes that represent a single row are dropped.
    """
    rooted_df = join_lookups(
        nodes, Lookup.measure(find_component_roots(edges), "node"), salt_by="node"
    )
    rooted_df = rooted_df.withColumn("root", coalesce("root", "node"))
    components = rooted_df.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("n_copies").alias("n_rows")
    )
    labelled_df = join_lookup(
        rooted_df, components.filter("n_rows > 1"), "root", salt_by="node"
    )
    return labelled_df.filter("n_rows IS NOT NULL").drop("n_rows")
