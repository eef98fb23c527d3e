"""Connected components: in-memory union-find for small graphs, and Spark for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from tillwatch.operators.joins import salted_join
from tillwatch.runtime.scratch import materialise


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into ``roots``, which maps each index to the lowest in its component."""
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest ``first_id`` in its connected component.

    Args:
        nodes: distinct ``node`` values, each with the ``first_id`` of the rows it represents.
        edges: undirected ``node`` and ``other`` pairs. Duplicates are allowed.

    Returns:
        ``node`` and ``component_id``.
    """
    node_roots = nodes.join(component_roots(edges), "node", "left")
    node_roots = node_roots.select(
        "node", "first_id", coalesce("root", "node").alias("root")
    )
    node_roots = materialise(node_roots, "rooted")
    labels = node_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return salted_join(node_roots, materialise(labels, "names"), "root").select(
        "node", "component_id"
    )


def component_roots(raw_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``root``, the smallest reachable node. Root nodes are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. The edge count never grows, a
    chain takes logarithmically many steps, and no task has to hold all neighbours of a node.
    """
    endpoint_cols = ("node", "other")
    edges = raw_edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = materialise(edges.filter(col("high") != col("low")).distinct(), "links")
    while True:
        nodes = materialise(_aggregate_neighbours(edges), "neighbourhoods")
        # Convergence check: in a star, a node with a smaller neighbour has no other neighbour.
        if nodes.filter(col("neighbours") > 1).isEmpty():
            return nodes.select("node", col("parent").alias("root"))
        edges = materialise(_large_star(edges, nodes), "links")
        edges = materialise(_small_star(edges), "links")


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return the smallest neighbour and degree of each ``node`` that has a smaller neighbour."""
    endpoints = edges.select(explode(array("low", "high")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("parent"), count("*").alias("neighbours")
    )
    return nodes.filter(col("parent") < col("node"))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = salted_join(edges, nodes.select(col("node").alias("low"), "parent"), "low")
    return joined.select("high", coalesce("parent", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(
        edges, edges.groupBy("high").agg(F.min("low").alias("parent")), "high"
    )
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return joined.select(child.alias("high"), col("parent").alias("low")).distinct()
