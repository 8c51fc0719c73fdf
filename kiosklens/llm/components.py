"""Compute the connected components of a graph from a DataFrame of edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kiosklens.llm.frames import materialize
from kiosklens.operators.relational import aggregate, skew_safe_join


def connected_components(
    edges: DataFrame, task_edges: int = 1 << 14, seed: int = 0
) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, a representative node id.

    Each round merges every node into the neighbour with the lowest random priority, contracting
    the graph by a constant factor. Once at most ``task_edges`` edges remain, a single task labels
    the contracted graph. Self-loops and edges with a null endpoint are ignored.
    """
    edges = edges.where("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    edges = materialize(edges.distinct(), "edges")
    if edges.count() <= task_edges:
        labels = edges.groupBy().applyInArrow(_label_nodes, "node long, component long")
        return materialize(labels, "components")

    endpoints = ", ".join(
        f"struct(xxhash64({endpoint}, {seed}) AS priority, {endpoint} AS id)"
        for endpoint in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({endpoints}) AS offer"
    )
    parents = materialize(
        aggregate(candidates, ["node"], "min(offer).id AS parent"), "parents"
    )
    for endpoint in "ab":
        edges = skew_safe_join(
            edges.withColumnRenamed(endpoint, "node"), parents, ["node"], "inner"
        )
        edges = edges.drop("node").withColumnRenamed("parent", endpoint)
    parent_labels = connected_components(edges, task_edges, seed + 1).withColumnRenamed(
        "node", "parent"
    )
    labels = skew_safe_join(parents, parent_labels, ["parent"], "left")
    labels = labels.selectExpr("node", "coalesce(component, parent) AS component")
    return materialize(labels, "components")


def _label_nodes(edges: pa.Table) -> pa.Table:
    """Label each node with its component's smallest id, using union-find with path compression."""
    nodes, (a, b) = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return pa.table({"node": nodes, "component": nodes[parent]})
