"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from runrate.llm.skew import salted_join
from runrate.storage.workspace import materialise


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to one edge per non-root node, pointing to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate((left, right)), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    has_parent = nodes != nodes[root]
    return nodes[has_parent], nodes[root[has_parent]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with the smallest node in its component as `parent`.

    Input edges (`node`, `parent`) must satisfy `node > parent`. The smallest node of a component has no output row.
    Every step is checkpointed, and no step collects all of a node's neighbours in one task.
    """
    edges = materialise(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialise(_large_star(materialise(_small_star(edges))))
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined = salted_join(edges, _min_parents(edges), ["node"], by="parent")
    return joined.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, ["parent"], by="node", how="left")
    return joined.selectExpr("node", "coalesce(least, parent) AS parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    return (
        endpoints.groupBy("id")
        .agg(expr("any(has_parent) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )
