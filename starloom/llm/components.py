"""Local and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.scaling import lookup, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's smallest id.

    ``edges`` has two id columns. Each iteration hooks a node's smaller neighbours to the smallest
    of them and then applies pointer jumping, so even long chains converge in few iterations.
    The edges of a node or component are never collected into a single task.
    """
    endpoints = edges.toDF("one", "other").filter("one <> other")
    edges = endpoints.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    while True:
        min_neighbours = materialize(
            edges.groupBy("node").agg(F.min("root").alias("least"))
        )
        hooked = lookup(edges, min_neighbours, ["node"]).selectExpr(
            "if(root = least, node, root) AS node",
            "least AS root",
            "root <> least AS moved",
        )
        with_ancestors = lookup(
            hooked,
            min_neighbours.toDF("root", "above"),
            ["root"],
            "left",
            keys_from=edges,
        )
        edges = materialize(
            with_ancestors.groupBy(
                "node", F.coalesce("above", "root").alias("root")
            ).agg(F.expr("bool_or(moved OR above IS NOT NULL) AS moved"))
        )
        if edges.filter("moved").count() == 0:
            return edges.drop("moved")


def local_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component. Node ids are zero-based."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
