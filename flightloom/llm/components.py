"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.llm.documents import MAX_BROADCAST_ROWS
from flightloom.storage.scratch import materialize


def connected_components(
    links: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """From two columns of linked nodes: each `node` with the smallest node it can reach, its `root`, except the roots.

    Large-star and small-star steps (Kiveris and others, 2014) alternate until every component is a star. They never
    add links, need few passes even for long chains, and reach a node's neighbours only through partial aggregates
    and joins, so a hub need not fit in a task.
    """
    ordered = (
        links.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    edges = materialize(ordered.distinct())
    while not _is_star_forest(edges):
        are_few = edges.count() <= max_broadcast_rows
        large = materialize(
            _with_min_neighbour(edges, "root", are_few).selectExpr(
                "node", "coalesce(lowest, root) AS root"
            )
        )
        small = _with_min_neighbour(large, "node", are_few)
        edges = materialize(
            small.selectExpr(
                "if(root = lowest, node, root) AS node", "lowest AS root"
            ).distinct()
        )
    return edges


def contract_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the links that one task holds by at most one a node, with the same components."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    ends = ends.reshape(2, -1)
    roots = np.arange(len(nodes))
    while ends.size:
        np.minimum.at(roots, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        ends = roots[ends]
        ends = ends[:, ends[0] != ends[1]]
    linked = nodes != nodes[roots]
    return nodes[linked], nodes[roots[linked]]


def _with_min_neighbour(edges: DataFrame, end: str, are_few: bool) -> DataFrame:
    """Add the `lowest` of the lower neighbours of one end of each edge; null if it has none."""
    lowest = edges.groupBy(F.col("node").alias("end")).agg(
        F.min("root").alias("lowest")
    )
    # A join splits its hot keys only if both sides come straight from a shuffle.
    return edges.join(
        F.broadcast(lowest) if are_few else lowest.hint("rebalance"),
        F.col(end) == F.col("end"),
        "left",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node that points to a root has no other edge."""
    ends = edges.selectExpr("stack(2, node, true, root, false) AS (end, points)")
    return (
        not ends.groupBy("end")
        .agg(F.expr("any(points) AND count(*) > 1 AS astray"))
        .filter("astray")
        .count()
    )
