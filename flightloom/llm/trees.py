"""Depth-first numbering of forests that may be too deep or too wide for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.operators.ordered import with_running_totals
from flightloom.storage.scratch import materialize


def add_preorder_positions(nodes: DataFrame) -> DataFrame:
    """Add each `node`'s `depth` and its preorder `position` in its `forest`, both zero-based.

    The input must be acyclic and have one row per node, with a null `parent` for roots. Roots and siblings are visited
    in `node` order. A node's offset from its parent is one plus the subtree sizes of its earlier siblings, and its
    position is the sum of the offsets on the path to its root. Subtree sizes and path sums are both computed by
    pointer doubling, in O(log depth) passes.
    """
    # Shuffle surrogate ids instead of node keys, which may be wide. Materializing keeps the generated ids stable.
    indexed_nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()))
    edges = indexed_nodes.select("id", "parent").join(
        indexed_nodes.selectExpr("node AS parent", "id AS ancestor"), "parent"
    )
    jump_tables = _build_ancestor_jump_tables(
        materialize(edges.selectExpr("id AS descendant", "ancestor"))
    )
    subtree_sizes = _propagate_sums(
        indexed_nodes.selectExpr("id", "1L AS size"),
        jump_tables,
        source="descendant",
        target="ancestor",
    )
    nodes_with_sizes = indexed_nodes.select("id", "forest", "parent", "node").join(
        subtree_sizes, "id"
    )
    has_parent_expr = "bigint(parent IS NOT NULL)"
    offsets = with_running_totals(
        nodes_with_sizes, ["forest", "parent"], ["node"], ["size"]
    ).selectExpr(
        "id",
        f"running_size - size + {has_parent_expr} AS position",
        f"{has_parent_expr} AS depth",
    )
    return indexed_nodes.join(
        _propagate_sums(
            materialize(offsets), jump_tables, source="ancestor", target="descendant"
        ),
        "id",
    ).drop("id")


def _build_ancestor_jump_tables(jump_table: DataFrame) -> list[DataFrame]:
    """Build tables mapping each `descendant` to its `ancestor` 1, 2, 4, ... levels up, until no such pairs remain."""
    jump_tables = []
    while not jump_table.isEmpty():
        jump_tables.append(jump_table)
        jump_table = materialize(
            jump_table.toDF("descendant", "via")
            .join(jump_table.toDF("via", "ancestor"), "via")
            .drop("via")
        )
    return jump_tables


def _propagate_sums(
    values: DataFrame, jump_tables: Sequence[DataFrame], source: str, target: str
) -> DataFrame:
    """Sum each node's values with those of all its descendants or all its ancestors, as selected by `source`.

    Each pass materializes only its contributions, which shrink as the jump distance grows. The totals are aggregated
    once at the end.
    """
    sums = [F.sum(name).alias(name) for name in values.columns if name != "id"]
    for jump_table in jump_tables:
        contributions = (
            values.join(jump_table, F.col("id") == F.col(source))
            .groupBy(F.col(target).alias("id"))
            .agg(*sums)
        )
        values = values.unionByName(materialize(contributions))
    return values.groupBy("id").agg(*sums)
