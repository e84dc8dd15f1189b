"""Shortest paths in a directed graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from flightloom.storage.scratch import materialize, new_scratch_path


def compute_shortest_path_lengths(
    edges: DataFrame, source: str, target: str
) -> DataFrame:
    """Return the minimum number of `hops` for each ordered pair of distinct nodes connected by a path.

    Runs a breadth-first search from all nodes at once: each iteration expands only the current frontier, and the
    search stops when the frontier is empty. Each iteration is appended to one table in the shared scratch directory,
    which truncates lineage and keeps the query plan the same size regardless of path length.
    """
    spark = edges.sparkSession
    distinct_edges = materialize(
        edges.filter(f"{source} <> {target}").select(source, target).distinct()
    )
    outgoing_edges = distinct_edges.selectExpr(f"{source} AS _via", target)
    scratch_path = new_scratch_path(spark, "paths")
    new_pairs = distinct_edges.selectExpr("*", "1 AS hops")
    for hops in count(1):
        new_pairs.write.mode("append").parquet(scratch_path)
        visited = spark.read.schema(new_pairs.schema).parquet(scratch_path)
        frontier = visited.filter(f"hops = {hops}")
        if frontier.isEmpty():
            break
        new_pairs = (
            frontier.selectExpr(source, f"{target} AS _via")
            .join(outgoing_edges, "_via")
            .filter(f"{source} <> {target}")
            .select(source, target)
            .distinct()
            .join(visited, [source, target], "left_anti")
            .selectExpr("*", f"{hops + 1} AS hops")
        )
    return visited
