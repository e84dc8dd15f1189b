"""Join helpers. A side is broadcast only after its size has been checked, here or by Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.storage.scratch import materialize

# With a few keys and counts per row, this is a hash table of about 200 MB.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_within_limit(limit: int, df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within `limit`; otherwise let Spark choose the join strategy."""
    return F.broadcast(df) if row_count <= limit else df


def broadcast_if_small(summary: DataFrame, row_count_bound: int) -> DataFrame:
    """Broadcast a narrow summary, if it is small enough, for a join back to its large source table.

    Spark estimates an aggregate to be nearly as large as its input, and would shuffle that input for the join. If
    the known upper bound `row_count_bound` exceeds the broadcast limit, the summary is materialized and counted. If
    it is still too large, the join shuffles and adaptive query execution (AQE) splits skewed partitions.
    """
    if row_count_bound > MAX_BROADCAST_ROWS:
        summary = materialize(summary)
        row_count_bound = summary.count()
    return broadcast_if_within_limit(MAX_BROADCAST_ROWS, summary, row_count_bound)


def join_group_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join rows to a summary that was grouped by the join key.

    Spark would reuse the summary's partitioning, but AQE's skew join handling applies only when both sides come
    directly from a shuffle. Rebalancing the small side adds that shuffle and gives Spark accurate size statistics.
    """
    return rows.join(summary.hint("rebalance"), list(key), "left")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `key` using null-safe equality, keeping the key columns from `left`."""
    right_aliases = {column: f"_right_{column}" for column in key}
    condition = " AND ".join(
        f"`{column}` <=> `{alias}`" for column, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def with_membership_flag(
    rows: DataFrame, column: str, lookup: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if the value of `column` is in the single-column `lookup`. The join never fans out."""
    lookup_values = lookup.toDF("_listed").distinct()
    joined = rows.join(lookup_values, F.expr(f"{column} = _listed"), "left")
    return joined.withColumn(flag_col, F.expr("_listed IS NOT NULL")).drop("_listed")
