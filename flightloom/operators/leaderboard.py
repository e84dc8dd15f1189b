"""Ranking and top-N helpers for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(summary: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Add a 1-based `rank_no`. Runs in a single partition, so use it on small summaries, e.g. one row per carrier."""
    return summary.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))


def get_top_n(df: DataFrame, order: Sequence[str | Column], limit: int) -> DataFrame:
    """Return the top `limit` rows with `rank_no`. Scales to any input size, as each task emits only its local top N."""
    return with_rank(df.orderBy(*order).limit(limit), order)
