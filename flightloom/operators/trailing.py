"""Rolling sums over a trailing window of calendar days."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from flightloom.functions.expressions import column_map


def with_trailing_sums(
    daily: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    days: int,
    sums: Mapping[str, str],
) -> DataFrame:
    """Add rolling sums over the preceding `days` calendar days, excluding the current day.

    `sums` maps output names to source columns. `daily` has one row per key and day, so window partitions are bounded
    by the number of dates even for skewed keys. The frame is a date range: missing days still count toward its
    length, and a key without history gets 0.
    """
    window_spec = f"PARTITION BY {', '.join(key_cols)} ORDER BY unix_date({date_col}) RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING"
    return daily.withColumns(
        column_map(
            **{
                name: f"coalesce(sum({column}) OVER ({window_spec}), 0)"
                for name, column in sums.items()
            }
        )
    )
