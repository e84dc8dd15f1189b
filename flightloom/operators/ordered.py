"""Exact running totals, quantiles and previous-row lookups over groups of any size.

A window function processes each group in a single task. To handle skew, oversized groups are first range-partitioned
into consecutive slices. Windows run per slice, and one summary row per slice propagates results across boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightloom.functions.expressions import column_map, aliased_columns
from flightloom.functions.numbers import midpoint
from flightloom.operators.joins import join_null_safe
from flightloom.storage.scratch import materialize

SLICE_COLUMN = "_slice"
UNSLICED = -1

# Groups with more rows than this are sliced. At billions of rows the slice count is capped, so slices grow instead.
MAX_GROUP_ROWS = 100_000
MAX_SLICES = 50_000

Order = Sequence[str | Column]


@dataclass(frozen=True)
class SlicedGroups:
    """Rows with a `SLICE_COLUMN` ID that increases in each group's sort order, or is `UNSLICED` for small groups."""

    rows: DataFrame
    groups: Sequence[str]
    order: Order
    has_cuts: bool

    @property
    def within_slice(self) -> WindowSpec:
        """Ordered window over the rows of one slice."""
        return Window.partitionBy(*self.groups, SLICE_COLUMN).orderBy(*self.order)

    @property
    def across_slices(self) -> WindowSpec:
        """Ordered window over the slice summaries of one group."""
        return Window.partitionBy(*self.groups).orderBy(SLICE_COLUMN)


def slice_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    max_rows: int = MAX_GROUP_ROWS,
) -> SlicedGroups:
    """Range-partition groups with more than `max_rows` rows by `order`, which must be unique within a group."""
    df = materialize(df)
    oversized_groups = (
        df.groupBy(*group_cols)
        .agg(*aliased_columns(_rows="count(*)"))
        .filter(f"_rows > {max_rows}")
    )
    oversized_row_count = oversized_groups.agg(F.sum("_rows")).first()[0]
    if not oversized_row_count:
        return SlicedGroups(
            df.withColumn(SLICE_COLUMN, F.lit(UNSLICED)),
            group_cols,
            order,
            has_cuts=False,
        )

    oversized_groups = materialize(oversized_groups)
    unsliced_rows = join_null_safe(
        df, oversized_groups, group_cols, "left_anti"
    ).withColumn(SLICE_COLUMN, F.lit(UNSLICED))
    # Range bounds are sampled, so target half the limit per slice and materialize to keep slice IDs stable.
    sliced_rows = materialize(
        join_null_safe(df, oversized_groups, group_cols, "left_semi")
        .repartitionByRange(
            min(math.ceil(2 * oversized_row_count / max_rows), MAX_SLICES),
            *group_cols,
            *order,
        )
        .withColumn(SLICE_COLUMN, F.spark_partition_id())
    )
    return SlicedGroups(
        unsliced_rows.unionByName(sliced_rows), group_cols, order, has_cuts=True
    )


def with_previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add `previous`, the preceding row as a struct (null for a group's first row). `order` must be unique per group."""
    sliced = slice_groups(df, group_cols, order, max_rows)
    row_struct = F.struct(*df.columns)
    lagged = sliced.rows.withColumn(
        "previous", F.lag(row_struct).over(sliced.within_slice)
    )
    if not sliced.has_cuts:
        return lagged.drop(SLICE_COLUMN)

    boundary_rows = materialize(
        sliced.rows.filter(f"{SLICE_COLUMN} <> {UNSLICED}")
        .withColumn("_is_last", F.lead(SLICE_COLUMN).over(sliced.within_slice).isNull())
        .filter("_is_last")
        .select(
            *group_cols,
            SLICE_COLUMN,
            F.lag(row_struct).over(sliced.across_slices).alias("_before"),
        )
    )
    joined = join_null_safe(lagged, boundary_rows, [*group_cols, SLICE_COLUMN], "left")
    return joined.select(
        *df.columns, F.coalesce("previous", "_before").alias("previous")
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    sum_cols: Sequence[str],
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<column>` and group total `total_<column>` for each of `sum_cols`.

    The summed columns must not contain nulls, and `order` must be unique within a group.
    """
    sliced = slice_groups(df, group_cols, order, max_rows)

    def build_sums(
        window: WindowSpec, prefix: str, frame_end: int
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {f"{prefix}_{column}": F.sum(column).over(frame) for column in sum_cols}

    local_totals = sliced.rows.withColumns(
        build_sums(sliced.within_slice, "running", Window.currentRow)
        | build_sums(sliced.within_slice, "total", Window.unboundedFollowing)
    )
    if not sliced.has_cuts:
        return local_totals

    cross_slice_sums = build_sums(sliced.across_slices, "_before", -1) | build_sums(
        sliced.across_slices, "_all", Window.unboundedFollowing
    )
    slice_summaries = materialize(
        sliced.rows.filter(f"{SLICE_COLUMN} <> {UNSLICED}")
        .groupBy(*group_cols, SLICE_COLUMN)
        .agg(*aliased_columns(**{column: f"sum({column})" for column in sum_cols}))
        .withColumns(cross_slice_sums)
        .drop(*sum_cols)
    )
    adjusted_totals = column_map(
        **{
            f"running_{column}": f"running_{column} + coalesce(_before_{column}, 0)"
            for column in sum_cols
        },
        **{
            f"total_{column}": f"coalesce(_all_{column}, total_{column})"
            for column in sum_cols
        },
    )
    return (
        join_null_safe(
            local_totals, slice_summaries, [*group_cols, SLICE_COLUMN], "left"
        )
        .withColumns(adjusted_totals)
        .drop(*cross_slice_sums)
    )


def value_at_rank(value_col: str, weight_col: str, rank: str) -> str:
    """Build a SQL aggregate for the value at `rank`, over `with_running_totals` output in ascending `value_col` order."""
    return f"min({value_col}) FILTER (WHERE running_{weight_col} >= {rank})"


def weighted_median(value_col: str, weight_col: str) -> str:
    """Build a SQL aggregate over `with_running_totals` output for the middle value, or the mean of the middle two."""
    lower = value_at_rank(value_col, weight_col, f"(total_{weight_col} + 1) div 2")
    upper = value_at_rank(value_col, weight_col, f"total_{weight_col} div 2 + 1")
    return midpoint(lower, upper)


def compute_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each group's total weight and nearest-rank percentiles from one row per group and distinct value."""
    percentile_exprs = {
        name: value_at_rank(
            value_col, weight_col, f"(total_{weight_col} * {percent} + 99) div 100"
        )
        for name, percent in percentiles.items()
    }
    cumulative = with_running_totals(histogram, group_cols, [value_col], [weight_col])
    return cumulative.groupBy(*group_cols).agg(
        *aliased_columns(**{weight_col: f"sum({weight_col})"}, **percentile_exprs)
    )
