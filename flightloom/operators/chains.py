"""Detection of chains of consecutive linked rows and their root rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightloom.functions.expressions import aliased_columns
from flightloom.operators.joins import join_null_safe
from flightloom.operators.ordered import (
    MAX_GROUP_ROWS,
    SLICE_COLUMN,
    UNSLICED,
    Order,
    SlicedGroups,
    slice_groups,
)
from flightloom.storage.scratch import materialize


def find_chain_roots(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    link_condition: str,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add `root`, the first row of each row's chain as a struct, and `depth`, the number of links back to it.

    `link_condition` is a SQL predicate on the structs `this` and `previous`, which are adjacent rows in a group; null
    is treated as false. A window forward-fills the last unlinked row, so chains of any length resolve in one pass.
    """
    sliced = slice_groups(df, group_cols, order, max_rows)
    is_linked = f"previous IS NOT NULL AND coalesce({link_condition}, false)"
    root_expr = f"if({is_linked}, NULL, named_struct('place', _place, 'row', this))"
    chains = (
        sliced.rows.withColumn("this", F.struct(*df.columns))
        .withColumns(
            {
                "_place": F.row_number().over(sliced.within_slice),
                "previous": F.lag("this").over(sliced.within_slice),
            }
        )
        .withColumn(
            "_start", _last_non_null(root_expr, sliced.within_slice, Window.currentRow)
        )
    )
    if sliced.has_cuts:
        cross_slice_roots = materialize(
            _resolve_cross_slice_chains(chains, sliced, is_linked)
        )
        chains = join_null_safe(
            chains, cross_slice_roots, [*group_cols, SLICE_COLUMN], "left"
        )
        chains = chains.withColumn(
            "_start", F.expr("if(_start.place = 1, coalesce(_earlier, _start), _start)")
        )
    return chains.selectExpr(
        "this.*", "_start.row AS root", "bigint(_place - _start.place) AS depth"
    )


def _resolve_cross_slice_chains(
    chains: DataFrame, sliced: SlicedGroups, is_linked: str
) -> DataFrame:
    """Return the chain root and its slice-relative position for each slice that continues the previous one's chain."""
    slice_summaries = (
        chains.filter(f"{SLICE_COLUMN} <> {UNSLICED}")
        .groupBy(*sliced.groups, SLICE_COLUMN)
        .agg(
            *aliased_columns(
                _rows="count(*)",
                this="min_by(this, _place)",
                _last="max_by(this, _place)",
                _start="max_by(_start, _place)",
            )
        )
    )
    window = sliced.across_slices
    spans_slice = "_continues AND _start.place = 1"
    root_expr = f"if({spans_slice}, NULL, named_struct('place', _offset + _start.place, 'row', _start.row))"
    return (
        slice_summaries.withColumns(
            {
                "previous": F.lag("_last").over(window),
                "_offset": F.sum("_rows").over(window) - F.col("_rows"),
            }
        )
        .withColumn("_continues", F.expr(is_linked))
        .withColumn("_began", _last_non_null(root_expr, window, -1))
        .filter("_continues")
        .select(
            *sliced.groups,
            SLICE_COLUMN,
            *aliased_columns(
                _earlier="named_struct('place', _began.place - _offset, 'row', _began.row)"
            ),
        )
    )


def _last_non_null(expr: str, window: WindowSpec, frame_end: int) -> Column:
    return F.last(F.expr(expr), ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )
