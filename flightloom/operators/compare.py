"""Key-based comparison of two DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightloom.functions.expressions import literal, aliased_columns


def count_key_overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return a single row of matched and unmatched row counts for two tables compared on `key`.

    Duplicates are counted individually. Rows with a null key count only in `left_rows` and `right_rows`. Both sides
    are unioned and summed per key, which avoids join fan-out on duplicate keys.
    """
    unioned = left.selectExpr(key, "1 AS _left", "0 AS _right").union(
        right.selectExpr(key, "0", "1")
    )
    per_key = unioned.groupBy(key).agg(
        *aliased_columns(_left="sum(_left)", _right="sum(_right)")
    )

    def row_count_expr(side: str, condition: str) -> str:
        return f"coalesce(sum({side}) FILTER (WHERE {condition}), 0)"

    key_not_null = f"{key} IS NOT NULL"
    return per_key.agg(
        *aliased_columns(
            left_rows=row_count_expr("_left", "true"),
            right_rows=row_count_expr("_right", "true"),
            left_keys=f"count_if({key_not_null} AND _left > 0)",
            matched_rows=row_count_expr("_left", f"{key_not_null} AND _right > 0"),
            left_only_rows=row_count_expr("_left", f"{key_not_null} AND _right = 0"),
            right_only_rows=row_count_expr("_right", f"{key_not_null} AND _left = 0"),
        )
    )


def diff_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ between two tables with the same columns. `key` must be unique in each.

    The structs `left` and `right` hold the non-key columns, or are null if the key is missing on that side. When both
    are present, `changed` lists the differing column names in ascending order. Comparisons are null-safe.
    """
    value_cols = sorted(column for column in left.columns if column != key)
    struct_expr = f"struct({', '.join(value_cols)})"
    diff_exprs = ", ".join(
        f"if(left.{column} <=> right.{column}, NULL, {literal(column)})"
        for column in value_cols
    )
    return (
        left.selectExpr(key, f"{struct_expr} AS left")
        .join(right.selectExpr(key, f"{struct_expr} AS right"), key, "full")
        .filter("NOT (left <=> right)")
        .selectExpr(
            "*",
            f"if(left IS NULL OR right IS NULL, array(), array_compact(array({diff_exprs}))) AS changed",
        )
    )
