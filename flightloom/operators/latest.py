"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.functions.expressions import aliased_columns
from flightloom.operators import joins
from flightloom.storage.scratch import materialize


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key. `key` holds SQL expressions; `order` holds sort terms such as 'loaded_at DESC'.

    Spark plans this as a window group limit before and after the shuffle: each map task emits one row per key, so
    a heavily duplicated key does not cause skew. Columns that are unused downstream are pruned.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)})"
    )
    return (
        rows.selectExpr("*", f"{row_number_expr} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def first_per_rarely_repeated_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like `first_per_key`, optimised for a stored table in which most keys are unique.

    Duplicate keys are found by scanning only the key columns, then hashed into a bitmap small enough to broadcast.
    Only rows that match the bitmap are shuffled and sorted. False positives from hash collisions just go through
    `first_per_key` as well, so the result is exact regardless of how many keys are duplicated.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {max(joins.MAX_BROADCAST_ROWS, 1)})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    duplicate_keys = rows.groupBy(*key).count().filter("count > 1")
    bitmap = materialize(
        duplicate_keys.groupBy(*aliased_columns(_word=word_index)).agg(
            *aliased_columns(_bits=f"bit_or({bit_mask})")
        )
    )
    in_bitmap = F.expr(f"{word_index} = _word AND (_bits & {bit_mask}) <> 0")
    unique_rows, candidates = (
        rows.join(F.broadcast(bitmap), in_bitmap, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(first_per_key(candidates, key, order))
