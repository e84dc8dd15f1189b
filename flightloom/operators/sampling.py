"""Deterministic fixed-size sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from flightloom.functions.expressions import aliased_columns
from flightloom.functions.keys import MAX_BIGINT, row_hash
from flightloom.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_within_limit,
    join_null_safe,
)
from flightloom.operators.latest import first_per_key
from flightloom.storage.scratch import materialize

# Duplicates of a row are indexed in blocks of this size, so that separate tasks can explode them.
COPIES_PER_BLOCK = 100_000

# Half-width of the band of sample keys to sort around the expected cutoff, in standard deviations.
BAND_DEVIATIONS = 6


def fixed_size_sample(
    rows: DataFrame, size: int, seed: int, identity: Sequence[str] | None = None
) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or return all rows if there are at most `size`.

    Each row gets a sample key, hashed from the seed, its identity and its duplicate index, and the smallest keys are
    selected. The sample is therefore independent of row order and partitioning. `identity` names columns on which
    only exact duplicates match (all columns by default); only those are shuffled for the whole table.
    """
    total = rows.count()
    if total <= size:
        return rows
    identity = list(identity or rows.columns)
    sampled_ids = _select_smallest_sample_keys(
        _assign_sample_keys(rows, identity, seed), identity, size, total
    )
    sample_lookup = broadcast_if_within_limit(
        MAX_BROADCAST_ROWS // len(identity), sampled_ids, size
    )
    deduplicated = first_per_key(
        join_null_safe(rows, sample_lookup, identity, "left_semi"), identity, identity
    )
    return join_null_safe(deduplicated, sample_lookup, identity)


def _assign_sample_keys(rows: DataFrame, identity: list[str], seed: int) -> DataFrame:
    duplicate_counts = rows.groupBy(*identity).agg(*aliased_columns(_copies="count(*)"))
    overflow_blocks = (
        duplicate_counts.filter(f"_copies > {COPIES_PER_BLOCK}")
        .selectExpr(
            "*",
            f"explode(sequence({COPIES_PER_BLOCK}L, _copies - 1, {COPIES_PER_BLOCK}L)) AS _first",
        )
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
    )
    return (
        duplicate_counts.selectExpr("*", "0L AS _first")
        .unionByName(overflow_blocks)
        .selectExpr(
            *identity,
            f"explode(sequence(_first, least(_first + {COPIES_PER_BLOCK}, _copies) - 1)) AS _copy",
        )
        .selectExpr(
            *identity, f"{row_hash([str(seed), *identity, '_copy'])} AS _ticket"
        )
    )


def _select_smallest_sample_keys(
    sample_keys: DataFrame, identity: list[str], size: int, total: int
) -> DataFrame:
    """Return the identity columns for the `size` smallest sample keys.

    Only a narrow band around the expected cutoff is sorted: keys below it are selected and keys above it are
    dropped. If the actual cutoff falls outside the band, retry with a wider one.
    """
    margin = math.ceil(BAND_DEVIATIONS * math.sqrt(size)) + 1
    while True:
        low, high = (
            min(MAX_BIGINT, max(-1, MAX_BIGINT * n // total))
            for n in (size - margin, size + margin)
        )
        candidates = materialize(sample_keys.filter(f"_ticket <= {high}"))
        below_band_count, candidate_count = candidates.selectExpr(
            f"count_if(_ticket <= {low})", "count(*)"
        ).first()
        if below_band_count <= size <= candidate_count:
            band_sample = (
                candidates.filter(f"_ticket > {low}")
                .orderBy("_ticket", *identity)
                .limit(size - below_band_count)
            )
            return (
                candidates.filter(f"_ticket <= {low}")
                .union(band_sample)
                .select(*identity)
            )
        margin *= 4
