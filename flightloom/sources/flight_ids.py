"""Surrogate keys for feeds without flight IDs. Flights share an ID if and only if their natural keys match.

An ID combines the flight date (high bits) with a hash of the natural key (low bits), so it needs no lookup, IDs
increase with the date, and only flights on the same day can collide. A persistent registry records the owner of each
ID using a second, independent hash. On a collision, the flight is rehashed in a deterministic sequence, so it
resolves to the same ID in later loads and stored IDs never change.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from flightloom.functions.expressions import column_map, literal, aliased_columns
from flightloom.functions.keys import row_hash
from flightloom.session import RowCountObserver
from flightloom.storage.scratch import materialize
from flightloom.storage.table import Table

# The remaining 16 bits of a non-negative ID hold the day index (1970 to 2149); out-of-range dates are clamped.
HASH_BITS = 47
MAX_DAY_INDEX = 2**16 - 1


def candidate_id_expr(identity: Sequence[str]) -> str:
    """Return a SQL expression for a flight's candidate ID, before collision resolution."""
    return _id_expr(
        f"bigint(least(greatest(unix_date(flight_date), 0), {MAX_DAY_INDEX}))", identity
    )


def resolve_id_collisions(
    flights: DataFrame, identity: Sequence[str], registry: Table
) -> DataFrame:
    """Register flight IDs and reassign any that collide. Return `flights` itself if there are no collisions.

    `flights` should be materialized or cached. This is idempotent, so it is safe to retry after an interrupted run.
    """
    fingerprint_expr = row_hash([literal("holder"), *identity])
    candidates_df = flights.selectExpr(
        "flight_id AS proposed", f"{fingerprint_expr} AS holder", "flight_id"
    )
    id_range_filter = _id_range_predicate(flights) if registry.exists() else "true"
    resolved_dfs = []
    for attempt in itertools.count(1):
        if not _claim_free_ids(candidates_df, registry, id_range_filter):
            break
        owners_df = registry.read().filter(id_range_filter).toDF("flight_id", "owner")
        with_owner_df = candidates_df.join(owners_df, "flight_id")
        resolved_dfs.append(
            with_owner_df.filter("holder = owner").select(*candidates_df.columns)
        )
        next_id = _id_expr(
            f"shiftright(proposed, {HASH_BITS})", [str(attempt), "holder"]
        )
        rehashed_df = with_owner_df.filter("holder <> owner").selectExpr(
            "proposed", "holder", f"{next_id} AS flight_id"
        )
        candidates_df = materialize(rehashed_df.distinct())
    if not resolved_dfs:
        return flights

    id_map_df = materialize(
        reduce(lambda acc, df: acc.union(df), resolved_dfs[1:], candidates_df)
    )
    keyed_df = flights.withColumns(column_map(_holder=fingerprint_expr))
    joined_df = keyed_df.join(
        id_map_df.toDF("flight_id", "_holder", "_new_id"),
        ["flight_id", "_holder"],
        "left",
    )
    return joined_df.withColumns(
        column_map(flight_id="coalesce(_new_id, flight_id)")
    ).select(*flights.columns)


def _id_expr(day_expr: str, parts: Sequence[str]) -> str:
    return (
        f"(shiftleft({day_expr}, {HASH_BITS}) + ({row_hash(parts)}) % {2**HASH_BITS})"
    )


def _id_range_predicate(flights: DataFrame) -> str:
    """Return an ID range predicate covering the flights' dates, so Parquet pushdown skips other registry dates."""
    min_id, max_id = (
        bound or 0
        for bound in flights.selectExpr("min(flight_id)", "max(flight_id)").first()
    )
    return f"flight_id BETWEEN {min_id >> HASH_BITS << HASH_BITS} AND {max_id | 2**HASH_BITS - 1}"


def _claim_free_ids(
    candidates_df: DataFrame, registry: Table, id_range_filter: str
) -> int:
    """Assign each unused ID to the candidate with the lowest `holder` hash and return the number of colliding IDs."""
    entries_df = candidates_df.selectExpr("flight_id", "holder", "false AS is_taken")
    if registry.exists():
        entries_df = entries_df.union(
            registry.read().filter(id_range_filter).selectExpr("*", "true")
        )
    per_id_df = entries_df.groupBy("flight_id").agg(
        *aliased_columns(
            holder="min(holder)", rival="max(holder)", taken="any(is_taken)"
        )
    )
    observer = RowCountObserver(per_id_df, contested="holder <> rival")
    registry.append(observer.rows.filter("NOT taken").select("flight_id", "holder"))
    return observer.counts["contested"]
