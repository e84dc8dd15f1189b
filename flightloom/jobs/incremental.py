"""Incremental updates for the flight fact table, the daily summary and the carrier history.

Every cutoff is read from the stored table, and a table changes only when its write completes, so an interrupted
run is safe to retry.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from flightloom.functions.expressions import literal
from flightloom.models import dimensions, facts, marts, staging
from flightloom.session import run_concurrently
from flightloom.sources.feeds import FILE_FEEDS
from flightloom.sources.reasons import reasons_by_code
from flightloom.storage.table import Table
from flightloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Number of stored days that a refresh reprocesses to pick up late-arriving and corrected flights.
LOOKBACK_DAYS = 3

# Fallback for the latest flight date when the fact table is empty.
MIN_FLIGHT_DATE = date(1900, 1, 1)

FULL = "full"
INCREMENTAL = "incremental"
MERGED_TABLES = ("fact_flights", "daily_ops_summary")

REASONS_TABLE = "raw_cancellation_reasons"

# Fact table property holding the high watermark: the latest load timestamp seen, even if its rows were not merged.
WATERMARK_PROPERTY = "loaded_through"


class RefreshResult(NamedTuple):
    """The build mode, and the number of newly loaded flights ignored for predating the lookback window."""

    mode: str
    ignored_flights: int = 0


def read_cancellation_reasons(warehouse: Warehouse) -> dict[str, str] | None:
    """Return the warehouse's custom cancellation reasons by code, or None if it uses the official ones."""
    table = warehouse.table(REASONS_TABLE)
    return reasons_by_code(table.read()) if table.exists() else None


def get_watermark_properties(raw_flights: DataFrame) -> dict[str, datetime | None]:
    """Return the watermark properties for a fact table built from all of `raw_flights`."""
    return {WATERMARK_PROPERTY: raw_flights.selectExpr("max(loaded_at)").first()[0]}


def filter_new_loads(table: Table, raw_flights: DataFrame) -> DataFrame:
    """Return the raw rows loaded after the table's watermark, or all rows if it has none."""
    watermark = table.properties().get(WATERMARK_PROPERTY)
    return (
        raw_flights.filter(f"loaded_at > {literal(datetime.fromisoformat(watermark))}")
        if watermark
        else raw_flights
    )


def get_fact_start_date(fact: Table, lookback_days: int = LOOKBACK_DAYS) -> date:
    """Return the earliest flight date to merge: the fact table's latest date minus `lookback_days - 1` days."""
    return (fact.newest_date() or MIN_FLIGHT_DATE) - timedelta(days=lookback_days - 1)


def get_summary_start_date(
    summary: Table, lookback_days: int = LOOKBACK_DAYS
) -> date | None:
    """Return the earliest date to recompute, or None (all dates) if the summary is missing or empty."""
    latest_date = (
        summary.read().selectExpr("max(flight_date)").first()[0]
        if summary.exists()
        else None
    )
    return latest_date and latest_date - timedelta(days=lookback_days)


def merge_fact(
    fact: Table,
    raw_flights: DataFrame,
    airports: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    reasons: Mapping[str, str] | None = None,
    staged: Table | None = None,
) -> int:
    """Upsert recent flights by id, reading them from `staged` if given and cleaning the raw flights otherwise.

    Flights dated before the lookback window are ignored; use `backfill` or a full refresh to include them.
    Return the number of ignored flights that were loaded since the last merge.
    """
    start_date = get_fact_start_date(fact, lookback_days)
    ignored_count_expr = (
        f"count(DISTINCT flight_id) FILTER (WHERE flight_date < {literal(start_date)})"
    )
    (max_loaded_at, ignored_count), recent_flights = run_concurrently(
        fact.spark,
        filter_new_loads(fact, raw_flights)
        .selectExpr("max(loaded_at)", ignored_count_expr)
        .first,
        lambda: (
            staged.read(start_date)
            if staged
            else staging.stage_flights_since(raw_flights, airports, start_date)
        ),
    )
    # File feed ids include the flight date, so only other feeds can have a previous version on an earlier date.
    search_from = start_date if fact.properties().get("feed") in FILE_FEEDS else None
    properties = {WATERMARK_PROPERTY: max_loaded_at} if max_loaded_at else None
    fact.upsert(
        facts.fact_flights(staging.with_cancellation_reasons(recent_flights, reasons)),
        "flight_id",
        search_from,
        properties,
    )
    if ignored_count:
        logger.warning(
            "ignored %d newly loaded flights that are dated before %s",
            ignored_count,
            start_date,
        )
    return ignored_count


def refresh_summary(
    summary: Table, fact: Table, lookback_days: int = LOOKBACK_DAYS
) -> None:
    """Recompute the summary's recent days from the fact table, leaving all other days unchanged."""
    recent_flights = fact.read(since=get_summary_start_date(summary, lookback_days))
    summary.upsert(marts.daily_ops_summary(recent_flights), "flight_date")


def refresh_summary_from_raw(
    summary: Table,
    raw_flights: DataFrame,
    airports: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    settle_conflicts: bool = True,
) -> None:
    """Recompute the summary's recent days directly from the raw flights, for deployments without a fact table."""
    start_date = get_summary_start_date(summary, lookback_days) or date.min
    recent_flights = staging.stage_flights_since(
        raw_flights, airports, start_date, settle_conflicts
    )
    summary.upsert(marts.daily_ops_summary(recent_flights), "flight_date")


def snapshot_carriers(history: Table, snapshots: DataFrame) -> None:
    """Apply full snapshots of the carrier list to its SCD Type 2 history table."""
    history.replace(
        dimensions.build_carrier_history(
            snapshots, history.read() if history.exists() else None
        )
    )


def resolve_build_mode(warehouse: Warehouse, feed: str) -> str:
    """Return INCREMENTAL if the last successful build used this feed, otherwise FULL, to avoid mixing feeds.

    Each table's `feed` property is also checked, because a feed switch can fail after replacing one of the tables.
    """
    table_feeds = {
        warehouse.table(name).properties().get("feed") for name in MERGED_TABLES
    }
    return INCREMENTAL if {warehouse.last_feed(), *table_feeds} == {feed} else FULL


def refresh_flights(
    warehouse: Warehouse,
    feed: str,
    raw_flights: DataFrame,
    airports: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> RefreshResult:
    """Refresh the fact table, the daily trends and the daily summary.

    This is the fast path between full builds: it stages only recent loads and does not update the other marts.
    """
    fact, summary = map(warehouse.table, MERGED_TABLES)
    mode = resolve_build_mode(warehouse, feed)
    properties = {"feed": feed}
    reasons = read_cancellation_reasons(warehouse)
    ignored_count = 0
    if mode == FULL:
        staged = staging.with_cancellation_reasons(
            staging.stage_flights(raw_flights, airports), reasons
        )
        fact.replace(
            facts.fact_flights(staged),
            properties | get_watermark_properties(raw_flights),
        )
    else:
        ignored_count = merge_fact(fact, raw_flights, airports, lookback_days, reasons)

    def write_summary() -> None:
        if mode == FULL:
            summary.replace(marts.daily_ops_summary(fact.read()), properties)
        else:
            refresh_summary(summary, fact, lookback_days)

    def write_trends() -> None:
        warehouse.table("delay_trends").replace(marts.delay_trends(fact.read()))

    run_concurrently(warehouse.spark, write_summary, write_trends)
    warehouse.record_feed(feed)
    return RefreshResult(mode, ignored_count)
