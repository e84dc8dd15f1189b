"""Build and test the sixteen staging, dimension, fact, mart and feature tables from the raw layer."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from flightloom.functions.expressions import column_map, literal
from flightloom.jobs import incremental
from flightloom.jobs.features import refresh_features
from flightloom.models import dimensions, facts, marts, staging
from flightloom.quality.checks import CheckResult
from flightloom.quality.integrity import check_warehouse
from flightloom.session import map_concurrently, utc_now
from flightloom.sources.operational import OPERATIONAL
from flightloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Tables within a step depend only on earlier steps, so they are written concurrently.
BUILD_STEPS = (
    ("stg_flights", "stg_airports", "stg_carriers", "stg_weather"),
    ("fact_flights", "dim_airport", "dim_airline", "dim_airline_snapshot"),
    (
        "flight_features",
        "fact_flight_delays",
        "dim_date",
        "operational_kpis",
        "route_performance",
        "delay_trends",
        "cancellations",
        "daily_ops_summary",
    ),
)
BUILT_TABLES = tuple(name for step in BUILD_STEPS for name in step)

# The transformation and input tables for a full rebuild of each table.
TABLE_DEFINITIONS: Mapping[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "stg_airports": (staging.stage_airports, ["raw_airports"]),
    "stg_carriers": (staging.stage_carriers, ["raw_carriers"]),
    "stg_weather": (staging.stage_weather, ["raw_weather"]),
    "fact_flights": (facts.fact_flights, ["stg_flights"]),
    "dim_airport": (dimensions.dim_airport, ["stg_airports"]),
    "dim_airline": (dimensions.dim_airline, ["stg_carriers"]),
    "fact_flight_delays": (facts.fact_flight_delays, ["fact_flights"]),
    # The date range comes from the fact table, which retains flights that are no longer in the raw layer.
    "dim_date": (dimensions.dim_date, ["fact_flights"]),
    "operational_kpis": (marts.operational_kpis, ["fact_flights", "dim_airline"]),
    "route_performance": (marts.route_performance, ["fact_flights"]),
    "delay_trends": (marts.delay_trends, ["fact_flights"]),
    "cancellations": (marts.cancellations, ["fact_flights", "dim_airline"]),
    "daily_ops_summary": (marts.daily_ops_summary, ["fact_flights"]),
}


@dataclass(frozen=True)
class BuildOptions:
    """Build configuration. `only` selects the tables to write; their input tables must already exist."""

    feed: str = OPERATIONAL
    only: Collection[str] | None = None
    full_refresh: bool = False
    lookback_days: int = incremental.LOOKBACK_DAYS
    clock: datetime | None = None

    def __post_init__(self) -> None:
        unknown_tables = sorted(set(self.only or ()) - set(BUILT_TABLES))
        if unknown_tables:
            raise ValueError(f"no such tables: {', '.join(unknown_tables)}")


@dataclass(frozen=True)
class BuildResult:
    """The build mode and ignored flight count (see `incremental.RefreshResult`), plus all test results."""

    mode: str
    ignored_flights: int
    tests: list[CheckResult]

    @property
    def failures(self) -> list[CheckResult]:
        """The tests that failed."""
        return [test for test in self.tests if not test.success]

    @property
    def succeeded(self) -> bool:
        """Whether every test passed."""
        return not self.failures


def build(
    warehouse: Warehouse,
    options: BuildOptions = BuildOptions(),
    raw: Mapping[str, DataFrame] | None = None,
) -> BuildResult:
    """Write the tables and test the stored data. Record the feed if all tables were built and all tests pass."""
    return finish_build(warehouse, options, write_tables(warehouse, options, raw))


def finish_build(
    warehouse: Warehouse,
    options: BuildOptions,
    refresh_result: incremental.RefreshResult,
) -> BuildResult:
    """Test the written tables, and record the feed if all tables were built and all tests pass."""
    result = BuildResult(*refresh_result, check_warehouse(warehouse, options.only))
    for test in result.failures:
        logger.warning(
            "%s.%s fails %s (%d)",
            test.table_name,
            test.column_name,
            test.check_name,
            test.unexpected_count,
        )
    if result.succeeded and options.only is None:
        warehouse.record_feed(options.feed)
    return result


def write_tables(
    warehouse: Warehouse,
    options: BuildOptions = BuildOptions(),
    raw: Mapping[str, DataFrame] | None = None,
) -> incremental.RefreshResult:
    """Write the tables without testing them. DataFrames in `raw` override the warehouse's raw tables."""
    mode = (
        incremental.FULL
        if options.full_refresh
        else incremental.resolve_build_mode(warehouse, options.feed)
    )
    is_incremental = mode == incremental.INCREMENTAL
    properties = {"feed": options.feed}
    ignored_counts = []
    fact = warehouse.table("fact_flights")
    staged = warehouse.table("stg_flights")

    def read_input(name: str) -> DataFrame:
        return raw[name] if raw and name in raw else warehouse.read(name)

    def read_sources() -> tuple[DataFrame, DataFrame]:
        return read_input("raw_flights"), read_input("raw_airports")

    def build_full(name: str) -> DataFrame:
        transform, inputs = TABLE_DEFINITIONS[name]
        return transform(*map(read_input, inputs))

    def write_table(name: str) -> None:
        table = warehouse.table(name)
        if name == "stg_flights":
            cleaned = staging.stage_flights(*read_sources(), few_repeats=True)
            table.replace(
                staging.with_cancellation_reasons(
                    cleaned, incremental.read_cancellation_reasons(warehouse)
                ),
                properties,
            )
        elif name == "fact_flights" and is_incremental:
            ignored_counts.append(
                incremental.merge_fact(
                    fact, *read_sources(), options.lookback_days, staged=staged
                )
            )
        elif name == "fact_flights":
            # The staged flights have the same partitioning as the fact table, so no shuffle is needed.
            table.replace(
                build_full(name),
                properties
                | incremental.get_watermark_properties(read_input("raw_flights")),
                clustered=True,
            )
        elif name == "dim_airline_snapshot":
            snapshot = read_input("stg_carriers").withColumns(
                column_map(loaded_at=literal(options.clock or utc_now()))
            )
            incremental.snapshot_carriers(table, snapshot)
        elif name == "flight_features":
            refresh_features(
                table,
                fact,
                read_input("dim_airline"),
                rebuild=not is_incremental or options.only is not None,
            )
        elif name == "daily_ops_summary" and is_incremental:
            incremental.refresh_summary(table, fact, options.lookback_days)
        else:
            table.replace(build_full(name), properties, clustered=True)

    for step in BUILD_STEPS:
        selected_tables = [
            name for name in step if options.only is None or name in options.only
        ]
        map_concurrently(warehouse.spark, write_table, selected_tables)
    return incremental.RefreshResult(mode, sum(ignored_counts))
