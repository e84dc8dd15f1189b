"""The airport, airline and date dimensions of the star schema, and the SCD Type 2 carrier history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightloom.functions.dates import calendar_fields
from flightloom.functions.expressions import aliased_columns
from flightloom.functions.flights import carrier_type, region
from flightloom.functions.keys import surrogate_key
from flightloom.models.staging import stage_carriers
from flightloom.operators.history import extend_history, join_as_of, versions_of

# Minimum hub weight, on a scale of 1 to 10, for an airport to count as a major hub.
MAJOR_HUB_WEIGHT = 7

# A change in any of these columns creates a new carrier version.
TRACKED_CARRIER_COLUMNS = ("carrier_name", "is_low_cost", "fleet_size")


def dim_airport(stg_airports: DataFrame) -> DataFrame:
    """Build the airport dimension from staged airports, adding a surrogate key, hub flag and reporting region."""
    return stg_airports.selectExpr(
        f"{surrogate_key('airport_code')} AS airport_key",
        "*",
        f"hub_weight >= {MAJOR_HUB_WEIGHT} AS is_major_hub",
        f"{region('state')} AS region",
    )


def dim_airline(stg_carriers: DataFrame) -> DataFrame:
    """Build the airline dimension from staged carriers, adding a surrogate key and carrier type."""
    return stg_carriers.selectExpr(
        f"{surrogate_key('carrier_code')} AS airline_key",
        "carrier_code",
        "carrier_name",
        "is_low_cost",
        f"{carrier_type('is_low_cost')} AS carrier_type",
        "fleet_size",
        "founded_year",
    )


def dim_date(flights: DataFrame) -> DataFrame:
    """Build the date dimension from the first flight date to the last, including days without flights."""
    date_range = flights.agg(
        *aliased_columns(days="sequence(min(flight_date), max(flight_date))")
    )
    return date_range.selectExpr("explode(days) AS calendar_day").select(
        *aliased_columns(**calendar_fields("calendar_day"))
    )


def build_carrier_history(
    carrier_snapshots: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Build SCD Type 2 history from full snapshots of the carrier list, extending `history` if given."""
    staged_snapshots = stage_carriers(carrier_snapshots, "loaded_at")
    if history is None:
        return versions_of(
            staged_snapshots, "carrier_code", TRACKED_CARRIER_COLUMNS, "loaded_at"
        )
    return extend_history(
        history, staged_snapshots, "carrier_code", TRACKED_CARRIER_COLUMNS, "loaded_at"
    )


def with_carrier_as_of(flights: DataFrame, history: DataFrame) -> DataFrame:
    """Join each flight to the carrier attributes valid as of the start of its flight date."""
    return join_as_of(
        flights,
        history,
        "carrier_code",
        "flight_date",
        [*TRACKED_CARRIER_COLUMNS, "valid_from"],
    )
