"""Staging models: raw tables cleaned and deduplicated to one row per flight, airport and carrier."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom import schemas
from flightloom.functions.dates import local_timestamp
from flightloom.functions.expressions import literal
from flightloom.functions.flights import (
    ARRIVED_LATE,
    CAUSE_COLUMNS,
    ROUTE_COLUMNS,
    UNKNOWN_DELAY,
    cancellation_reason,
    delay_bucket,
)
from flightloom.functions.text import normalised_code, null_if_blank, title_case
from flightloom.operators.joins import with_membership_flag
from flightloom.operators.latest import first_per_key, first_per_rarely_repeated_key


def deduplicate_flights(
    raw_flights: DataFrame, settle_conflicts: bool = True, few_repeats: bool = False
) -> DataFrame:
    """Return the most recently loaded raw record for each flight.

    A file feed can contain conflicting records for a flight in the same load. Ties are broken by sorting on the
    remaining columns in schema order, descending with nulls last. If tied records are always exact duplicates,
    disabling `settle_conflicts` lets Spark prune unused columns from the scan and shuffle. Set `few_repeats` for a
    stored table with few duplicates, as is the case for all feeds, to shuffle only the duplicated flights.
    """
    tie_breakers = [
        f"{column} DESC"
        for column in schemas.FLIGHTS
        if settle_conflicts and column != "flight_id"
    ]
    deduplicate = first_per_rarely_repeated_key if few_repeats else first_per_key
    return deduplicate(raw_flights, ["flight_id"], ["loaded_at DESC", *tie_breakers])


def clean_flights(raw_flights: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Normalise codes, flags and sentinels, and derive the cancellation reason, punctuality flags and delay bucket."""
    cleaned = raw_flights.selectExpr(
        "flight_id",
        "flight_date",
        f"{normalised_code('carrier_code')} AS carrier_code",
        "flight_number",
        f"{null_if_blank('tail_number')} AS tail_number",
        f"{normalised_code('origin')} AS origin_airport",
        f"{normalised_code('dest')} AS dest_airport",
        "scheduled_departure_min",
        f"{local_timestamp('flight_date', 'scheduled_departure_min')} AS scheduled_departure_ts",
        "distance_miles",
        "scheduled_air_time_min",
        f"nullif(dep_delay_min, {UNKNOWN_DELAY}) AS dep_delay_min",
        f"nullif(arr_delay_min, {UNKNOWN_DELAY}) AS arr_delay_min",
        "cancelled <> 0 AS is_cancelled",
        f"{null_if_blank('cancellation_code')} AS cancellation_code",
        "diverted <> 0 AS is_diverted",
        *CAUSE_COLUMNS.values(),
        *passthrough_cols,
    )
    return cleaned.selectExpr(
        "*",
        f"{cancellation_reason('cancellation_code')} AS cancellation_reason",
        f"{ARRIVED_LATE} AS is_delayed",
        f"{ARRIVED_LATE} IS FALSE AND is_cancelled IS NOT TRUE AND is_diverted IS NOT TRUE AS is_on_time",
        f"{delay_bucket('arr_delay_min')} AS delay_bucket",
    )


def with_cancellation_reasons(
    flights: DataFrame, reasons: Mapping[str, str] | None
) -> DataFrame:
    """Decode the cancellation codes of cleaned flights with a custom mapping. None keeps the official reasons."""
    if reasons is None:
        return flights
    return flights.withColumn(
        "cancellation_reason", F.expr(cancellation_reason("cancellation_code", reasons))
    )


def get_known_airport_codes(airports: DataFrame) -> DataFrame:
    """Return the normalised codes from a raw or staged airport table. The result may contain duplicates."""
    return airports.selectExpr(f"{normalised_code('airport_code')} AS airport_code")


def with_validity_flag(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add `is_valid` to cleaned flights: true if both origin and destination are known airports."""
    flagged = flights
    for endpoint in ROUTE_COLUMNS:
        flagged = with_membership_flag(
            flagged, endpoint, get_known_airport_codes(airports), f"{endpoint}_known"
        )
    return flagged.selectExpr(
        *flights.columns, "origin_airport_known AND dest_airport_known AS is_valid"
    )


def stage_flights(
    raw_flights: DataFrame,
    airports: DataFrame,
    settle_conflicts: bool = True,
    few_repeats: bool = False,
) -> DataFrame:
    """Return one cleaned row per flight whose latest record has a known origin and destination.

    Deduplication runs before airport validation, so a stale record never replaces an invalid latest one.
    """
    flights = clean_flights(
        deduplicate_flights(raw_flights, settle_conflicts, few_repeats)
    )
    known_codes = get_known_airport_codes(airports)
    for endpoint in ROUTE_COLUMNS:
        flights = flights.join(
            known_codes, F.expr(f"{endpoint} = airport_code"), "left_semi"
        )
    return flights


def stage_flights_since(
    raw_flights: DataFrame,
    airports: DataFrame,
    since: date,
    settle_conflicts: bool = True,
) -> DataFrame:
    """Return exactly the `stage_flights` rows dated on or after `since`, without shuffling older history.

    The latest record of such a flight is itself in that date range, so neither it nor any record that could
    supersede it predates the first load containing such a date. Earlier loads are filtered out at the scan.
    """
    is_recent = f"flight_date >= {literal(since)}"
    min_loaded_at = raw_flights.filter(is_recent).agg(F.min("loaded_at")).first()[0]
    recent_loads = raw_flights.filter(f"loaded_at >= {literal(min_loaded_at)}")
    return stage_flights(
        recent_loads, airports, settle_conflicts, few_repeats=True
    ).filter(is_recent)


def stage_airports(raw_airports: DataFrame) -> DataFrame:
    """Return the latest record per normalised airport code, with cleaned names."""
    code = normalised_code("airport_code")
    tie_breakers = [
        "airport_code",
        *(f"{column} DESC" for column in list(schemas.AIRPORTS)[1:]),
    ]
    return first_per_key(
        raw_airports, [code], ["loaded_at DESC", *tie_breakers]
    ).selectExpr(
        f"{code} AS airport_code",
        "trim(airport_name) AS airport_name",
        f"{title_case('city')} AS city",
        f"{normalised_code('state')} AS state",
        "latitude",
        "longitude",
        "tz_offset",
        "hub_weight",
    )


def stage_carriers(raw_carriers: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Deduplicate by normalised carrier code and `extra_key_cols`, keeping the row whose raw code sorts first."""
    code = normalised_code("carrier_code")
    tie_breakers = [
        "carrier_code",
        *(f"{column} DESC" for column in list(schemas.CARRIERS)[1:]),
    ]
    return first_per_key(
        raw_carriers, [code, *extra_key_cols], tie_breakers
    ).selectExpr(
        f"{code} AS carrier_code",
        "trim(carrier_name) AS carrier_name",
        "is_low_cost",
        "fleet_size",
        "founded_year",
        *extra_key_cols,
    )


def stage_weather(raw_weather: DataFrame) -> DataFrame:
    """Clean all weather observations, preserving null precipitation alongside a zero-filled column."""
    return raw_weather.selectExpr(
        "weather_date",
        f"{normalised_code('airport_code')} AS airport_code",
        "temperature_f",
        "precipitation_in",
        "precipitation_in IS NULL AS is_precip_missing",
        "coalesce(precipitation_in, 0D) AS precipitation_in_filled",
        "wind_speed_mph",
        "visibility_mi",
        "trim(conditions) AS conditions",
        "is_severe <> 0 AS is_severe",
    )
