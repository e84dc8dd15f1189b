"""The two fact tables of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightloom.functions.dates import date_key
from flightloom.functions.expressions import literal
from flightloom.functions.flights import CAUSE_COLUMNS, NOT_CANCELLED
from flightloom.functions.keys import surrogate_key


def fact_flights(stg_flights: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build the fact table with one row per flight. Dimension keys derive from natural keys, so no join is needed."""
    return stg_flights.selectExpr(
        "flight_id",
        f"{date_key('flight_date')} AS date_key",
        f"{surrogate_key('origin_airport')} AS origin_airport_key",
        f"{surrogate_key('dest_airport')} AS dest_airport_key",
        f"{surrogate_key('carrier_code')} AS airline_key",
        "flight_date",
        "carrier_code",
        "flight_number",
        "tail_number",
        "origin_airport",
        "dest_airport",
        "scheduled_departure_ts",
        "distance_miles",
        "scheduled_air_time_min",
        "dep_delay_min",
        "arr_delay_min",
        "is_cancelled",
        "cancellation_code",
        "cancellation_reason",
        "is_diverted",
        "is_delayed",
        "is_on_time",
        "delay_bucket",
        *(f"coalesce({column}, 0) AS {column}" for column in CAUSE_COLUMNS.values()),
        *passthrough_columns,
    )


def fact_flight_delays(fact: DataFrame) -> DataFrame:
    """Unpivot late arrivals to one row per flight and cause with positive delay minutes, in a single scan."""
    stack_args = ", ".join(
        f"{literal(cause)}, {column}" for cause, column in CAUSE_COLUMNS.items()
    )
    return (
        fact.filter(f"is_delayed AND {NOT_CANCELLED}")
        .selectExpr(
            "flight_id",
            "date_key",
            "airline_key",
            "origin_airport_key",
            "dest_airport_key",
            f"stack({len(CAUSE_COLUMNS)}, {stack_args}) AS (delay_cause, delay_minutes)",
        )
        .filter("delay_minutes > 0")
    )
