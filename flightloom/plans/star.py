"""Staging tables, dimensions and facts, computed directly from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightloom.models import dimensions, facts, measures, staging, weather
from flightloom.sources.tables import read_table


def stg_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per flight, with decoded reason, on-time flags and delay bucket."""
    raw_flights = read_table(spark, data_dir, "raw_flights")
    return staging.stage_flights(
        raw_flights, read_table(spark, data_dir, "raw_airports"), settle_conflicts=False
    )


def stg_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned row per airport code."""
    return staging.stage_airports(read_table(spark, data_dir, "raw_airports"))


def stg_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per carrier code."""
    return staging.stage_carriers(read_table(spark, data_dir, "raw_carriers"))


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned daily weather, keeping missing precipitation identifiable."""
    return staging.stage_weather(read_table(spark, data_dir, "raw_weather"))


def dim_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport dimension, with surrogate key, hub flag and region."""
    return dimensions.dim_airport(stg_airports(spark, data_dir))


def dim_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airline dimension, with surrogate key and carrier type."""
    return dimensions.dim_airline(stg_carriers(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, covering every day in the flights' date range."""
    return dimensions.dim_date(stg_flights(spark, data_dir))


def fact_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main fact table: one row per flight, with foreign keys to the date, airport and airline dimensions."""
    return facts.fact_flights(stg_flights(spark, data_dir))


def fact_flight_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delay fact table: one row per delayed flight and contributing cause."""
    return facts.fact_flight_delays(fact_flights(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize flights with carrier, calendar, origin and destination attributes, for tools that need one table."""
    return measures.join_dimensions(
        fact_flights(spark, data_dir),
        dim_airline(spark, data_dir),
        dim_airport(spark, data_dir),
    )


def carrier_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to the carrier attributes valid as of its flight date."""
    flights = stg_flights(spark, data_dir).select(
        "flight_id", "flight_date", "carrier_code"
    )
    history = dimensions.build_carrier_history(
        read_table(spark, data_dir, "carrier_loads")
    )
    return dimensions.with_carrier_as_of(flights, history)


def flight_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to the weather at its origin on the flight date."""
    flights = stg_flights(spark, data_dir).select(
        "flight_id", "flight_date", "origin_airport"
    )
    return weather.with_origin_weather(
        flights, read_table(spark, data_dir, "raw_weather")
    )


def weather_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each weather observation's conditions and severity from its readings."""
    return weather.weather_severity(read_table(spark, data_dir, "raw_weather"))
