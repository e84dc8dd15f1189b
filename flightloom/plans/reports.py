"""Marts, dashboard metrics and network analyses, computed directly from the raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from flightloom.models import dashboard, marts, measures, network, weather
from flightloom.plans.star import (
    dim_airline,
    dim_airport,
    fact_flight_delays,
    fact_flights,
    star_join,
    stg_airports,
    stg_flights,
)
from flightloom.sources.tables import read_table


def operational_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's completion factor, on-time performance and delay minutes."""
    return marts.operational_kpis(
        fact_flights(spark, data_dir), dim_airline(spark, data_dir)
    )


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations, delays and on-time performance per directed route."""
    return marts.route_performance(fact_flights(spark, data_dir))


def delay_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily delays, cancellations and delay minutes by cause."""
    return marts.delay_trends(fact_flights(spark, data_dir))


def cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation counts and shares by reason and carrier."""
    return marts.cancellations(
        fact_flights(spark, data_dir), dim_airline(spark, data_dir)
    )


def daily_ops_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily flight count, delay rate and mean combined delay."""
    return marts.daily_ops_summary(stg_flights(spark, data_dir))


def minutes_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five delay causes by total minutes."""
    return marts.minutes_by_cause(fact_flight_delays(spark, data_dir))


def bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per arrival delay bucket."""
    return marts.bucket_distribution(stg_flights(spark, data_dir))


def cancellations_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly cancellation rates per reason with the same month of the previous year."""
    return marts.cancellations_year_over_year(stg_flights(spark, data_dir))


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper percentiles of arrival delay per carrier, per origin and overall."""
    return marts.delay_percentiles(stg_flights(spark, data_dir))


def star_measures(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("carrier_type", "origin_region", "flight_month"),
    where: str | Column = "true",
) -> DataFrame:
    """Compute the sixteen BI measures for flights matching `where`, for every combination of the `by` columns."""
    return measures.compute_measures(
        star_join(spark, data_dir), by, where, subtotals=True
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide dashboard KPIs under both weightings."""
    return dashboard.headline_kpis(operational_kpis(spark, data_dir))


def carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by on-time percentage."""
    return dashboard.carrier_ranking(operational_kpis(spark, data_dir))


def cancellations_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cancellation reasons, with their counts and shares."""
    return dashboard.cancellations_by_reason(cancellations(spark, data_dir))


def reason_carrier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cancellations into a carrier-by-reason matrix."""
    return dashboard.reason_carrier_matrix(cancellations(spark, data_dir))


def cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and shares for the four delay causes in the daily trend."""
    return dashboard.cause_shares(delay_trends(spark, data_dir))


def daily_cause_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the daily delay cause totals into a long-format time series."""
    return dashboard.daily_cause_series(delay_trends(spark, data_dir))


def route_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route explorer's three preset views."""
    return dashboard.route_explorer(route_performance(spark, data_dir))


def most_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 high-volume routes with the highest mean arrival delay."""
    return dashboard.most_delayed_routes(
        dashboard.filter_routes(route_performance(spark, data_dir))
    )


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 busiest routes, binned by cancellation rate."""
    return dashboard.busiest_routes(
        dashboard.filter_routes(route_performance(spark, data_dir))
    )


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's flight counts and on-time performance as an origin and as a destination."""
    return network.airport_traffic(
        stg_flights(spark, data_dir), dim_airport(spark, data_dir)
    )


def route_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's great-circle distance."""
    return network.route_distance(
        stg_flights(spark, data_dir), stg_airports(spark, data_dir)
    )


def route_network_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs between each pair of airports over regularly served routes."""
    return network.compute_min_legs(route_performance(spark, data_dir))


def knock_on_delay_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace propagated late-aircraft delays through each aircraft's daily rotation to the originating flight."""
    return network.knock_on_delay_roots(stg_flights(spark, data_dir))


def misconnected_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights inconsistent with the aircraft's previous leg, suggesting wrong tail numbers or missing flights."""
    return network.find_misconnected_aircraft(stg_flights(spark, data_dir))


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cancellations and delays under severe and normal weather at the origin, by region."""
    observations = read_table(spark, data_dir, "raw_weather")
    return weather.weather_impact(
        fact_flights(spark, data_dir), observations, dim_airport(spark, data_dir)
    )
