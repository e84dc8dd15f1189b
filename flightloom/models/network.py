"""Route network models: airport traffic, distances, connectivity and delay propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightloom.functions.expressions import case_when, aliased_columns
from flightloom.functions.flights import NOT_CANCELLED, ROUTE_COLUMNS
from flightloom.functions.geo import great_circle_miles
from flightloom.functions.numbers import ratio
from flightloom.operators.chains import find_chain_roots
from flightloom.operators.graph import compute_shortest_path_lengths
from flightloom.operators.ordered import MAX_GROUP_ROWS, with_previous_row

# A rotation is one aircraft's legs on one day. Legs without a tail number or scheduled departure are excluded.
ROTATION_KEY = ("tail_number", "flight_date")
LEG_ORDER = ("scheduled_departure_min", "flight_id")
IN_ROTATION = "tail_number IS NOT NULL AND scheduled_departure_min IS NOT NULL"

# Reasons the previous leg cannot be the aircraft's inbound flight. The first matching rule is reported.
MISCONNECTION_RULES = {
    "same_departure_time": "previous.scheduled_departure_min = scheduled_departure_min",
    "other_airport": "previous.dest_airport <> origin_airport",
    "after_cancellation": "previous.is_cancelled",
    "after_diversion": "previous.is_diverted",
}

# A leg inherits delay when it reports late-aircraft minutes and the previous leg arrived late at this leg's origin.
INHERITS_DELAY = "this.late_aircraft_delay_min > 0 AND previous.arr_delay_min > 0 AND previous.dest_airport = this.origin_airport"


def airport_traffic(fact: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Compute every airport's flight count and on-time rate as an origin and as a destination."""
    per_route = fact.groupBy(*ROUTE_COLUMNS).agg(
        *aliased_columns(
            flights="count(*)",
            on_time="count_if(is_on_time)",
            completed="count_if(is_cancelled IS NOT TRUE)",
        )
    )
    unpivoted = per_route.selectExpr(
        "*",
        "stack(2, 'from', origin_airport, 'to', dest_airport) AS (role, airport_code)",
    )
    metrics = {}
    for role in ("from", "to"):
        role_filter = f"FILTER (WHERE role = '{role}')"
        metrics[f"flights_{role}"] = f"sum(flights) {role_filter}"
        metrics[f"on_time_rate_{role}"] = ratio(
            f"sum(on_time) {role_filter}", f"sum(completed) {role_filter}"
        )
    return dim_airport.join(
        unpivoted.groupBy("airport_code").agg(*aliased_columns(**metrics)),
        "airport_code",
        "left",
    ).selectExpr(
        "airport_code",
        "region",
        "is_major_hub",
        "latitude",
        "longitude",
        "coalesce(flights_from, 0) AS flights_from",
        "coalesce(flights_to, 0) AS flights_to",
        "on_time_rate_from",
        "on_time_rate_to",
    )


def route_distance(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the flight count and great-circle distance for every directed route."""
    routes = flights.groupBy(*ROUTE_COLUMNS).agg(*aliased_columns(flights="count(*)"))
    for endpoint, alias in zip(ROUTE_COLUMNS, ("here", "there")):
        coordinates = airports.selectExpr(
            f"airport_code AS {endpoint}", f"struct(latitude, longitude) AS {alias}"
        )
        routes = routes.join(coordinates, endpoint, "left")
    miles = great_circle_miles(
        "here.latitude", "here.longitude", "there.latitude", "there.longitude"
    )
    return routes.selectExpr(
        *ROUTE_COLUMNS, "flights", f"round({miles}, 1) AS great_circle_miles"
    )


def compute_min_legs(routes: DataFrame) -> DataFrame:
    """Compute the minimum number of legs between each pair of airports connected by `routes`."""
    return compute_shortest_path_lengths(routes, *ROUTE_COLUMNS).withColumnRenamed(
        "hops", "min_legs"
    )


def knock_on_delay_roots(
    stg_flights: DataFrame, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Trace each leg with late-aircraft minutes back to the leg in its rotation where the delay originated."""
    legs = stg_flights.filter(f"{NOT_CANCELLED} AND {IN_ROTATION}").select(
        *ROTATION_KEY,
        *LEG_ORDER,
        *ROUTE_COLUMNS,
        "arr_delay_min",
        "late_aircraft_delay_min",
    )
    return (
        find_chain_roots(legs, ROTATION_KEY, LEG_ORDER, INHERITS_DELAY, max_rows)
        .filter("late_aircraft_delay_min > 0")
        .selectExpr(
            "flight_id",
            "late_aircraft_delay_min",
            "root.flight_id AS root_flight_id",
            "root.origin_airport AS root_airport",
            "root.arr_delay_min AS root_arr_delay_min",
            "int(depth) AS chain_depth",
        )
    )


def find_misconnected_aircraft(
    stg_flights: DataFrame, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return flown legs that do not connect to the previous leg in their rotation, with the `reason`.

    Identical departure times or mismatched airports suggest a wrong tail number or a missing flight. After a
    cancellation or diversion, the aircraft must have been repositioned by a movement that is not in the feed.
    """
    legs = stg_flights.filter(IN_ROTATION).select(
        *ROTATION_KEY,
        *LEG_ORDER,
        *ROUTE_COLUMNS,
        "carrier_code",
        "is_cancelled",
        "is_diverted",
    )
    return (
        with_previous_row(legs, ROTATION_KEY, LEG_ORDER, max_rows)
        .filter(NOT_CANCELLED)
        .selectExpr(
            "flight_id",
            *ROTATION_KEY,
            "carrier_code",
            "origin_airport",
            "previous.flight_id AS previous_flight_id",
            "previous.dest_airport AS previous_dest_airport",
            f"{case_when(MISCONNECTION_RULES)} AS reason",
        )
        .filter("reason IS NOT NULL")
    )
