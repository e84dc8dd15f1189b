"""Dashboard metrics, computed only from the marts and never from flight-level data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.functions.expressions import bucketize, literal, aliased_columns
from flightloom.functions.flights import ROUTE_COLUMNS, UNKNOWN
from flightloom.functions.numbers import percent, ratio_or_zero
from flightloom.models.marts import MIN_ROUTE_FLIGHTS
from flightloom.operators.leaderboard import with_rank, get_top_n
from flightloom.storage.scratch import materialize

# Default minimum flight count for a route to appear in the route lists.
BUSY_ROUTE_FLIGHTS = 100

# Maps chart labels to the four delay cause columns in the daily trend.
TREND_SERIES = {
    "Carrier": "total_carrier_delay_min",
    "Weather": "total_weather_delay_min",
    "NAS": "total_nas_delay_min",
    "Late aircraft": "total_late_aircraft_delay_min",
}

# Maps each cancellation matrix column to the reason it counts.
REASON_COLUMNS = {
    "reason_carrier": "Carrier",
    "reason_weather": "Weather",
    "reason_nas": "National Air System",
    "reason_security": "Security",
    "reason_unknown": UNKNOWN,
}

# Exclusive upper bound of each cancellation rate band, in percent.
CANCELLATION_BOUNDS = {"under_1": 1, "under_2": 2, "under_4": 4}

ROUTE_LIST_COLUMNS = (
    *ROUTE_COLUMNS,
    "route",
    "total_flights",
    "on_time_pct",
    "avg_arr_delay_min",
    "cancellation_pct",
)


def headline_kpis(operational_kpis: DataFrame) -> DataFrame:
    """Compute network-wide KPIs, weighting carrier metrics separately by total flights and by completed flights."""
    weights = {
        "total": "total_flights",
        "completed": "greatest(total_flights - cancelled_flights - diverted_flights, 0)",
    }
    metric_columns = {
        "on_time_pct": "on_time_pct",
        "avg_arr_delay": "avg_arr_delay_min",
    }
    weighted_avg_exprs = {
        f"{metric}_by_{basis}": ratio_or_zero(
            f"sum({column} * {weight})", f"sum({weight})"
        )
        for basis, weight in weights.items()
        for metric, column in metric_columns.items()
    }
    return operational_kpis.agg(
        *aliased_columns(
            total_flights="coalesce(sum(total_flights), 0)",
            cancelled_flights="coalesce(sum(cancelled_flights), 0)",
            cancellation_pct=f"coalesce({percent('sum(cancelled_flights)', 'sum(total_flights)')}, 0D)",
            **weighted_avg_exprs,
        )
    )


def carrier_ranking(operational_kpis: DataFrame) -> DataFrame:
    """Rank carriers by on-time percentage, highest first."""
    carriers = operational_kpis.select(
        "carrier_code", "carrier_name", "total_flights", "on_time_pct"
    )
    return with_rank(carriers, [F.desc_nulls_last("on_time_pct"), "carrier_code"])


def cancellations_by_reason(cancellations: DataFrame) -> DataFrame:
    """Rank cancellation reasons by flight count, with each reason's share of the total."""
    totals = cancellations.groupBy("cancellation_reason").agg(
        *aliased_columns(cancelled_flights="sum(cancelled_flights)")
    )
    shares = totals.selectExpr(
        "*",
        f"{percent('cancelled_flights', 'sum(cancelled_flights) OVER ()')} AS share_pct",
    )
    return with_rank(shares, [F.desc("cancelled_flights"), "cancellation_reason"])


def reason_carrier_matrix(cancellations: DataFrame) -> DataFrame:
    """Pivot cancellation counts to one row per carrier with cancellations and one column per reason."""
    pivot_exprs = {
        column: f"sum(if(cancellation_reason = {literal(reason)}, cancelled_flights, 0))"
        for column, reason in REASON_COLUMNS.items()
    }
    return cancellations.groupBy("carrier_code", "carrier_name").agg(
        *aliased_columns(**pivot_exprs)
    )


def daily_cause_series(delay_trends: DataFrame) -> DataFrame:
    """Unpivot the daily delay totals to one row per day and cause."""
    return delay_trends.selectExpr("date_day", _unpivot_causes_expr())


def cause_shares(delay_trends: DataFrame) -> DataFrame:
    """Return the total delay minutes for each of the four trend causes, with its share of their combined total."""
    totals = delay_trends.agg(
        *aliased_columns(
            **{
                column: f"coalesce(sum({column}), 0)"
                for column in TREND_SERIES.values()
            }
        )
    )
    return totals.selectExpr(
        _unpivot_causes_expr(), f"{' + '.join(TREND_SERIES.values())} AS all_minutes"
    ).selectExpr(
        "cause",
        "total_minutes",
        f"coalesce({percent('total_minutes', 'all_minutes')}, 0D) AS share_pct",
    )


def filter_routes(
    route_performance: DataFrame,
    min_flights: int = BUSY_ROUTE_FLIGHTS,
    origin: str | Column | None = None,
    dest: str | Column | None = None,
) -> DataFrame:
    """Return routes with at least `min_flights` flights, optionally filtered by origin and destination."""
    routes = route_performance.filter(f"total_flights >= {min_flights}")
    for airport_column, airport in zip(ROUTE_COLUMNS, (origin, dest)):
        if airport is not None:
            routes = routes.filter(F.col(airport_column) == airport)
    return routes


def route_explorer(route_performance: DataFrame) -> DataFrame:
    """Build the explorer's preset views by `view_name`: busy routes, and all routes from and to the busiest origin."""
    routes = materialize(route_performance)
    departures = routes.groupBy("origin_airport").agg(
        *aliased_columns(flights="sum(total_flights)")
    )
    hub = departures.selectExpr(
        "min_by(origin_airport, struct(-flights, origin_airport))"
    ).scalar()
    busy_routes = filter_routes(routes).selectExpr("'default' AS view_name", "*")
    outbound_routes = filter_routes(routes, MIN_ROUTE_FLIGHTS, origin=hub).selectExpr(
        "'from_hub'", "*"
    )
    inbound_routes = filter_routes(routes, MIN_ROUTE_FLIGHTS, dest=hub).selectExpr(
        "'to_hub'", "*"
    )
    return busy_routes.union(outbound_routes).union(inbound_routes)


def most_delayed_routes(routes: DataFrame, limit: int = 25) -> DataFrame:
    """Return the top `limit` routes by average arrival delay."""
    routes_with_delay_data = routes.filter("avg_arr_delay_min IS NOT NULL").select(
        *ROUTE_LIST_COLUMNS
    )
    return get_top_n(
        routes_with_delay_data,
        [F.desc("avg_arr_delay_min"), F.desc("total_flights"), *ROUTE_COLUMNS],
        limit,
    )


def busiest_routes(routes: DataFrame, limit: int = 500) -> DataFrame:
    """Return the top `limit` routes by flight count, with their cancellation rate band."""
    banded_routes = routes.selectExpr(
        *ROUTE_LIST_COLUMNS,
        f"{bucketize('cancellation_pct', CANCELLATION_BOUNDS, '4_or_more')} AS cancellation_band",
    )
    return get_top_n(banded_routes, [F.desc("total_flights"), *ROUTE_COLUMNS], limit)


def _unpivot_causes_expr() -> str:
    stack_args = ", ".join(
        f"{literal(cause)}, {column}" for cause, column in TREND_SERIES.items()
    )
    return f"stack({len(TREND_SERIES)}, {stack_args}) AS (cause, total_minutes)"
