"""The feature table shared by training and scoring, and the lookup tables that serve features at request time.

History is aggregated by day before windowing, and windows end on the day before the flight, so same-day delays
never leak into the features.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from flightloom.functions.dates import day_of_week, is_weekend, is_in_dates
from flightloom.functions.expressions import literal, aliased_columns
from flightloom.functions.flights import (
    DEPARTED,
    DEPARTED_LATE,
    ROUTE_COLUMNS,
    distance_bucket,
)
from flightloom.functions.numbers import ratio_or_zero
from flightloom.operators.joins import broadcast_if_small
from flightloom.operators.ordered import with_running_totals, weighted_median
from flightloom.operators.trailing import with_trailing_sums
from flightloom.session import RowCountObserver, map_concurrently
from flightloom.storage.scratch import materialize

HISTORY_DAYS = 30
ORIGIN_HOUR_KEY = ("origin_airport", "flight_date", "dep_hour")
ROUTE_DAY_KEY = (*ROUTE_COLUMNS, "flight_date")
CARRIER_DAY_KEY = ("carrier_code", "flight_date")

# The columns known before departure, and the full set that `flight_features` reads, including outcomes.
SCHEDULE_COLUMNS = (
    "flight_id",
    "flight_date",
    "carrier_code",
    *ROUTE_COLUMNS,
    "scheduled_departure_ts",
    "distance_miles",
)
INPUT_COLUMNS = (*SCHEDULE_COLUMNS, "dep_delay_min", "is_cancelled")

_COUNT_EXPRS = {
    "day_flights": f"count_if({DEPARTED})",
    "day_late": f"count_if({DEPARTED} AND {DEPARTED_LATE})",
    "all_scheduled": "count(*)",
}


def origin_hour_congestion(flights: DataFrame) -> DataFrame:
    """Count departed and scheduled flights per origin, day and scheduled hour with at least one departure."""
    return _compute_congestion(
        _with_dep_hour(flights)
        .groupBy(*ORIGIN_HOUR_KEY)
        .agg(*aliased_columns(**_COUNT_EXPRS))
    )


def rolling_route_history(flights: DataFrame) -> DataFrame:
    """Compute daily counts and the prior 30-day delay rate per directed route and day with a departure."""
    return _compute_route_history(
        flights.groupBy(*ROUTE_DAY_KEY).agg(*aliased_columns(**_COUNT_EXPRS))
    )


def rolling_carrier_history(flights: DataFrame) -> DataFrame:
    """Compute daily counts and the prior 30-day delay rate per carrier and day with a departure."""
    return _compute_carrier_history(
        flights.groupBy(*CARRIER_DAY_KEY).agg(*aliased_columns(**_COUNT_EXPRS))
    )


def _with_dep_hour(flights: DataFrame) -> DataFrame:
    return flights.selectExpr("*", "hour(scheduled_departure_ts) AS dep_hour")


def _compute_congestion(counts: DataFrame) -> DataFrame:
    active_hours = counts.filter("dep_hour IS NOT NULL AND day_flights > 0")
    return active_hours.selectExpr(
        *ORIGIN_HOUR_KEY, "day_flights AS scheduled_departures_hour", "all_scheduled"
    )


def _compute_route_history(counts: DataFrame) -> DataFrame:
    return _compute_rolling_history(counts, ROUTE_COLUMNS, "route")


def _compute_carrier_history(counts: DataFrame) -> DataFrame:
    return _compute_rolling_history(
        counts.filter("carrier_code IS NOT NULL"), ["carrier_code"], "carrier"
    )


def _compute_rolling_history(
    counts: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    daily_counts = counts.filter("day_flights > 0").select(
        *keys, "flight_date", "day_flights", "day_late"
    )
    flights_column = f"{prefix}_flights_30d"
    late_column = f"{prefix}_late_30d"
    trailing_sums = with_trailing_sums(
        daily_counts,
        keys,
        "flight_date",
        HISTORY_DAYS,
        {flights_column: "day_flights", late_column: "day_late"},
    )
    return trailing_sums.selectExpr(
        "*", f"{ratio_or_zero(late_column, flights_column)} AS {prefix}_delay_rate_30d"
    )


def build_labeled_schedule_features(
    flights: DataFrame, dim_airline: DataFrame
) -> DataFrame:
    """Build schedule features and the `is_delayed_dep` label for each departed flight of a carrier in `dim_airline`."""
    return build_schedule_features(
        flights.filter(DEPARTED), dim_airline, f"{DEPARTED_LATE} AS is_delayed_dep"
    )


def build_schedule_features(
    schedule: DataFrame, dim_airline: DataFrame, *label_exprs: str
) -> DataFrame:
    """Build the features that need only `SCHEDULE_COLUMNS`, for flights whose carrier is in `dim_airline`."""
    return schedule.join(
        dim_airline.select("carrier_code", "carrier_type"), "carrier_code"
    ).selectExpr(
        "flight_id",
        "flight_date",
        "carrier_code",
        *ROUTE_COLUMNS,
        *label_exprs,
        "hour(scheduled_departure_ts) AS dep_hour",
        f"{day_of_week('flight_date')} AS day_of_week",
        "month(flight_date) AS month",
        f"{is_weekend('flight_date')} AS is_weekend",
        "distance_miles",
        f"{distance_bucket('distance_miles')} AS distance_bucket",
        "carrier_type",
    )


class FeatureGroup(NamedTuple):
    """A set of aggregate features: a function that summarizes flight counts, its join `key` and its output columns."""

    summarise: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    columns: Sequence[str]


CONGESTION = FeatureGroup(
    _compute_congestion, ORIGIN_HOUR_KEY, ["scheduled_departures_hour"]
)
ROUTE_HISTORY = FeatureGroup(
    _compute_route_history, ROUTE_DAY_KEY, ["route_delay_rate_30d", "route_flights_30d"]
)
CARRIER_HISTORY = FeatureGroup(
    _compute_carrier_history, CARRIER_DAY_KEY, ["carrier_delay_rate_30d"]
)

# Alternative to `CONGESTION` that matches the schedule by also counting flights that were later cancelled.
PLANNED_CONGESTION = FeatureGroup(
    _compute_congestion, ORIGIN_HOUR_KEY, ["all_scheduled AS scheduled_departures_hour"]
)

ALL_FEATURE_GROUPS = (CONGESTION, ROUTE_HISTORY, CARRIER_HISTORY)


def flight_features(
    flights: DataFrame,
    dim_airline: DataFrame,
    feature_groups: Sequence[FeatureGroup] = ALL_FEATURE_GROUPS,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Join each feature group, computed from all carriers' flights, onto `build_labeled_schedule_features`.

    One scan aggregates counts for all groups and a second joins the results, so `flights` should be a materialized
    table. The summaries scale with network size and date range rather than flight count, so they can usually be
    broadcast to avoid shuffling the flights. If `dates` is given, flights on other dates are used only as history.
    """
    keys = list(
        dict.fromkeys(column for group in feature_groups for column in group.key)
    )
    grouped_by_expr = f"concat_ws('_', {', '.join(f'if(grouping({key}) = 0, {literal(key)}, NULL)' for key in keys)})"
    grouped = _with_dep_hour(flights).groupingSets(
        [group.key for group in feature_groups], *keys
    )
    grouping_set_names = {
        tuple(group.key): "_".join(key for key in keys if key in group.key)
        for group in feature_groups
    }
    grouping_set_filters = {
        name: f"grouped_by = {literal(name)}" for name in grouping_set_names.values()
    }
    observer = RowCountObserver(
        grouped.agg(*aliased_columns(**_COUNT_EXPRS, grouped_by=grouped_by_expr)),
        **grouping_set_filters,
    )
    counts = materialize(observer.rows)

    def build_summary(group: FeatureGroup) -> DataFrame:
        name = grouping_set_names[tuple(group.key)]
        summary = group.summarise(counts.filter(grouping_set_filters[name])).selectExpr(
            *group.key, *group.columns
        )
        return broadcast_if_small(summary, observer.counts[name])

    features = build_labeled_schedule_features(
        flights if dates is None else flights.filter(is_in_dates("flight_date", dates)),
        dim_airline,
    )
    for group, group_summary in zip(
        feature_groups,
        map_concurrently(flights.sparkSession, build_summary, feature_groups),
    ):
        features = features.join(group_summary, list(group.key), "left").selectExpr(
            *features.columns, *group_summary.columns[len(group.key) :]
        )
    return features


def filter_with_lookback(
    flights: DataFrame, date_ranges: Iterable[tuple[date, date]]
) -> DataFrame:
    """Filter flights to the given date ranges plus the 30-day lookback that their features depend on."""
    extended_ranges = (
        (first_day - timedelta(days=HISTORY_DAYS), last_day)
        for first_day, last_day in date_ranges
    )
    return flights.filter(
        " OR ".join(
            f"flight_date BETWEEN {literal(start)} AND {literal(end)}"
            for start, end in extended_ranges
        )
    )


def route_lookup(features: DataFrame) -> DataFrame:
    """Return each route's latest history features and exact median distance."""
    latest_exprs = {
        column: f"max_by({column}, flight_date)"
        for column in ("route_delay_rate_30d", "route_flights_30d")
    }
    per_distance = features.groupBy(*ROUTE_COLUMNS, "distance_miles").agg(
        *aliased_columns(
            measured="count(distance_miles)",
            **latest_exprs,
            flight_date="max(flight_date)",
        )
    )
    return (
        with_running_totals(
            per_distance, ROUTE_COLUMNS, ["distance_miles"], ["measured"]
        )
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            *aliased_columns(
                **latest_exprs,
                distance_miles=f"round({weighted_median('distance_miles', 'measured')}, 1)",
            )
        )
    )


def carrier_lookup(features: DataFrame) -> DataFrame:
    """Return each carrier's type and latest trailing delay rate."""
    return features.groupBy("carrier_code", "carrier_type").agg(
        *aliased_columns(
            carrier_delay_rate_30d="max_by(carrier_delay_rate_30d, flight_date)"
        )
    )


def congestion_lookup(features: DataFrame) -> DataFrame:
    """Return the flight-weighted median congestion per origin and hour, rounded half to even.

    Flights are pre-aggregated by congestion value; each origin and hour has at most one such value per day.
    """
    group_keys = ("origin_airport", "dep_hour")
    return (
        features.filter("dep_hour IS NOT NULL")
        .groupBy(*group_keys, "scheduled_departures_hour")
        .agg(*aliased_columns(flights="count(*)"))
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                scheduled_departures_hour="bigint(rint(percentile(scheduled_departures_hour, 0.5, flights)))"
            )
        )
    )
