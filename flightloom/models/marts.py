"""Analytics marts: the flight fact table aggregated by carrier, route, day and cause.

Each mart is a single aggregation of the fact table. Dimensions are joined after aggregating, so skewed carriers and
routes only shuffle their partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.functions.dates import calendar_fields, month_label
from flightloom.functions.expressions import literal, aliased_columns
from flightloom.functions.flights import (
    ARRIVED_LATE,
    CANCELLATION_REASONS,
    CAUSE_COLUMNS,
    NOT_CANCELLED,
    DEPARTED_LATE,
    ROUTE_COLUMNS,
    UNKNOWN,
    coalesce_unknown,
)
from flightloom.functions.numbers import percent, ratio, rounded_mean, rounded_percent
from flightloom.operators.leaderboard import with_rank
from flightloom.operators.ordered import compute_percentiles

# Routes with fewer flights are excluded from reports, as their rates are mostly noise.
MIN_ROUTE_FLIGHTS = 20

# Label for a rolled-up column in subtotal and total rows.
ALL = "(all)"

# Fact columns required by the carrier, route, trend and cancellation marts.
INPUT_COLUMNS = (
    "flight_date",
    "carrier_code",
    *ROUTE_COLUMNS,
    "distance_miles",
    "dep_delay_min",
    "arr_delay_min",
    "cancellation_reason",
    "is_cancelled",
    "is_diverted",
    "is_delayed",
    "is_on_time",
    *CAUSE_COLUMNS.values(),
)

TREND_CALENDAR = ("year", "month", "month_name", "day_name", "is_weekend")
TREND_CAUSES = (
    "weather_delay_min",
    "carrier_delay_min",
    "nas_delay_min",
    "late_aircraft_delay_min",
)
DELAY_PERCENTILES = {"p50": 50, "p90": 90, "p95": 95, "p99": 99}

CANCELLED_COUNT = "count_if(is_cancelled)"
ON_TIME_PCT = rounded_percent("count_if(is_on_time)", f"count_if({NOT_CANCELLED})")
MEAN_DEP_DELAY = f"avg(dep_delay_min) FILTER (WHERE {NOT_CANCELLED})"
MEAN_ARR_DELAY = f"avg(arr_delay_min) FILTER (WHERE {NOT_CANCELLED})"

# Per-flight deltas for the daily summary. They are additive, so they can also be retracted.
DAILY_DELTA_EXPRS = {
    "total_flights": "1",
    "delayed_flights": f"if({DEPARTED_LATE} OR {ARRIVED_LATE}, 1, 0)",
    "timed_flights": "if(dep_delay_min IS NOT NULL AND arr_delay_min IS NOT NULL, 1, 0)",
    "delay_minutes": "coalesce(bigint(dep_delay_min) + arr_delay_min, 0)",
}


def operational_kpis(fact: DataFrame, dim_airline: DataFrame) -> DataFrame:
    """Compute volume, completion factor, on-time rate of flown flights and delay minutes per known carrier."""
    per_carrier = fact.groupBy("carrier_code").agg(
        *aliased_columns(
            total_flights="count(*)",
            cancelled_flights=CANCELLED_COUNT,
            diverted_flights="count_if(is_diverted)",
            completion_factor_pct=rounded_percent(
                f"count(*) - {CANCELLED_COUNT}", "count(*)"
            ),
            on_time_pct=ON_TIME_PCT,
            avg_dep_delay_min=f"round({MEAN_DEP_DELAY}, 2)",
            avg_arr_delay_min=f"round({MEAN_ARR_DELAY}, 2)",
            total_delay_minutes=" + ".join(
                f"sum({column})" for column in CAUSE_COLUMNS.values()
            ),
        )
    )
    return dim_airline.select("carrier_code", "carrier_name", "carrier_type").join(
        per_carrier, "carrier_code"
    )


def route_performance(
    fact: DataFrame, min_flights: int = MIN_ROUTE_FLIGHTS
) -> DataFrame:
    """Compute cancellation, delay, on-time and distance metrics per directed route with at least `min_flights`."""
    per_route = fact.groupBy(*ROUTE_COLUMNS).agg(
        *aliased_columns(
            route="concat(origin_airport, '-', dest_airport)",
            total_flights="count(*)",
            cancelled_flights=CANCELLED_COUNT,
            cancellation_pct=rounded_percent(CANCELLED_COUNT, "count(*)"),
            avg_dep_delay_min=f"round({MEAN_DEP_DELAY}, 2)",
            avg_arr_delay_min=f"round({MEAN_ARR_DELAY}, 2)",
            on_time_pct=ON_TIME_PCT,
            avg_distance_miles=rounded_mean("distance_miles", 1),
        )
    )
    return per_route.filter(f"total_flights >= {min_flights}")


def delay_trends(fact: DataFrame) -> DataFrame:
    """Aggregate late arrivals, cancellations and `TREND_CAUSES` minutes per flight date, with calendar fields."""
    calendar_exprs = calendar_fields("flight_date")
    per_day = fact.groupBy("flight_date").agg(
        *aliased_columns(
            **{field: calendar_exprs[field] for field in TREND_CALENDAR},
            total_flights="count(*)",
            delayed_flights="count_if(is_delayed)",
            cancelled_flights=CANCELLED_COUNT,
            delayed_pct=rounded_percent("count_if(is_delayed)", "count(*)"),
            avg_arr_delay_min=f"round({MEAN_ARR_DELAY}, 2)",
            **{f"total_{column}": f"sum({column})" for column in TREND_CAUSES},
        )
    )
    return per_day.withColumnRenamed("flight_date", "date_day")


def cancellations(fact: DataFrame, dim_airline: DataFrame) -> DataFrame:
    """Count cancelled flights per reason and known carrier, with each pair's percentage of the total."""
    counts = (
        fact.filter("is_cancelled")
        .groupBy(
            *aliased_columns(
                cancellation_reason=coalesce_unknown("cancellation_reason")
            ),
            "carrier_code",
        )
        .agg(*aliased_columns(cancelled_flights="count(*)"))
    )
    return counts.join(dim_airline, "carrier_code").selectExpr(
        "cancellation_reason",
        "carrier_code",
        "carrier_name",
        "cancelled_flights",
        f"{rounded_percent('cancelled_flights', 'sum(cancelled_flights) OVER ()')} AS pct_of_all_cancellations",
    )


def compute_daily_deltas(flights: DataFrame, sign: int = 1) -> DataFrame:
    """Return each flight's deltas for the daily summary. Use `sign=-1` to produce retractions."""
    signed_exprs = {
        name: f"{sign}L * {expr}" for name, expr in DAILY_DELTA_EXPRS.items()
    }
    return flights.select("flight_date", *aliased_columns(**signed_exprs))


def aggregate_daily_deltas(deltas: DataFrame, keep_sums: bool = False) -> DataFrame:
    """Aggregate `compute_daily_deltas` output by day. `keep_sums` retains the sums needed for incremental updates."""
    totals = deltas.groupBy("flight_date").agg(
        *aliased_columns(**{name: f"sum({name})" for name in DAILY_DELTA_EXPRS})
    )
    return totals.filter("total_flights > 0").selectExpr(
        "flight_date",
        "total_flights",
        "delayed_flights",
        f"{ratio('delayed_flights', 'total_flights')} AS delay_rate",
        f"{ratio('delay_minutes', 'timed_flights')} AS avg_delay_min",
        *(("timed_flights", "delay_minutes") if keep_sums else ()),
    )


def daily_ops_summary(flights: DataFrame) -> DataFrame:
    """Compute daily flight and delay counts, the delay rate, and the mean of departure plus arrival delay.

    A flight counts as delayed if it departed or arrived late.
    """
    return aggregate_daily_deltas(compute_daily_deltas(flights))


def minutes_by_cause(fact_flight_delays: DataFrame) -> DataFrame:
    """Rank delay causes by total delay minutes."""
    totals = fact_flight_delays.groupBy("delay_cause").agg(
        *aliased_columns(total_minutes="sum(delay_minutes)")
    )
    return with_rank(totals, [F.desc("total_minutes"), "delay_cause"])


def bucket_distribution(fact: DataFrame) -> DataFrame:
    """Count flights per arrival-delay bucket."""
    return fact.groupBy("delay_bucket").agg(*aliased_columns(flights="count(*)"))


def cancellations_year_over_year(fact: DataFrame) -> DataFrame:
    """Compare monthly cancellation rates per reason year over year, to account for weather seasonality."""
    reason_map_entries = ", ".join(
        f"{literal(reason)}, count_if(is_cancelled AND {coalesce_unknown('cancellation_reason')} = {literal(reason)})"
        for reason in (*CANCELLATION_REASONS.values(), UNKNOWN)
    )
    monthly = (
        fact.groupBy(*aliased_columns(month_start="trunc(flight_date, 'month')"))
        .agg(
            *aliased_columns(
                month_flights="count(*)", reasons=f"map({reason_map_entries})"
            )
        )
        .selectExpr(
            "month_start",
            "month_flights",
            "explode(reasons) AS (cancellation_reason, cancelled_flights)",
        )
        .selectExpr(
            "*", f"{percent('cancelled_flights', 'month_flights')} AS cancellation_pct"
        )
    )
    prior_year_window = (
        "OVER (PARTITION BY cancellation_reason, month(month_start) ORDER BY year(month_start)"
        " RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    return monthly.selectExpr(
        f"{month_label('month_start')} AS flight_month",
        "cancellation_reason",
        "month_flights",
        "cancelled_flights",
        "cancellation_pct",
        f"max(cancelled_flights) {prior_year_window} AS prior_year_cancelled",
        f"max(cancellation_pct) {prior_year_window} AS prior_year_pct",
    )


def delay_percentiles(fact: DataFrame) -> DataFrame:
    """Compute median and tail arrival-delay percentiles per carrier, per origin and overall.

    Delays are whole minutes, so a histogram of distinct values is as compact as a quantile sketch and is exact.
    """
    stack_expr = f"stack(3, 'carrier', carrier_code, 'origin', origin_airport, 'all', {literal(ALL)})"
    histogram = (
        fact.filter(f"{NOT_CANCELLED} AND arr_delay_min IS NOT NULL")
        .selectExpr(f"{stack_expr} AS (group_type, group_code)", "arr_delay_min")
        .filter("group_code IS NOT NULL")
        .groupBy("group_type", "group_code", "arr_delay_min")
        .agg(*aliased_columns(flights="count(*)"))
    )
    return compute_percentiles(
        histogram,
        ["group_type", "group_code"],
        "arr_delay_min",
        "flights",
        DELAY_PERCENTILES,
    )
