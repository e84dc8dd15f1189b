"""Boundary tests for cleaning rules, marts and features, with hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from flightloom.functions.dates import minutes_after_midnight, parse_date_strict
from flightloom.functions.expressions import literal
from flightloom.functions.geo import great_circle_miles
from flightloom.functions.keys import row_hash
from flightloom.functions.numbers import midpoint, rounded_percent, parse_rounded_int
from flightloom.functions.text import title_case
from flightloom.models import dashboard, dimensions, features, marts, measures, staging
from tests.support import (
    DAY,
    make_airline_dim,
    airports,
    make_flight_fact,
    flight,
    make_df,
    rows,
    make_staged_flights,
    table,
    values,
)


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (literal("it's a \\ ${path}"), "it's a \\ ${path}"),
        (title_case(literal(" A/B c o'HARE-x éTÉ ")), "A/b C O'hare-x Été"),
        (minutes_after_midnight("5"), 5),
        (minutes_after_midnight("730"), 450),
        (minutes_after_midnight("2400"), 1440),
        (parse_rounded_int("'12.00'"), 12),
        (parse_rounded_int("'2.5'"), 2),
        (parse_rounded_int("'-3.5'"), -4),
        (parse_rounded_int("'2.50000000000000000001'"), 3),
        (parse_date_strict("'2024-02-29'"), date(2024, 2, 29)),
        (parse_date_strict("'2023-02-29'"), None),
        (parse_date_strict("'2024-2-9'"), None),
        (rounded_percent("201", "20000"), 1.01),
        (rounded_percent("-201", "20000"), -1.01),
        (rounded_percent("1", "0"), None),
        (f"round({midpoint('100.1D', '100.8D')}, 1)", 100.5),
        (f"{row_hash(['int(NULL)', '5'])} = {row_hash(['5', 'int(NULL)'])}", False),
        (f"round({great_circle_miles('0', '0', '0', '90')})", 6218),
        (f"round({great_circle_miles('45', '10', '-45', '-170')})", 12437),
        (great_circle_miles("double(NULL)", "0", "0", "90"), None),
    ],
    ids=lambda value: str(value)[:30],
)
def test_expression(spark, expression, expected):
    assert spark.range(1).selectExpr(expression).first()[0] == expected


def test_delay_flags_and_buckets_at_boundaries(spark):
    expected = {
        None: ("unknown", None, False),
        -9999: ("unknown", None, False),
        -1: ("early", False, True),
        0: ("on_time", False, True),
        14: ("on_time", False, True),
        15: ("minor_delay", True, False),
        59: ("minor_delay", True, False),
        60: ("major_delay", True, False),
        179: ("major_delay", True, False),
        180: ("severe_delay", True, False),
    }
    flights_df = make_staged_flights(
        spark, [flight(n, arr_delay_min=delay) for n, delay in enumerate(expected)]
    )
    actual = rows(flights_df, "flight_id", "delay_bucket", "is_delayed", "is_on_time")
    assert [row[1:] for row in actual] == list(expected.values())


def test_invalid_latest_record_does_not_fall_back_to_older_version(spark):
    correction = flight(1, dest="ZZZ", loaded_at=datetime(2024, 4, 1))
    assert rows(
        make_staged_flights(spark, [flight(1), correction, flight(2), flight(2)]),
        "flight_id",
    ) == [(2,)]


def test_deduplication_breaks_ties_within_batch_by_greatest_row(spark):
    raw_df = table(
        spark,
        "raw_flights",
        [flight(1, dep_delay_min=delay) for delay in (None, 9, -4)],
    )
    assert rows(staging.stage_flights(raw_df, airports(spark)), "dep_delay_min") == [
        (9,)
    ]


def test_departure_time_is_wall_clock(spark):
    dst_start_date = date(2024, 3, 10)
    flights_df = make_staged_flights(
        spark,
        [
            flight(n, flight_date=dst_start_date, scheduled_departure_min=n)
            for n in (150, 1440)
        ],
    )
    assert rows(flights_df, "scheduled_departure_ts") == [
        (datetime(2024, 3, 10, 2, 30),),
        (datetime(2024, 3, 11),),
    ]


def test_date_dimension_has_no_gaps_and_uses_iso_weeks(spark):
    dim_date_df = dimensions.dim_date(
        make_df(
            spark, "flight_date date", [(date(2024, 12, 28),), (date(2024, 12, 30),)]
        )
    )
    assert rows(
        dim_date_df,
        "date_key",
        "day_name",
        "day_of_week",
        "is_weekend",
        "year",
        "week_of_year",
    ) == [
        (20241228, "Saturday", 6, True, 2024, 52),
        (20241229, "Sunday", 0, True, 2024, 52),
        (20241230, "Monday", 1, False, 2024, 1),
    ]


def test_kpis_count_diverted_as_flown_and_null_status_as_neither_flown_nor_cancelled(
    spark,
):
    flights = [
        flight(1, arr_delay_min=-5),
        flight(2, arr_delay_min=-10, diverted=1),
        flight(3, arr_delay_min=99, cancelled=1, nas_delay_min=4),
        flight(4, arr_delay_min=30, cancelled=None, security_delay_min=30),
        flight(5, carrier_code="XB", cancelled=1),
        flight(6, carrier_code="??"),
    ]
    kpis_df = marts.operational_kpis(
        make_flight_fact(spark, flights), make_airline_dim(spark, "XA", "XB", "XC")
    )
    columns = (
        "carrier_code",
        "completion_factor_pct",
        "on_time_pct",
        "avg_arr_delay_min",
        "total_delay_minutes",
    )
    assert rows(kpis_df, *columns) == [
        ("XA", 75.0, 50.0, -7.5, 34),
        ("XB", 0.0, None, None, 0),
    ]


def test_routes_require_twenty_flights_and_support_filters(spark):
    flights = [flight(n, distance_miles=100.1 + n % 2 / 10) for n in range(20)] + [
        flight(-n, dest="CCC") for n in range(1, 20)
    ]
    routes_df = marts.route_performance(make_flight_fact(spark, flights))
    assert rows(routes_df, "route", "total_flights", "avg_distance_miles") == [
        ("AAA-BBB", 20, 100.2)
    ]
    assert dashboard.filter_routes(routes_df, 20, origin="AAA", dest="BBB").count() == 1
    assert dashboard.filter_routes(routes_df, 20, dest="AAA").isEmpty()
    assert dashboard.filter_routes(routes_df, 21).isEmpty()


def test_measures_support_arbitrary_grouping_and_filters(spark):
    flights = [
        flight(1),
        flight(2, cancelled=1),
        flight(3, flight_date=DAY + timedelta(1)),
        flight(4, dest="CCC"),
    ]
    joined_df = measures.join_dimensions(
        make_flight_fact(spark, flights),
        make_airline_dim(spark, "XA"),
        dimensions.dim_airport(staging.stage_airports(airports(spark))),
    )
    bbb_measures_df = measures.compute_measures(
        joined_df,
        ["is_weekend"],
        "dest_airport = 'BBB' AND dest_region = 'West'",
        subtotals=True,
    )
    assert rows(
        bbb_measures_df, "is_weekend", "total_flights", "completed_flights"
    ) == [
        ("(all)", 3, 2),
        ("false", 2, 1),
        ("true", 1, 1),
    ]
    assert rows(
        measures.compute_measures(joined_df),
        "total_flights",
        "cancellation_rate",
        "on_time_rate",
    ) == [(4, 0.25, 1.0)]


def test_rolling_window_covers_thirty_calendar_days_excluding_current_day(spark):
    delays_by_age = {0: 99, 1: 99, 30: 0, 31: 99, 300: 99}
    flights = [
        flight(age, flight_date=DAY - timedelta(age), dep_delay_min=delay)
        for age, delay in delays_by_age.items()
    ]
    features_df = features.flight_features(
        make_staged_flights(spark, flights), make_airline_dim(spark, "XA")
    )
    assert rows(
        features_df,
        "flight_id",
        "route_flights_30d",
        "route_delay_rate_30d",
        "carrier_delay_rate_30d",
    ) == [
        (0, 2, 0.5, 0.5),
        (1, 2, 0.5, 0.5),
        (30, 1, 1.0, 1.0),
        (31, 0, 0.0, 0.0),
        (300, 0, 0.0, 0.0),
    ]


def test_congestion_counts_other_carriers_and_optionally_cancelled_flights(spark):
    flights_df = make_staged_flights(
        spark, [flight(1), flight(2, carrier_code="??"), flight(3, cancelled=1)]
    )
    for context, expected in (
        (features.CONGESTION, 2),
        (features.PLANNED_CONGESTION, 3),
    ):
        features_df = features.flight_features(
            flights_df, make_airline_dim(spark, "XA"), [context]
        )
        assert rows(features_df, "flight_id", "scheduled_departures_hour") == [
            (1, expected)
        ]


def test_congestion_median_rounds_half_to_even(spark):
    schema_ddl = "origin_airport string, dep_hour int, scheduled_departures_hour bigint"
    congestion_df = make_df(
        spark,
        schema_ddl,
        [("A", 1, 2), ("A", 1, 3), ("A", 2, 3), ("A", 2, 4), ("A", None, None)],
    )
    assert values(
        features.congestion_lookup(congestion_df),
        "dep_hour",
        "scheduled_departures_hour",
    ) == {1: 2, 2: 4}
