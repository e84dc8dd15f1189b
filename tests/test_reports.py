"""Test dashboard metrics and feed comparisons on small datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from flightloom.models import dashboard, network
from flightloom.plans import feeds
from flightloom.quality.feeds import compare_feeds, find_master_data_gaps
from flightloom.sources.feeds import BTS, KAGGLE
from flightloom.sources.tables import read_table
from tests.support import (
    DAY,
    airport,
    make_bts_record,
    carrier,
    flight,
    make_df,
    rows,
    make_staged_flights,
    table,
    values,
)


@pytest.fixture(scope="module")
def carriers(spark):
    schema = (
        "carrier_code string, carrier_name string, total_flights bigint, cancelled_flights bigint,"
        " diverted_flights bigint, on_time_pct double, avg_arr_delay_min double"
    )
    kpis = [
        ("XB", "B", 60, 10, 10, 80.0, 5.0),
        ("XA", "A", 30, 20, 0, 80.0, 20.0),
        ("XC", "C", 10, 10, 0, None, None),
    ]
    return make_df(spark, schema, kpis)


def test_headline_kpis_weight_carriers_by_total_and_completed_flights(carriers):
    assert rows(dashboard.headline_kpis(carriers)) == [
        (100, 40, 40.0, 72.0, 9.0, 80.0, 8.0)
    ]


def test_carriers_rank_by_on_time_pct_then_code_with_nulls_last(carriers):
    assert values(dashboard.carrier_ranking(carriers), "rank_no", "carrier_code") == {
        1: "XA",
        2: "XB",
        3: "XC",
    }


def test_cancellations_by_reason_and_reason_carrier_matrix(spark):
    schema = "cancellation_reason string, carrier_code string, carrier_name string, cancelled_flights bigint"
    weather_rows = [("Weather", "XA", "A", 3), ("Weather", "XB", "B", 1)]
    mart_df = make_df(
        spark,
        schema,
        [*weather_rows, ("Unknown", "XA", "A", 2), ("Carrier", "XB", "B", 2)],
    )
    by_reason = rows(
        dashboard.cancellations_by_reason(mart_df),
        "rank_no",
        "cancellation_reason",
        "share_pct",
    )
    assert by_reason == [(1, "Weather", 50), (2, "Carrier", 25), (3, "Unknown", 25)]
    assert rows(dashboard.reason_carrier_matrix(mart_df)) == [
        ("XA", "A", 0, 3, 0, 0, 2),
        ("XB", "B", 2, 1, 0, 0, 0),
    ]


def test_delay_cause_shares_and_daily_series(spark):
    schema = ", ".join(
        [
            "date_day date",
            *(f"{column} bigint" for column in dashboard.TREND_SERIES.values()),
        ]
    )
    trends_df = make_df(
        spark, schema, [(DAY, 10, 0, 5, 5), (date(2024, 3, 2), 10, 0, 0, 10)]
    )
    shares = values(dashboard.cause_shares(trends_df), "cause", "share_pct")
    assert shares == {"Carrier": 50, "Weather": 0, "NAS": 12.5, "Late aircraft": 37.5}
    first_day = values(
        dashboard.daily_cause_series(trends_df).filter("day(date_day) = 1"),
        "cause",
        "total_minutes",
    )
    assert first_day == {"Carrier": 10, "Weather": 0, "NAS": 5, "Late aircraft": 5}


def test_route_rankings_and_explorer_views(spark):
    route_metrics = {
        "A-B": (100, 9.0, 0.99),
        "A-C": (200, 9.0, 1.0),
        "B-A": (99, 30.0, 3.99),
        "C-B": (200, None, 4.0),
    }
    schema = (
        "origin_airport string, dest_airport string, route string, on_time_pct double, total_flights bigint,"
        " avg_arr_delay_min double, cancellation_pct double"
    )
    routes_df = make_df(
        spark,
        schema,
        [
            (*route.split("-"), route, 50.0, *row)
            for route, row in route_metrics.items()
        ],
    )
    assert values(
        dashboard.most_delayed_routes(routes_df, limit=2), "rank_no", "route"
    ) == {1: "B-A", 2: "A-C"}
    assert rows(
        dashboard.busiest_routes(routes_df), "rank_no", "route", "cancellation_band"
    ) == [
        (1, "A-C", "under_2"),
        (2, "C-B", "4_or_more"),
        (3, "A-B", "under_1"),
        (4, "B-A", "under_4"),
    ]
    routes_by_view = {
        "default": ["A-B", "A-C", "C-B"],
        "from_hub": ["A-B", "A-C"],
        "to_hub": ["B-A"],
    }
    expected = [
        (view, route)
        for view, view_routes in routes_by_view.items()
        for route in view_routes
    ]
    assert rows(dashboard.route_explorer(routes_df), "view_name", "route") == expected


def test_compare_feeds_reports_match_status_per_flight(spark):
    def make_bts_flight(number, **overrides):
        return make_bts_record(flight_number_reporting_airline=str(number), **overrides)

    def make_kaggle_flight(number, **overrides):
        defaults = (
            "2024-03-01",
            "xa",
            f"{number}.0",
            " AAA",
            "BBB",
            "730",
            "12",
            "3",
            "0",
            "0",
            "700",
        )
        return (
            dict(zip(KAGGLE.columns, defaults, strict=True))
            | {"file_path": "2024.csv"}
            | overrides
        )

    bts = [
        make_bts_flight(1),
        make_bts_flight(3),
        make_bts_flight(3, dest="CCC"),
        make_bts_flight(4),
        *[make_bts_flight(5, depdelay="-9999")] * 2,
    ]
    kaggle = [
        make_kaggle_flight(2),
        make_kaggle_flight(3),
        make_kaggle_flight(4, dest="", arr_delay="4"),
        make_kaggle_flight(5, dep_delay=None),
        make_kaggle_flight(6, origin=" "),
    ]
    comparison_df = compare_feeds(
        BTS, table(spark, "bts_feed", bts), KAGGLE, table(spark, "kaggle_feed", kaggle)
    )
    assert rows(
        comparison_df,
        "flight_number",
        "bts_rows",
        "kaggle_rows",
        "status",
        "differing_columns",
    ) == [
        (1, 1, 0, "bts_only", ""),
        (2, 0, 1, "kaggle_only", ""),
        (3, 2, 1, "ambiguous", ""),
        (4, 1, 1, "differ", "arr_delay_min,dest"),
        (5, 2, 1, "agree", ""),
    ]


def test_finds_master_data_gaps(spark):
    schema = (
        "feed string, flight_date date, origin string, dest string, carrier_code string"
    )
    landed_df = make_df(
        spark, schema, [("bts", DAY, "AAA", "AAA", "XA"), ("bts", DAY, "", "aaa", None)]
    )
    airport_master_df = table(spark, "airport_master", [airport("AAA")])
    carrier_master_df = table(spark, "carrier_master", [carrier("XA", founded_year=1)])
    gaps = rows(
        find_master_data_gaps(landed_df, airport_master_df, carrier_master_df),
        "code",
        "gap",
        "flight_rows",
        "row_share",
    )
    assert gaps == [("AAA", "incomplete", 1, 0.5), ("aaa", "unlisted", 1, 0.5)]


@pytest.mark.parametrize(
    "group", ["origin", "carrier_code", "trunc(flight_date, 'month')"]
)
def test_sample_preserves_group_shares_within_half_a_percentage_point(
    spark, sample_dir, group
):
    def compute_shares(flights_df):
        counts = dict(
            flights_df.selectExpr(f"{group} AS name").groupBy("name").count().collect()
        )
        return {name: count / sum(counts.values()) for name, count in counts.items()}

    population_shares = compute_shares(read_table(spark, sample_dir, "raw_flights"))
    sample_shares = dict.fromkeys(population_shares, 0) | compute_shares(
        feeds.fixed_size_sample(spark, sample_dir, size=25_000)
    )
    assert sample_shares == pytest.approx(population_shares, abs=0.005)


def test_misconnected_legs_get_first_matching_reason(spark):
    def make_leg(number, origin, dest, **overrides):
        return (
            flight(
                number, origin=origin, dest=dest, scheduled_departure_min=100 * number
            )
            | overrides
        )

    legs = [
        make_leg(1, "AAA", "BBB"),
        make_leg(2, "BBB", "CCC", diverted=1),
        make_leg(3, "CCC", "AAA"),
        make_leg(4, "BBB", "CCC", cancelled=1),
        make_leg(5, "CCC", "AAA"),
        make_leg(6, "BBB", "AAA"),
        make_leg(7, "BBB", "AAA", scheduled_departure_min=600),
        make_leg(8, "BBB", "AAA", tail_number="T2"),
        make_leg(9, "BBB", "AAA", flight_date=date(2024, 3, 2)),
    ]
    assert rows(
        network.find_misconnected_aircraft(make_staged_flights(spark, legs)),
        "flight_id",
        "previous_flight_id",
        "reason",
    ) == [
        (3, 2, "after_diversion"),
        (5, 4, "after_cancellation"),
        (6, 5, "other_airport"),
        (7, 6, "same_departure_time"),
    ]
