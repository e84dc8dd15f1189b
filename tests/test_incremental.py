"""Tests for incremental loads: lookback boundaries, replays, restarts and feed switches."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from flightloom.jobs import incremental
from flightloom.models import staging
from flightloom.models.features import flight_features
from flightloom.storage.commits import CommitLog
from flightloom.storage.warehouse import Warehouse
from tests.support import airports, flight, rows, table, values

LATER_LOADED_AT = datetime(2024, 4, 1)


def make_flight_on_day(day, flight_id, **overrides):
    return flight(flight_id, flight_date=date(2024, 3, day), **overrides)


def run_refresh(warehouse, flights, feed="one"):
    spark = warehouse.spark
    return incremental.refresh_flights(
        warehouse, feed, table(spark, "raw_flights", flights), airports(spark)
    ).mode


def test_merge_upserts_flights_strictly_after_cutoff(spark, warehouse):
    fact_table = warehouse.table("fact_flights")
    first_batch = [
        flight(1, flight_date=date(2024, 1, 5)),
        make_flight_on_day(7, 2),
        make_flight_on_day(10, 3),
        make_flight_on_day(10, 4),
    ]
    second_batch = [
        make_flight_on_day(9, 1),
        make_flight_on_day(7, 2, arr_delay_min=50),
        make_flight_on_day(10, 4, dest="ZZZ"),
        make_flight_on_day(7, 5),
        make_flight_on_day(8, 6),
    ]
    all_flights_df = table(
        spark,
        "raw_flights",
        first_batch + [row | {"loaded_at": LATER_LOADED_AT} for row in second_batch],
    )
    incremental.merge_fact(
        fact_table, table(spark, "raw_flights", first_batch), airports(spark)
    )

    def read_fact_rows():
        return rows(
            fact_table.read().selectExpr(
                "flight_id", "day(flight_date)", "arr_delay_min"
            )
        )

    for newly_ignored_count in (2, 0):
        assert (
            incremental.merge_fact(fact_table, all_flights_df, airports(spark))
            == newly_ignored_count
        )
        assert read_fact_rows() == [
            (1, 9, 0),
            (2, 7, 0),
            (3, 10, 0),
            (4, 10, 0),
            (6, 8, 0),
        ]
    incremental.merge_fact(fact_table, all_flights_df, airports(spark), lookback_days=4)
    assert {(2, 7, 50), (5, 7, 0)} < set(read_fact_rows())


def test_incremental_staging_excludes_flight_corrected_to_before_cutoff(spark):
    raw_df = table(
        spark,
        "raw_flights",
        [
            make_flight_on_day(9, 1),
            make_flight_on_day(1, 1, loaded_at=LATER_LOADED_AT),
            make_flight_on_day(9, 2),
        ],
    )
    assert rows(
        staging.stage_flights_since(raw_df, airports(spark), date(2024, 3, 5)),
        "flight_id",
    ) == [(2,)]
    assert staging.stage_flights_since(
        raw_df, airports(spark), date(2030, 1, 1)
    ).isEmpty()


def test_summary_recomputes_from_cutoff_date_and_backfills_when_empty(spark, warehouse):
    summary_table = warehouse.table("daily_ops_summary")
    first_batch = [
        make_flight_on_day(6, 1),
        make_flight_on_day(7, 2),
        make_flight_on_day(10, 3),
    ]
    for flights in (
        [],
        first_batch,
        [*first_batch, make_flight_on_day(6, 4), make_flight_on_day(7, 5)],
    ):
        incremental.refresh_summary_from_raw(
            summary_table, table(spark, "raw_flights", flights), airports(spark)
        )
    assert list(
        values(summary_table.read(), "flight_date", "total_flights").values()
    ) == [1, 2, 1]


def test_rerun_recovers_from_failure_before_fact_commit(warehouse, monkeypatch):
    run_refresh(warehouse, [make_flight_on_day(1, 1), make_flight_on_day(10, 2)])
    all_flights = [
        make_flight_on_day(1, 1),
        make_flight_on_day(10, 2),
        make_flight_on_day(9, 3),
        make_flight_on_day(25, 4),
    ]
    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "publish", lambda *_: pytest.fail("stopped"))
        with pytest.raises(pytest.fail.Exception):
            run_refresh(warehouse, all_flights)
    assert rows(warehouse.read("fact_flights"), "flight_id") == [(1,), (2,)]

    assert run_refresh(warehouse, all_flights) == incremental.INCREMENTAL
    assert rows(warehouse.read("fact_flights"), "flight_id") == [(1,), (2,), (3,), (4,)]
    assert warehouse.row_counts(["delay_trends", "daily_ops_summary"]) == {
        "delay_trends": 4,
        "daily_ops_summary": 4,
    }


def test_failed_feed_switch_does_not_mix_feeds(warehouse, monkeypatch):
    assert run_refresh(warehouse, [make_flight_on_day(1, 1)], "one") == incremental.FULL
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "record_feed", lambda *_: pytest.fail("stopped"))
        with pytest.raises(pytest.fail.Exception):
            run_refresh(warehouse, [make_flight_on_day(20, 2)], "two")
    assert warehouse.last_feed() == "one"

    assert (
        run_refresh(
            warehouse, [make_flight_on_day(1, 1), make_flight_on_day(2, 3)], "one"
        )
        == incremental.FULL
    )
    assert rows(warehouse.read("fact_flights"), "flight_id") == [(1,), (3,)]
    assert rows(warehouse.read("daily_ops_summary"), "flight_date") == [
        (date(2024, 3, 1),),
        (date(2024, 3, 2),),
    ]


def test_fact_merge_ranks_only_duplicate_flight_ids(spark, warehouse, ranked_ids):
    raw_df = table(
        spark,
        "raw_flights",
        [*map(flight, range(9)), flight(4, loaded_at=LATER_LOADED_AT, dep_delay_min=5)],
    )
    incremental.merge_fact(warehouse.table("fact_flights"), raw_df, airports(spark))
    assert rows(warehouse.read("fact_flights"), "flight_id", "dep_delay_min") == [
        (n, 5 * (n == 4)) for n in range(9)
    ]
    assert ranked_ids == [4, 4]
