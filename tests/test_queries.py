"""Test named queries against their reference SQL, where available, using sample, edge-case and empty tables."""

from __future__ import annotations

from importlib import resources
from inspect import getmembers, isfunction

import pytest

from flightloom.plans import features, feeds, quality, reports, sql, star, upkeep
from flightloom.sources.feeds import BTS, KAGGLE
from tests.support import assert_matches_sql, rows, run_sql

QUERIES_WITH_SQL = [
    query
    for module in (star, reports, feeds, quality, upkeep, features)
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__
    and resources.files(sql).joinpath(f"{name}.sql").is_file()
]

# Queries that return a fixed number of rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "headline_kpis": 1,
    "cause_shares": 4,
    "required_columns": 9,
    "profile_nulls": 15,
    "flight_balance": 1,
    "source_freshness": 4,
    "export_marts": 9,
    "public_extract": 6,
}


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_handles_empty_tables(spark, empty_dir, query):
    assert len(query(spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        query.__name__, 0
    )


@pytest.mark.parametrize("feed", [BTS, KAGGLE], ids=lambda feed: feed.name)
def test_landed_flights_match_sql_and_ids_map_one_to_one_to_natural_keys(
    spark, data_dir, feed
):
    landed_df = feeds.landed_flights(spark, data_dir, feed)
    assert_matches_sql(
        landed_df.drop("flight_id"),
        sql.load_statement(f"{feed.name}_flights"),
        data_dir,
    )
    key_rows = set(rows(landed_df, "flight_id", *feed.identity))
    assert (
        len(key_rows)
        == len({row[0] for row in key_rows})
        == len({row[1:] for row in key_rows})
    )
    assert min(row[0] for row in key_rows) >= 0


def test_feed_profile_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_by_month = {
        row.pop("flight_month"): row
        for row in run_sql(
            sql.load_statement("exact_feed_profile"), data_dir
        ).to_pylist()
    }
    approx_rows = feeds.approx_feed_profile(spark, data_dir).collect()
    assert sorted(row.flight_month for row in approx_rows) == sorted(exact_by_month)
    for row in approx_rows:
        assert row.row_count == exact_by_month[row.flight_month]["row_count"]
        for column, count in exact_by_month[row.flight_month].items():
            assert row[column] == pytest.approx(count, rel=0.03)
