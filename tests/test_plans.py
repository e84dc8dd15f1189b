"""Tests for the physical plan properties required to run at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from flightloom.functions.expressions import aliased_columns
from flightloom.jobs.reasons import update_cancellation_reasons
from flightloom.models.features import flight_features
from flightloom.operators import joins
from flightloom.plans import features, quality, reports, sql, star
from flightloom.session import changed_settings
from flightloom.storage.scratch import materialize
from tests.support import (
    make_airline_dim,
    airports,
    make_flight_fact,
    flight,
    table,
    values,
)

# Plan small tables like large ones: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def one_busy_slot(spark):
    """Return cleaned flights with skewed keys: a third share the same carrier, route, day and hour."""
    skewed_key_template = "if(id % 3 = 0, 0, id % {})"
    flights_df = spark.range(0, 90_000, numPartitions=8).select(
        *aliased_columns(
            flight_id="xxhash64(id)",
            flight_date=f"date_add(DATE '2024-01-01', int({skewed_key_template.format(50)}))",
            carrier_code="'XA'",
            origin_airport=f"string({skewed_key_template.format(7)})",
            dest_airport="'BBB'",
            scheduled_departure_ts="TIMESTAMP_NTZ '2024-01-01 10:00:00'",
            distance_miles="700D",
            dep_delay_min="int(id % 40)",
            is_cancelled="false",
        )
    )
    return materialize(flights_df)


def test_mart_prunes_columns_and_deduplicates_before_shuffle(spark, sample_dir, plan):
    result_df = reports.bucket_distribution(spark, sample_dir)
    read_schema = re.search(
        r"ReadSchema: struct<(flight_id.*)>", plan(result_df, "formatted")
    )[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "flight_id",
        "origin",
        "dest",
        "arr_delay_min",
        "loaded_at",
    ]
    assert re.search(
        r"Exchange hashpartitioning\(flight_id.*\n.*WindowGroupLimit.*Partial",
        plan(result_df),
    )
    assert plan(result_df).count("Exchange hashpartitioning") == 2


def test_features_broadcast_small_aggregates(spark, one_busy_slot, plan, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1000)
    result_df = flight_features(
        one_busy_slot, materialize(make_airline_dim(spark, "XA"))
    )
    assert re.findall(r"(\w+)Join", plan(result_df)) == ["BroadcastHash"] * 4
    assert plan(result_df).count("ReadSchema: struct<flight_id") == 1


def test_features_use_skew_joins_when_aggregates_are_too_large_to_broadcast(
    spark, one_busy_slot, plan, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with changed_settings(spark, LARGE_DATA_CONF):
        result_df = flight_features(one_busy_slot, make_airline_dim(spark, "XA"))
        assert result_df.toArrow().num_rows == 90_000
        assert plan(result_df).count("skew=true") == 4


def test_merge_lookup_pushes_down_key_range_and_prunes_partitions(
    spark, warehouse, one_busy_slot, plan
):
    fact_table = warehouse.table("fact_flights")
    fact_table.replace(one_busy_slot)
    matched_df = fact_table.matching(
        spark.range(5, 9).toDF("flight_id"), "flight_id", since=date(2024, 2, 3)
    )
    assert "GreaterThanOrEqual(flight_id,5), LessThanOrEqual(flight_id,8)" in plan(
        matched_df, "formatted"
    )
    assert all("period=2024-02" in path for path in matched_df.inputFiles())


def test_join_group_summary_splits_skewed_partitions(spark, one_busy_slot, plan):
    with changed_settings(spark, LARGE_DATA_CONF):
        result_df = joins.join_group_summary(
            one_busy_slot, one_busy_slot.groupBy("flight_date").count(), ["flight_date"]
        )
        assert result_df.toArrow().num_rows == 90_000
        assert "skew=true" in plan(result_df)


@pytest.fixture
def writes(spark, plan, monkeypatch):
    """Capture the physical plan and concurrent file writer limit of each table's latest write, keyed by table name."""
    captured_writes = {}
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path, **options):
        captured_writes[path.split("/")[-3]] = plan(writer._df), int(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured_writes


def test_cancellation_reason_update_writes_without_shuffle_or_sort(
    spark, warehouse, writes, tmp_path
):
    warehouse.table("fact_flights").replace(
        make_flight_fact(
            spark, [flight(1), flight(2, cancelled=1, cancellation_code="A")]
        )
    )
    warehouse.table("dim_airline").replace(make_airline_dim(spark, "XA"))
    (tmp_path / "reasons.csv").write_text(
        "cancellation_code,cancellation_reason\nA,Crew\n"
    )
    update_cancellation_reasons(warehouse, str(tmp_path / "reasons.csv"))
    assert values(
        warehouse.read("fact_flights"), "flight_id", "cancellation_reason"
    ) == {1: None, 2: "Crew"}
    write_plan, max_writers = writes["fact_flights"]
    assert "Scan" in write_plan and "Exchange" not in write_plan and max_writers > 1
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
