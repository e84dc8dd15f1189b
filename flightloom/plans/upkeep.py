"""Build, incrementally update and publish a warehouse from the raw tables.

The raw tables contain the full load history. The incremental queries replay it: one run for the rows loaded
before each of `run_times`, and a final run for all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flightloom.functions.expressions import literal, aliased_columns
from flightloom.jobs import incremental, payload
from flightloom.jobs.build import BUILT_TABLES, TABLE_DEFINITIONS, build
from flightloom.jobs.features import refresh_features, track_departures, verify_features
from flightloom.jobs.ingest import with_load_columns
from flightloom.jobs.publish import EXPORT_TABLES, EXTRACT_TABLES, Export, Extract
from flightloom.models import marts
from flightloom.plans.features import flight_features
from flightloom.plans.feeds import derive_kaggle_airports, landed_flights
from flightloom.plans.star import dim_airline, dim_airport, fact_flights
from flightloom.quality.reconciliation import find_fact_drift
from flightloom.session import create_report_dataframe, utc_now
from flightloom.sources.feeds import KAGGLE
from flightloom.sources.operational import OPERATIONAL
from flightloom.sources.tables import read_raw_layer, read_table
from flightloom.storage import files
from flightloom.storage.scratch import materialize, new_scratch_path
from flightloom.storage.warehouse import Warehouse

RUN_TIMES = (datetime(2024, 12, 1), datetime(2025, 1, 16))


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all sixteen tables, and return each table's row count and number of failed tests."""
    warehouse = Warehouse.scratch(spark)
    failed_test_tables = [
        test.table_name
        for test in build(warehouse, raw=read_raw_layer(spark, data_dir)).failures
    ]
    table_stats = (
        {
            "table_name": name,
            "row_count": row_count,
            "failed_tests": failed_test_tables.count(name),
        }
        for name, row_count in warehouse.row_counts(BUILT_TABLES).items()
    )
    return create_report_dataframe(
        spark, table_stats, "table_name string, row_count bigint, failed_tests int"
    )


def incremental_fact(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = RUN_TIMES,
    lookback_days: int = incremental.LOOKBACK_DAYS,
) -> DataFrame:
    """Build the flight fact table incrementally, upserting by key within a lookback window."""
    fact_table = Warehouse.scratch(spark).table("fact_flights")
    airports_df = read_table(spark, data_dir, "raw_airports")
    for snapshot_df in _snapshots_at_run_times(
        read_table(spark, data_dir, "raw_flights"), run_times
    ):
        incremental.merge_fact(fact_table, snapshot_df, airports_df, lookback_days)
    return fact_table.read()


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incremental fact table with a full rebuild to find changes missed by the lookback window."""
    return find_fact_drift(
        incremental_fact(spark, data_dir), fact_flights(spark, data_dir)
    )


def incremental_daily_summary(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Build the daily summary incrementally, refreshing recent days on each run."""
    summary_table = Warehouse.scratch(spark).table("daily_ops_summary")
    airports_df = read_table(spark, data_dir, "raw_airports")
    for snapshot_df in _snapshots_at_run_times(
        read_table(spark, data_dir, "raw_flights"), run_times
    ):
        incremental.refresh_summary_from_raw(
            summary_table, snapshot_df, airports_df, settle_conflicts=False
        )
    return summary_table.read()


def incremental_features(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Build features incrementally and verify them against a full build. Each row records the run that last changed it."""
    warehouse = Warehouse.scratch(spark)
    departures_table = warehouse.table("stg_departures")
    features_table = warehouse.table("flight_features")
    airports_df = read_table(spark, data_dir, "raw_airports")
    airlines_df = materialize(dim_airline(spark, data_dir))
    for run_number, snapshot_df in enumerate(
        _snapshots_at_run_times(read_table(spark, data_dir, "raw_flights"), run_times),
        start=1,
    ):
        track_departures(departures_table, snapshot_df, airports_df)
        refresh_features(features_table, departures_table, airlines_df, run=run_number)
    verify_features(
        features_table.read(), materialize(flight_features(spark, data_dir))
    )
    return features_table.read()


def carrier_snapshot(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES[:1]
) -> DataFrame:
    """Build and return the SCD Type 2 carrier history."""
    history_table = Warehouse.scratch(spark).table("dim_airline_snapshot")
    for snapshot_df in _snapshots_at_run_times(
        read_table(spark, data_dir, "carrier_loads"), run_times
    ):
        incremental.snapshot_carriers(history_table, snapshot_df)
    return history_table.read()


def source_switch_refresh(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES[1:]
) -> DataFrame:
    """Switch a warehouse from Kaggle to the operational feed, and return each build's mode and daily flight counts."""
    warehouse = Warehouse.scratch(spark)
    kaggle_flights_df = with_load_columns(
        landed_flights(spark, data_dir, KAGGLE), utc_now()
    )
    airports_df = read_table(spark, data_dir, "raw_airports")
    build_inputs = [
        (KAGGLE.name, kaggle_flights_df, derive_kaggle_airports(spark, data_dir)),
        *(
            (OPERATIONAL, snapshot_df, airports_df)
            for snapshot_df in _snapshots_at_run_times(
                read_table(spark, data_dir, "raw_flights"), run_times
            )
        ),
    ]
    result_dfs = []
    for build_number, (feed, flights_df, feed_airports_df) in enumerate(
        build_inputs, start=1
    ):
        mode = incremental.refresh_flights(
            warehouse, feed, flights_df, feed_airports_df
        ).mode
        daily_counts_df = (
            warehouse.read("fact_flights")
            .groupBy("flight_date")
            .agg(*aliased_columns(flights="count(*)"))
        )
        result_dfs.append(
            daily_counts_df.select(
                *aliased_columns(
                    build_no=str(build_number),
                    feed=literal(feed),
                    build_mode=literal(mode),
                ),
                "*",
            )
        )
    return reduce(DataFrame.union, result_dfs)


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema and marts as Parquet, then read each table back to report on its rows and columns."""
    export = Export(spark, new_scratch_path(spark, "export"))
    export.write({"fact_flights": fact_flights(spark, data_dir)})
    export.write(
        _build_dimensions_and_marts(
            spark, data_dir, export.read("fact_flights"), EXPORT_TABLES
        )
    )
    return export.contents(EXPORT_TABLES)


def public_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the small public extract and return a per-table summary based only on the published data."""
    return _build_published_extract(spark, data_dir).summary()


def dashboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's JSON payload from the published extract and read it back as a DataFrame."""
    path = files.join(new_scratch_path(spark, "dashboard"), "data.json")
    payload.write_payload(_build_published_extract(spark, data_dir), path)
    return payload.read_payload(spark, path)


def _snapshots_at_run_times(
    rows: DataFrame, run_times: Sequence[datetime]
) -> list[DataFrame]:
    return [
        *(rows.filter(f"loaded_at < {literal(run_time)}") for run_time in run_times),
        rows,
    ]


def _build_dimensions_and_marts(
    spark: SparkSession, data_dir: str, fact: DataFrame, table_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Build the requested dimensions and marts for a stored fact table, excluding the fact table itself."""
    star_tables = {
        "fact_flights": fact,
        "dim_airport": dim_airport(spark, data_dir),
        "dim_airline": dim_airline(spark, data_dir),
    }

    def resolve_table(name: str) -> DataFrame:
        build_fn, input_names = TABLE_DEFINITIONS[name]
        return (
            star_tables[name]
            if name in star_tables
            else build_fn(*map(star_tables.get, input_names))
        )

    return {name: resolve_table(name) for name in table_names if name != "fact_flights"}


def _build_published_extract(spark: SparkSession, data_dir: str) -> Extract:
    fact_df = materialize(fact_flights(spark, data_dir).select(*marts.INPUT_COLUMNS))
    extract = Extract(spark, new_scratch_path(spark, "extract"))
    extract.publish(
        {
            "fact_flights": fact_df,
            **_build_dimensions_and_marts(spark, data_dir, fact_df, EXTRACT_TABLES),
        },
        OPERATIONAL,
    )
    return extract
