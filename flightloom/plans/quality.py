"""Data quality checks for the raw and downstream tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flightloom.functions.flights import ROUTE_COLUMNS
from flightloom.jobs.build import BuildOptions, write_tables
from flightloom.models import dimensions, features, marts
from flightloom.plans.feeds import landed_flights
from flightloom.plans.star import dim_airline, dim_airport, fact_flights, stg_flights
from flightloom.quality import integrity, reconciliation, validation
from flightloom.quality.freshness import check_freshness
from flightloom.sources.derived import derive_airports, derive_carriers
from flightloom.sources.feeds import BTS
from flightloom.sources.tables import read_raw_layer, read_table
from flightloom.storage.scratch import materialize
from flightloom.storage.warehouse import Warehouse


def validate_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the operational feed's raw tables against its 25 expectations."""
    report_path = Warehouse.scratch(spark).report_path("validation")
    report = validation.validate(
        spark,
        read_raw_layer(spark, data_dir),
        validation.OPERATIONAL_SUITE,
        report_path,
    )
    return report.to_frame(spark)


def validate_bts_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw tables derived from the BTS feed against its 18 expectations."""
    flights = materialize(landed_flights(spark, data_dir, with_places=True))
    raw_tables = {
        "raw_flights": flights,
        "raw_airports": derive_airports(
            BTS, flights, read_table(spark, data_dir, "airport_master")
        ),
        "raw_carriers": derive_carriers(
            flights, read_table(spark, data_dir, "carrier_master")
        ),
    }
    report_path = Warehouse.scratch(spark).report_path("validation")
    return validation.validate(
        spark, raw_tables, validation.BTS_SUITE, report_path
    ).to_frame(spark)


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 44 key, null, domain, relationship and range tests on freshly built tables."""
    warehouse = Warehouse.scratch(spark)
    write_tables(
        warehouse,
        BuildOptions(only=tuple(integrity.MODEL_TESTS)),
        read_raw_layer(spark, data_dir),
    )
    return integrity.results_to_dataframe(
        spark, integrity.check_warehouse(warehouse, with_assertions=False)
    )


def mart_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights without a positive distance, and routes and carriers with an out-of-range on-time percentage."""
    fact = materialize(
        fact_flights(spark, data_dir).select("flight_id", *marts.INPUT_COLUMNS)
    )
    tables = {
        "fact_flights": fact,
        "route_performance": marts.route_performance(fact),
        "operational_kpis": marts.operational_kpis(fact, dim_airline(spark, data_dir)),
    }
    return integrity.find_assertion_violations(tables)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose foreign keys have no matching dimension row."""
    columns = [
        "flight_id",
        "flight_date",
        "carrier_code",
        *ROUTE_COLUMNS,
        *integrity.FACT_FOREIGN_KEYS,
    ]
    fact = materialize(fact_flights(spark, data_dir).select(columns))
    dimension_tables = {
        "dim_date": dimensions.dim_date(fact),
        "dim_airport": dim_airport(spark, data_dir),
        "dim_airline": dim_airline(spark, data_dir),
    }
    return integrity.orphan_keys(fact, dimension_tables)


def rejected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw flight row dropped during staging, with the rejection reason."""
    raw_flights = read_table(spark, data_dir, "raw_flights")
    return reconciliation.find_rejected_flights(
        raw_flights, read_table(spark, data_dir, "raw_airports")
    )


def flight_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw flight row counts with staged and rejected counts to verify that staging loses no rows."""
    raw_flights = read_table(spark, data_dir, "raw_flights")
    return reconciliation.flight_balance(
        raw_flights, rejected_flights(spark, data_dir), stg_flights(spark, data_dir)
    )


def source_freshness(
    spark: SparkSession, data_dir: str, clock: datetime = datetime(2025, 2, 3, 12)
) -> DataFrame:
    """Check the freshness of the raw loads and the feature table as of the UTC time `clock`."""
    feature_table = features.build_labeled_schedule_features(
        stg_flights(spark, data_dir), dim_airline(spark, data_dir)
    )
    return check_freshness(
        {**read_raw_layer(spark, data_dir), "flight_features": feature_table}, clock
    )
