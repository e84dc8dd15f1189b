"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import csv
import math
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flightloom import schemas
from flightloom.models import dimensions, facts, staging

Record = dict[str, Any]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

DAY = date(2024, 3, 1)
LOAD = {
    "loaded_at": datetime(2024, 3, 2, 6),
    "source_file": "test.csv",
    "batch_id": "batch_20240302_060000",
}
AIRPORT_CODES = ("AAA", "BBB", "CCC")

# Back off between simulated executor losses so that even a slow machine can finish a stage before Spark aborts it.
INITIAL_BACKOFF_SECONDS = 0.2
BACKOFF_MULTIPLIER = 1.5


def flight(flight_id: int, **changes: Any) -> Record:
    """Build a raw flight record from defaults and the overrides in `changes`."""
    defaults = {
        "flight_id": flight_id,
        "flight_date": DAY,
        "carrier_code": "XA",
        "flight_number": 100,
        "tail_number": "T1",
        "origin": "AAA",
        "dest": "BBB",
        "scheduled_departure_min": 600,
        "distance_miles": 700.0,
        "dep_delay_min": 0,
        "arr_delay_min": 0,
        "cancelled": 0,
        "diverted": 0,
    }
    return defaults | LOAD | changes


def airport(code: str, **changes: Any) -> Record:
    """Build a raw airport record."""
    return (
        {
            "airport_code": code,
            "airport_name": f"{code} Field",
            "city": "Town",
            "state": "CA",
        }
        | LOAD
        | changes
    )


def carrier(code: str, **changes: Any) -> Record:
    """Build a raw carrier record."""
    return (
        {
            "carrier_code": code,
            "carrier_name": "Air",
            "is_low_cost": False,
            "fleet_size": 10,
        }
        | LOAD
        | changes
    )


def make_bts_record(**changes: str | None) -> Record:
    """Build a record in the Bureau of Transportation Statistics (BTS) feed format."""
    defaults = {
        "flightdate": "2024-03-01",
        "reporting_airline": "XA",
        "flight_number_reporting_airline": "100",
        "tail_number": "T1",
        "origin": "AAA",
        "origincityname": "Alder, CA",
        "originstate": "CA",
        "dest": "BBB",
        "crsdeptime": "0730",
        "depdelay": "12.00",
        "arrdelay": "3.00",
        "cancelled": "0.00",
        "diverted": "0.00",
        "distance": "700.00",
        "file_path": "2024/march (1).csv",
    }
    return defaults | changes


def make_arrow_table(schema: schemas.Schema, records: Iterable[Record]) -> pa.Table:
    """Convert records to an Arrow table, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(records),
        pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]),
    )


def table(spark: SparkSession, name: str, records: Iterable[Record]) -> DataFrame:
    """Create a DataFrame from records using the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(schemas.TABLES[name], records),
        schemas.to_ddl(schemas.TABLES[name]),
    )


def make_df(
    spark: SparkSession, schema_ddl: str, data: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = dict(column.split() for column in schema_ddl.split(","))
    return spark.createDataFrame(
        make_arrow_table(schema, (dict(zip(schema, row)) for row in data)), schema_ddl
    )


def airports(spark: SparkSession) -> DataFrame:
    """Build the raw airports table for `AIRPORT_CODES`."""
    return table(spark, "raw_airports", map(airport, AIRPORT_CODES))


def make_airline_dim(spark: SparkSession, *codes: str) -> DataFrame:
    """Build the airline dimension for the given carrier codes."""
    return dimensions.dim_airline(
        staging.stage_carriers(table(spark, "raw_carriers", map(carrier, codes)))
    )


def make_staged_flights(spark: SparkSession, flights: Iterable[Record]) -> DataFrame:
    """Build the staged flights table from raw flight records."""
    return staging.stage_flights(table(spark, "raw_flights", flights), airports(spark))


def make_flight_fact(spark: SparkSession, flights: Iterable[Record]) -> DataFrame:
    """Build the flight fact table from raw flight records."""
    return facts.fact_flights(make_staged_flights(spark, flights))


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Record]]) -> str:
    """Write input tables as Parquet and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(schemas.TABLES[name], records),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_csv(path: Path, columns: Iterable[str], records: Iterable[Record]) -> None:
    """Write the selected columns of the records to a CSV file with a header row."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, list(columns), extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(records)


def write_operational_feed(output_dir: Path, flights: Iterable[Record]) -> None:
    """Write an operational feed batch with the given flights, default reference data and no weather records."""
    write_csv(output_dir / "flights.csv", schemas.FLIGHTS, flights)
    write_csv(
        output_dir / "airports.csv", schemas.AIRPORTS, map(airport, AIRPORT_CODES)
    )
    write_csv(output_dir / "carriers.csv", schemas.CARRIERS, [carrier("XA")])
    write_csv(output_dir / "weather.csv", schemas.WEATHER, [])


def rows(df: DataFrame, *columns: str) -> list[tuple[Any, ...]]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def values(df: DataFrame, key_column: str, value_column: str) -> dict[Any, Any]:
    """Collect a dict mapping `key_column` to `value_column`."""
    return dict(rows(df, key_column, value_column))


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query result, allowing for floating-point summation error."""
    expected = run_sql(query, data_dir)
    assert [(name, ARROW_TYPES[dtype]) for name, dtype in df.dtypes] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        _sort_rows(zip(*arrow_table.to_pydict().values()))
        for arrow_table in (df.toArrow(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


@contextmanager
def losing_work(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly dropping all shuffle outputs and cached blocks."""
    java_context = spark.sparkContext._jsc
    stop_event = threading.Event()
    spark_env = java_context.sc().env()

    def inject_faults() -> None:
        backoff_seconds = INITIAL_BACKOFF_SECONDS
        while not stop_event.wait(backoff_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(java_context.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            backoff_seconds *= BACKOFF_MULTIPLIER

    fault_injector = threading.Thread(target=inject_faults)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def _sort_rows(data: Iterable[tuple[Any, ...]]) -> list[tuple[Any, ...]]:
    def to_sort_key(value: Any) -> tuple[bool, Any]:
        return value is not None, round(value, 7) if isinstance(value, float) else value

    return sorted(data, key=lambda row: tuple(map(to_sort_key, row)))


def _is_close(actual: Any, wanted: Any) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return actual == wanted
