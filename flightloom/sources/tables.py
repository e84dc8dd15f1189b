"""Readers for input tables stored at `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightloom import schemas
from flightloom.storage import files

RAW_TABLES = ("raw_flights", "raw_airports", "raw_carriers", "raw_weather")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, from either a single file or a folder of files."""
    return spark.read.schema(schemas.to_ddl(schemas.TABLES[name])).parquet(
        files.join(folder, f"{name}.parquet")
    )


def read_raw_layer(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the four raw tables, keyed by table name."""
    return {name: read_table(spark, folder, name) for name in RAW_TABLES}
