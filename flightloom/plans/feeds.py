"""Parsing, profiling and reconciliation queries for feeds whose lines or records are already stored as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightloom.functions.expressions import column_map, literal
from flightloom.jobs.ingest import MasterData, with_final_ids
from flightloom.operators import sampling
from flightloom.quality import feeds, profile
from flightloom.sources import csv_lines, derived
from flightloom.sources.feeds import BTS, KAGGLE, FileFeed
from flightloom.sources.tables import read_table
from flightloom.storage.scratch import materialize
from flightloom.storage.warehouse import Warehouse


def landed_flights(
    spark: SparkSession, data_dir: str, feed: FileFeed = BTS, with_places: bool = False
) -> DataFrame:
    """Parse a file feed's records into raw flights and assign their final IDs."""
    parsed = materialize(_read_feed_flights(spark, data_dir, feed, with_places))
    return with_final_ids(Warehouse.scratch(spark), feed, parsed)


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered CSV files that contain or are missing each required column."""
    lines = read_table(spark, data_dir, "bts_csv_lines").filter(
        "endswith(file_path, '.csv')"
    )
    return csv_lines.column_coverage(csv_lines.file_headers(lines), BTS.required)


def derive_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive airports from the BTS feed and enrich them with master data."""
    flights = _read_feed_flights(spark, data_dir, BTS, with_places=True)
    return derived.derive_airports(
        BTS, flights, read_table(spark, data_dir, "airport_master")
    )


def derive_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive carriers from the BTS feed and enrich them with master data."""
    return derived.derive_carriers(
        _read_feed_flights(spark, data_dir, BTS),
        read_table(spark, data_dir, "carrier_master"),
    )


def derive_kaggle_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive airports from the Kaggle feed and enrich them with master data."""
    flights = _read_feed_flights(spark, data_dir, KAGGLE)
    return derived.derive_airports(
        KAGGLE, flights, read_table(spark, data_dir, "airport_master")
    )


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each key column in the BTS feed."""
    return profile.compute_null_rates(
        BTS.parsable(read_table(spark, data_dir, "bts_feed"))
    )


def double_reported_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flights in the BTS feed, whether exact duplicates or with conflicting values."""
    return profile.find_duplicate_flights(landed_flights(spark, data_dir))


def cross_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile BTS and Kaggle flights to show what switching feeds would drop or change."""
    records = {
        name: read_table(spark, data_dir, name) for name in ("bts_feed", "kaggle_feed")
    }
    return feeds.compare_feeds(BTS, records["bts_feed"], KAGGLE, records["kaggle_feed"])


def master_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport and carrier codes in both file feeds that master data cannot enrich, with the flights affected."""
    master = MasterData.read(spark, data_dir)
    master.warn_if_empty()
    bts_flights, kaggle_flights = (
        _read_feed_flights(spark, data_dir, feed).withColumns(
            column_map(feed=literal(feed.name))
        )
        for feed in (BTS, KAGGLE)
    )
    return feeds.find_master_data_gaps(
        bts_flights.union(kaggle_flights), master.airports, master.carriers
    )


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of flights, aircraft and routes per month of the raw feed."""
    return profile.approximate_profile(read_table(spark, data_dir, "raw_flights"))


def load_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in days between a flight and the load of its final version, to help size the lookback window."""
    return profile.load_lag_profile(read_table(spark, data_dir, "raw_flights"))


def fixed_size_sample(
    spark: SparkSession, data_dir: str, size: int = 300_000, seed: int = 42
) -> DataFrame:
    """Draw a deterministic uniform sample of exactly `size` raw flights, for quick checks."""
    raw_flights = read_table(spark, data_dir, "raw_flights")
    return sampling.fixed_size_sample(
        raw_flights, size, seed, identity=["flight_id", "loaded_at"]
    )


def _read_feed_flights(
    spark: SparkSession, data_dir: str, feed: FileFeed, with_places: bool = False
) -> DataFrame:
    return feed.flights(read_table(spark, data_dir, f"{feed.name}_feed"), with_places)
