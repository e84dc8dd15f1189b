"""Warehouse layout for a deployment's raw, staging and mart tables and its reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from flightloom.session import map_concurrently
from flightloom.storage import files
from flightloom.storage.commits import CommitLog
from flightloom.storage.scratch import new_scratch_path
from flightloom.storage.table import MONTH, Table

# Maps table name prefixes to layers. Tables with any other prefix are marts.
LAYERS = {"raw": "raw", "ingestion": "raw", "stg": "staging", "live": "live"}
MARTS = "marts"

# These tables are partitioned by flight date, so updates read and rewrite only the affected partitions.
FLIGHT_DATE_COLUMNS = {
    **dict.fromkeys(
        (
            "raw_flights",
            "stg_flights",
            "stg_departures",
            "fact_flights",
            "flight_features",
        ),
        "flight_date",
    ),
    "fact_flight_delays": "make_date(date_key div 10000, date_key div 100 % 100, date_key % 100)",
}

GRAIN_SETTING = "spark.flightloom.grain"


class Warehouse:
    """Provides access to tables by name, with one subfolder per layer.

    `grain` sets the date partition granularity: MONTH, or DAY for several gigabytes per month. It defaults to the
    session's `GRAIN_SETTING`, then MONTH. It may change between runs; partitions keep their grain until rewritten.
    """

    def __init__(
        self, spark: SparkSession, path: str, grain: str | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.grain = grain or spark.conf.get(GRAIN_SETTING, MONTH)
        self._feeds = CommitLog(spark, files.join(self.path, "feed"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        layer = LAYERS.get(name.partition("_")[0], MARTS)
        return Table(
            self.spark,
            files.join(self.path, layer, name),
            FLIGHT_DATE_COLUMNS.get(name),
            self.grain,
        )

    def table_names(self) -> list[str]:
        """List the names of all tables that have been written to."""
        layers = sorted({*LAYERS.values(), MARTS})
        return [
            name
            for layer in layers
            for name in files.list_names(self.spark, files.join(self.path, layer))
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the named table."""
        return self.table(name).read()

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Return the row count of each named table, computed from its Parquet footers."""
        return dict(
            map_concurrently(
                self.spark, lambda name: (name, self.read(name).count()), names
            )
        )

    def report_path(self, name: str) -> str:
        """Return the path of the named JSON report."""
        return files.join(self.path, "reports", f"{name}.json")

    def checkpoint_path(self, name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return files.join(self.path, "checkpoints", name)

    def last_feed(self) -> str | None:
        """Return the feed used by the last successful build, if any."""
        return self._feeds.latest().content.get("feed")

    def record_feed(self, feed: str) -> None:
        """Record a successful build from `feed`."""
        self._feeds.publish({"feed": feed}, self._feeds.latest())
