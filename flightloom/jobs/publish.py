"""Publish results for BI tools and dashboards as Parquet exports and a small standalone extract."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flightloom.functions.expressions import column_map, literal, aliased_columns
from flightloom.session import map_concurrently, run_concurrently
from flightloom.storage import files
from flightloom.storage.warehouse import Warehouse

# Aggregates and dimensions only: the extract contains no flight-level records.
EXTRACT_TABLES = (
    "operational_kpis",
    "delay_trends",
    "route_performance",
    "cancellations",
    "dim_airport",
    "dim_airline",
)
EXPORT_TABLES = ("fact_flights", "fact_flight_delays", "dim_date", *EXTRACT_TABLES)

EXPORT_MARKER = "_flightloom_export"
PREVIOUS_EXPORTS_DIR = "_earlier"
PROVENANCE_FILE = "provenance.txt"


@dataclass(frozen=True)
class Provenance:
    """Metadata about an extract's source data. The dates are None when there were no flights."""

    source: str
    flights: int
    first_date: date | None
    last_date: date | None

    def to_text(self) -> str:
        """Serialize the provenance as `name=value` lines."""
        label = " ".join(self.source.splitlines())
        return f"source={label}\nflights={self.flights}\nfrom={self.first_date or ''}\nto={self.last_date or ''}\n"

    @classmethod
    def from_text(cls, text: str) -> Provenance:
        """Parse provenance written by `to_text`."""
        values = dict(line.split("=", 1) for line in text.splitlines())
        first_date, last_date = (
            date.fromisoformat(values[key]) if values[key] else None
            for key in ("from", "to")
        )
        return cls(values["source"], int(values["flights"]), first_date, last_date)


class Export:
    """A directory with one plain Parquet dataset per table, readable by external tools."""

    stamps: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def write(
        self, tables: Mapping[str, DataFrame], compression: str = "snappy"
    ) -> None:
        """Export tables by name, replacing previous exports. An empty table keeps its schema.

        All tables are staged before being moved into place, so a failed write leaves the previous export intact.
        Replaced data is archived under `PREVIOUS_EXPORTS_DIR` until a retention policy expires it.

        Raises FileExistsError if a target path exists in a directory with no export marker, to protect unrelated data.
        """
        marker_path = files.join(self.folder, EXPORT_MARKER)
        if not files.exists(self.spark, marker_path):
            existing_paths = [
                path
                for path in map(self._path, tables)
                if files.exists(self.spark, path)
            ]
            if existing_paths:
                raise FileExistsError(
                    f"not replacing what is no earlier export: {', '.join(existing_paths)}"
                )
            files.write_text(self.spark, marker_path, "")

        archive_dir = files.join(self.folder, PREVIOUS_EXPORTS_DIR, uuid.uuid4().hex)

        def stage_table(name: str) -> None:
            tables[name].write.parquet(
                files.join(archive_dir, "incoming", name), compression=compression
            )

        map_concurrently(self.spark, stage_table, tables)
        # Archive the metadata files first, so that stale metadata never appears alongside new tables.
        for entry in (*self.stamps, *(f"{name}.parquet" for name in tables)):
            if files.exists(self.spark, files.join(self.folder, entry)):
                files.move(
                    self.spark,
                    files.join(self.folder, entry),
                    files.join(archive_dir, entry),
                )
        for name in tables:
            files.move(
                self.spark, files.join(archive_dir, "incoming", name), self._path(name)
            )

    def read(self, name: str) -> DataFrame:
        """Read an exported table, inferring the schema from its files."""
        return self.spark.read.parquet(self._path(name))

    def contents(self, names: Iterable[str]) -> DataFrame:
        """Return the row and column counts of each named table in the export."""

        def describe_table(name: str) -> DataFrame:
            df = self.read(name)
            return df.agg(
                *aliased_columns(
                    table_name=literal(name),
                    row_count="count(*)",
                    column_count=str(len(df.columns)),
                )
            )

        return reduce(
            DataFrame.union, map_concurrently(self.spark, describe_table, names)
        )

    def _path(self, name: str) -> str:
        return files.join(self.folder, f"{name}.parquet")


class Extract(Export):
    """A compressed export of `EXTRACT_TABLES` with a provenance file."""

    stamps = (PROVENANCE_FILE,)

    def publish(self, tables: Mapping[str, DataFrame], source: str) -> None:
        """Write the extract from the marts and `fact_flights`. Provenance is written once all tables are complete."""
        stats_df = tables["fact_flights"].selectExpr(
            "count(*)", "min(flight_date)", "max(flight_date)"
        )
        stats, _ = run_concurrently(
            self.spark,
            stats_df.first,
            lambda: self.write({name: tables[name] for name in EXTRACT_TABLES}, "zstd"),
        )
        files.write_text(
            self.spark,
            files.join(self.folder, PROVENANCE_FILE),
            Provenance(source, *stats).to_text(),
        )

    def provenance(self) -> Provenance:
        """Read the provenance of the published extract."""
        return Provenance.from_text(
            files.read_text(self.spark, files.join(self.folder, PROVENANCE_FILE))
        )

    def summary(self) -> DataFrame:
        """Return each table's row count, with the flight count and date range from the provenance file."""
        provenance = self.provenance()
        provenance_columns = column_map(
            flights=f"bigint({provenance.flights})",
            first_date=f"date({literal(provenance.first_date)})",
            last_date=f"date({literal(provenance.last_date)})",
        )
        return (
            self.contents(EXTRACT_TABLES)
            .drop("column_count")
            .withColumns(provenance_columns)
        )


def load_dashboard_tables(
    warehouse: Warehouse, extract: Extract
) -> dict[str, DataFrame]:
    """Load the dashboard tables from the warehouse if it has them all, otherwise from the extract."""
    has_all_tables = all(warehouse.table(name).exists() for name in EXTRACT_TABLES)
    return {
        name: (warehouse if has_all_tables else extract).read(name)
        for name in EXTRACT_TABLES
    }
