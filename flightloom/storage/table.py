"""Parquet tables with atomic overwrite, append and upsert operations."""

from __future__ import annotations

import calendar
import itertools
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightloom.functions.dates import month_label, is_in_dates
from flightloom.functions.expressions import literal
from flightloom.session import SharedSetting
from flightloom.storage import files
from flightloom.storage.commits import Commit, CommitLog
from flightloom.storage.scratch import cached

PARTITION_COLUMN = "period"
MONTH, DAY = "month", "day"

MAX_BROADCAST_KEYS = 5_000_000

# Tiered compaction merges this many writes into one at the next level, keeping the folder count low at little cost.
MERGE_WIDTH = 16

# Each task writes to few partitions, so keep a writer open for each. Spark would otherwise sort its rows by period.
CONCURRENT_WRITERS_SETTING = SharedSetting(
    "spark.sql.maxConcurrentOutputFileWriters", "16"
)

Properties = Mapping[str, Any]


class StagedWrite(NamedTuple):
    """Data that has been written but not yet committed to its table."""

    rows: DataFrame
    folders: list[str]


class Table:
    """A folder of Parquet files with a commit log that tracks the current snapshot.

    Every write goes to a new subfolder and becomes visible only once committed, so an interrupted run leaves
    the previous snapshot readable. If `date_column` (a column name or SQL expression) is set, writes are partitioned
    by `grain`, MONTH or DAY, and only affected partitions are rewritten. Table properties are committed atomically
    with the data and carry over to later commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str | None = None,
        grain: str = MONTH,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.date_column = date_column
        self.grain = grain
        self._log = CommitLog(spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even if it has no rows."""
        return self._log.latest().number > 0

    def properties(self) -> dict[str, Any]:
        """Return the table properties from the latest commit."""
        return self._log.latest().content.get("properties", {})

    def folders(self) -> list[str]:
        """Return the data folders of the current snapshot. Each folder is immutable."""
        return _get_committed_folders(self._log.latest())

    def read(self, since: date | None = None) -> DataFrame:
        """Read the current snapshot. With `since`, keep rows on or after that date and prune older partitions."""
        commit = self._current()
        if since is None:
            return self._scan(commit, _get_committed_folders(commit))
        recent_df = self._scan(commit, _get_folders_since(commit, since.isoformat()))
        return recent_df.filter(f"{self.date_column} >= {literal(since)}")

    def read_days(self, dates: Collection[date]) -> DataFrame:
        """Read the rows for the given dates, scanning only their partitions."""
        commit = self._current()
        return self._scan(commit, _get_folders_for_dates(commit, dates)).filter(
            is_in_dates(self.date_column, dates)
        )

    def newest_date(self) -> date | None:
        """Return the maximum date, scanning only the latest partition, or None if the table is empty."""
        commit = self._log.latest()
        if not _get_committed_folders(commit):
            return None
        latest_df = self._scan(
            commit,
            _get_folders_since(
                commit, max(map(_get_partition_value, _get_committed_folders(commit)))
            ),
        )
        return latest_df.selectExpr(f"max({self.date_column})").first()[0]

    def matching(self, df: DataFrame, key: str, since: date | None = None) -> DataFrame:
        """Return existing rows whose key appears in `df`, optionally from `since` onward. `df` should be cached.

        A key range filter is applied first, so Parquet can skip old data when keys increase over time.
        """
        return self.in_range_of(df, key, since).join(df.select(key), key, "left_semi")

    def in_range_of(
        self, df: DataFrame, key: str, since: date | None = None
    ) -> DataFrame:
        """Return existing rows within the inclusive key range of `df`, optionally from `since` onward."""
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        return self.read(since).filter(
            f"{key} >= {literal(min_key)} AND {key} <= {literal(max_key)}"
        )

    def draft(self, df: DataFrame, clustered: bool = False) -> StagedWrite:
        """Stage `df` without committing. Set `clustered` to skip the shuffle if each task already has few periods."""
        folders = self._write(self._arranged(df, clustered))
        return StagedWrite(self._open(df.schema, folders), folders)

    def replace(
        self,
        data: DataFrame | StagedWrite,
        properties: Properties | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Overwrite the table with `data` and return a DataFrame backed by the written files."""
        commit = self._log.latest()
        staged = data if isinstance(data, StagedWrite) else self.draft(data, clustered)
        self._publish(commit, staged.rows.schema, staged.folders, properties)
        return staged.rows

    def append(
        self,
        df: DataFrame,
        properties: Properties | None = None,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append rows. During compaction, `compact_fn` may drop rows superseded within the writes being merged."""
        self._exchange(self._log.latest(), [], self._arranged(df), properties)
        for level in itertools.count():
            commit = self._current()
            folders = [
                folder
                for folder in _get_committed_folders(commit)
                if folder.startswith(f"{level}-")
            ]
            if len({folder.partition("/")[0] for folder in folders}) < MERGE_WIDTH:
                return
            self._exchange(
                commit,
                folders,
                self._arranged(compact_fn(self._scan(commit, folders))),
                level=level + 1,
            )

    def replace_days(
        self,
        df: DataFrame,
        dates: Collection[date],
        properties: Properties | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite all rows for the given dates with `df`. See `draft` for `clustered`."""
        commit = self._log.latest()
        output_df = self._arranged(df, clustered)
        affected_folders = _get_folders_for_dates(commit, dates)
        if affected_folders:
            retained_df = self._scan(commit, affected_folders).filter(
                f"{is_in_dates(self.date_column, dates)} IS NOT TRUE"
            )
            output_df = output_df.unionByName(
                self._arranged(retained_df, clustered=True)
            )
        self._exchange(commit, affected_folders, output_df, properties)

    def upsert(
        self,
        df: DataFrame,
        key: str,
        since: date | None = None,
        properties: Properties | None = None,
    ) -> None:
        """Upsert `df` by `key`: replace matching rows, regardless of their date, and insert the rest.

        Pass `since` to prune older partitions when no matching row can be dated before it. If few rows are
        replaced, the remaining rows in their partitions are copied without a shuffle.
        """
        commit = self._log.latest()
        if not _get_committed_folders(commit):
            self._exchange(commit, [], self._arranged(df), properties)
            return
        with cached(df, eager=False):
            if self.date_column is None:
                merged_df = df.unionByName(self.read().join(df, key, "left_anti"))
                self._exchange(
                    commit, _get_committed_folders(commit), merged_df, properties
                )
                return
            matched_keys_df = self.matching(df, key, since).selectExpr(
                key, f"{self._day} AS _day"
            )
            with cached(matched_keys_df, eager=False) as cached_keys_df:
                count, dates = cached_keys_df.selectExpr(
                    "count(*)", "collect_set(_day)"
                ).first()
                affected_folders = _get_folders_for_dates(commit, dates)
                can_broadcast = count <= MAX_BROADCAST_KEYS
                retained_df = self._scan(commit, affected_folders).join(
                    F.broadcast(cached_keys_df) if can_broadcast else cached_keys_df,
                    key,
                    "left_anti",
                )
                merged_df = self._arranged(df).unionByName(
                    self._arranged(retained_df, clustered=can_broadcast)
                )
                self._exchange(commit, affected_folders, merged_df, properties)

    def superseded_folders(self) -> list[str]:
        """Return folders not referenced by the current snapshot, which a retention policy can expire between runs."""
        write_ids = files.list_names(self.spark, self._data_path())
        active = set(self.folders())
        return [
            self._data_path(folder)
            for write_id in write_ids
            for folder in self._parts(write_id)
            if folder not in active
        ]

    @property
    def _day(self) -> str:
        return f"coalesce({self.date_column}, {literal(date.min)})"

    def _arranged(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        if self.date_column is None:
            return df
        partition_expr = {MONTH: month_label(self._day), DAY: f"string({self._day})"}[
            self.grain
        ]
        output_df = df.withColumn(PARTITION_COLUMN, F.expr(partition_expr))
        # Rebalancing coalesces small partitions and splits skewed ones across tasks.
        return output_df if clustered else output_df.hint("rebalance", PARTITION_COLUMN)

    def _exchange(
        self,
        commit: Commit,
        replaced_folders: Sequence[str],
        df: DataFrame,
        properties: Properties | None = None,
        level: int = 0,
    ) -> None:
        input_schema = (df.drop(PARTITION_COLUMN) if self.date_column else df).schema
        table_schema = (
            StructType.fromJson(commit.content["schema"])
            if commit.number
            else input_schema
        )
        if _get_column_types(input_schema) != _get_column_types(table_schema):
            raise ValueError(
                f"{self.path} holds {table_schema.simpleString()}, not {input_schema.simpleString()}"
            )
        retained_folders = sorted(
            set(_get_committed_folders(commit)) - set(replaced_folders)
        )
        self._publish(
            commit, table_schema, retained_folders + self._write(df, level), properties
        )

    def _write(self, df: DataFrame, level: int = 0) -> list[str]:
        write_id = f"{level}-{uuid.uuid4().hex}"
        with CONCURRENT_WRITERS_SETTING.applied(df.sparkSession):
            df.write.parquet(
                self._data_path(write_id),
                partitionBy=PARTITION_COLUMN if self.date_column else None,
            )
        return self._parts(write_id)

    def _parts(self, write_id: str) -> list[str]:
        names = files.list_names(self.spark, self._data_path(write_id))
        is_partitioned = all(name.startswith(f"{PARTITION_COLUMN}=") for name in names)
        return (
            [files.join(write_id, name) for name in names]
            if is_partitioned
            else [write_id]
        )

    def _publish(
        self,
        parent: Commit,
        schema: StructType,
        folders: list[str],
        properties: Properties | None,
    ) -> None:
        merged_properties = {
            **parent.content.get("properties", {}),
            **(properties or {}),
        }
        self._log.publish(
            {
                "schema": schema.jsonValue(),
                "folders": folders,
                "properties": merged_properties,
            },
            parent,
        )

    def _current(self) -> Commit:
        commit = self._log.latest()
        if not commit.number:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return commit

    def _scan(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        return self._open(StructType.fromJson(commit.content["schema"]), folders)

    def _open(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._data_path, folders))

    def _data_path(self, *segments: str) -> str:
        return files.join(self.path, "data", *segments)


def get_partition_dates(folders: Iterable[str]) -> set[date]:
    """Return all dates covered by the given partition folders."""
    dates = set()
    for period in set(map(_get_partition_value, folders)):
        year, month, *days = map(int, period.split("-"))
        dates.update(
            date(year, month, day)
            for day in days or range(1, calendar.monthrange(year, month)[1] + 1)
        )
    return dates


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


def _get_committed_folders(commit: Commit) -> list[str]:
    return commit.content.get("folders", [])


def _get_partition_value(folder: str) -> str:
    """Return a folder's ISO month or date, or an empty string if it is unpartitioned and may contain any date."""
    return folder.partition("=")[2]


def _get_folders_for_dates(commit: Commit, dates: Iterable[date]) -> list[str]:
    periods = {
        period
        for iso_date in map(str, dates)
        for period in (iso_date, iso_date.rpartition("-")[0], "")
    }
    return [
        folder
        for folder in _get_committed_folders(commit)
        if _get_partition_value(folder) in periods
    ]


def _get_folders_since(commit: Commit, start_date: str) -> list[str]:
    """Return the folders that may contain rows on or after `start_date`, given in ISO format."""
    return [
        folder
        for folder in _get_committed_folders(commit)
        if _get_partition_value(folder)
        >= start_date[: len(_get_partition_value(folder))]
    ]
