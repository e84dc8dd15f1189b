"""SparkSession configuration and session-level utilities."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results, so the library also works with an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. If `master` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("flightloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SharedSetting:
    """A session setting override shared by concurrent actions and reverted when the last one finishes."""

    def __init__(self, name: str, value: str) -> None:
        self._name, self._value = name, value
        self._lock = threading.Lock()
        self._earlier: dict[SparkSession, list[str]] = {}

    @contextmanager
    def applied(self, spark: SparkSession) -> Iterator[None]:
        """Apply the setting for the duration of the context."""
        with self._lock:
            self._earlier.setdefault(spark, []).append(spark.conf.get(self._name))
            spark.conf.set(self._name, self._value)
        try:
            yield
        finally:
            with self._lock:
                previous_value = self._earlier[spark].pop()
                if not self._earlier[spark]:
                    del self._earlier[spark]
                    spark.conf.set(self._name, previous_value)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching stored load and scoring timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs can use capacity left idle by large ones.

    Results preserve the order of `items`. The jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


class RowCountObserver:
    """Counts the rows matching each named condition during an action on `self.rows`, avoiding a second scan."""

    def __init__(self, rows: DataFrame, **conditions: str) -> None:
        self._names = list(conditions)
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation,
            *(F.count_if(F.expr(c)).alias(n) for n, c in conditions.items()),
        )

    @property
    def counts(self) -> dict[str, int]:
        """Row counts by condition name, available once the action completes."""
        return dict.fromkeys(self._names, 0) | self._observation.get


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from driver-side tuples, such as a file listing."""
    struct_type = StructType.fromDDL(schema)
    column_values = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(
        pa.table(column_values, schema=to_arrow_schema(struct_type)), struct_type
    )


def create_report_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of report records without starting Python workers.

    `schema` is a DDL string; record fields that are not in the schema are dropped.
    """
    json_records = [
        json.dumps(record, default=lambda value: value.isoformat())
        for record in records
    ]
    return (
        spark.range(0, 1, numPartitions=1)
        .select(
            F.explode(
                F.from_json(F.lit(json.dumps(json_records)), "array<string>")
            ).alias("document")
        )
        .select(F.from_json("document", schema, {"mode": "FAILFAST"}).alias("record"))
        .select("record.*")
    )
