"""Streaming updates to the flight fact table and daily summary, with support for out-of-order records.

Both store flight versions in an append-only table, so a batch never writes more versions than it contains. The version
with the latest load time is current; superseded versions are dropped during compaction. A version that references an
unknown airport is kept as a tombstone (`is_valid` is false), so a late-arriving older version cannot become current.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightloom.models import facts, marts, staging
from flightloom.operators.latest import first_per_key, first_per_rarely_repeated_key
from flightloom.storage.scratch import cached, materialize
from flightloom.storage.table import Table
from flightloom.storage.warehouse import Warehouse
from flightloom.streaming.batches import Batch, start

FACT_TABLE = "live_fact_flights"
LEDGER_TABLE = "live_flight_ledger"
SUMMARY_TABLE = "live_daily_ops_summary"

VERSION_COLUMNS = ("loaded_at", "is_valid")
LEDGER_COLUMNS = (
    "flight_id",
    "flight_date",
    "dep_delay_min",
    "arr_delay_min",
    *VERSION_COLUMNS,
)

# Approximate limit on the versions sorted by each summary task, regardless of batch and ledger size.
VERSIONS_PER_TASK = 400_000


def start_fact_upsert(
    raw_flights: DataFrame,
    airports: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append each batch's flight versions to the live fact table, without shuffling or reading existing rows."""

    def append_versions(batch: Batch) -> None:
        versions = facts.fact_flights(
            _stage_flight_versions(batch.rows, airports), *VERSION_COLUMNS
        )
        batch.append_once(
            warehouse.table(FACT_TABLE), versions, condense=_get_latest_versions
        )

    return start(
        raw_flights, append_versions, warehouse.checkpoint_path(FACT_TABLE), every
    )


def read_live_fact(warehouse: Warehouse) -> DataFrame:
    """Read the live fact table with the batch fact schema. Flights with a single version are not shuffled."""
    latest_versions = first_per_rarely_repeated_key(
        warehouse.read(FACT_TABLE), ["flight_id"], ["loaded_at DESC"]
    )
    return latest_versions.filter("is_valid").drop(*VERSION_COLUMNS)


def start_daily_summary(
    raw_flights: DataFrame,
    airports: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Update the daily summary incrementally, adding each batch's new versions and retracting those they supersede.

    Previous versions are looked up in a narrow ledger table, within the batch's flight ID range. The summary is
    written first, with a commit marker. If the run stops before the ledger is written, the replayed batch computes
    the same changes, skips the summary and appends to the ledger.
    """
    summary = warehouse.table(SUMMARY_TABLE)
    ledger = warehouse.table(LEDGER_TABLE)

    def update_summary(batch: Batch) -> None:
        with_previous = _with_previous_version(
            materialize(
                _stage_flight_versions(batch.rows, airports).select(*LEDGER_COLUMNS)
            ),
            ledger,
        )
        with cached(
            with_previous.filter("earlier IS NULL OR loaded_at > earlier.loaded_at"),
            eager=False,
        ) as changes:
            if not batch.is_applied_to(summary):
                retractions = marts.compute_daily_deltas(
                    changes.select("earlier.*").filter("is_valid"), sign=-1
                )
                deltas = marts.compute_daily_deltas(changes.filter("is_valid")).union(
                    retractions
                )
                if summary.exists():
                    deltas = deltas.union(summary.read().select(*deltas.columns))
                summary.replace(
                    marts.aggregate_daily_deltas(deltas, keep_sums=True), batch.receipt
                )
            batch.append_once(
                ledger, changes.drop("earlier"), condense=_get_latest_versions
            )

    return start(
        raw_flights, update_summary, warehouse.checkpoint_path(SUMMARY_TABLE), every
    )


def read_live_daily_summary(warehouse: Warehouse) -> DataFrame:
    """Read the live daily summary with the batch summary schema."""
    return warehouse.read(SUMMARY_TABLE).drop("timed_flights", "delay_minutes")


def _with_previous_version(incoming: DataFrame, ledger: Table) -> DataFrame:
    """Return each flight's latest version in a materialized batch; `earlier` is its latest ledger version, if any."""
    row_count = incoming.count()
    dedup_key = ("flight_id", "split")
    # Deduplicate per input partition first, so a heavily duplicated flight does not skew a single task.
    repartitioned = _repartition_by_size(
        incoming.withColumn("split", F.spark_partition_id()), row_count, *dedup_key
    )
    versions = first_per_key(repartitioned, dedup_key, ["loaded_at DESC"]).selectExpr(
        *LEDGER_COLUMNS, "false AS is_stored"
    )
    if ledger.exists():
        if row_count <= VERSIONS_PER_TASK:
            existing = ledger.matching(F.broadcast(incoming), "flight_id")
        else:
            existing = ledger.in_range_of(incoming, "flight_id")
        versions = versions.union(existing.selectExpr(*LEDGER_COLUMNS, "true"))
        row_count = row_count + existing.count()
    window_spec = "PARTITION BY flight_id ORDER BY is_stored, loaded_at DESC"
    latest_stored_expr = (
        f"first_value(if(is_stored, struct({', '.join(LEDGER_COLUMNS)}), NULL), true)"
    )
    ranked = _repartition_by_size(versions, row_count, "flight_id").selectExpr(
        "*",
        f"row_number() OVER ({window_spec}) AS place",
        f"{latest_stored_expr} OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS earlier",
    )
    return ranked.filter("place = 1 AND NOT is_stored").select(
        *LEDGER_COLUMNS, "earlier"
    )


def _repartition_by_size(
    versions: DataFrame, row_count: int, *key_columns: str
) -> DataFrame:
    min_partitions = versions.sparkSession.sparkContext.defaultParallelism
    return versions.repartition(
        max(math.ceil(row_count / VERSIONS_PER_TASK), min_partitions), *key_columns
    )


def _stage_flight_versions(raw_flights: DataFrame, airports: DataFrame) -> DataFrame:
    return staging.with_validity_flag(
        staging.clean_flights(raw_flights, "loaded_at"), airports
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return first_per_key(versions, ["flight_id"], ["loaded_at DESC"])
