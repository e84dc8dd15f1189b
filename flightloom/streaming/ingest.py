"""Streaming ingestion of a file feed with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightloom.functions.expressions import (
    column_map,
    case_when,
    literal,
    aliased_columns,
)
from flightloom.jobs.ingest import (
    MENTIONS_TABLE,
    OK,
    MasterData,
    land_derived_lists,
    with_final_ids,
    with_load_columns,
)
from flightloom.session import create_report_dataframe, run_concurrently, utc_now
from flightloom.sources.derived import mentions
from flightloom.sources.feeds import FileFeed
from flightloom.storage.scratch import cached
from flightloom.storage.warehouse import Warehouse
from flightloom.streaming.batches import MAX_BATCH_BYTES, Batch, start
from flightloom.streaming.inbox import CsvInbox

FLIGHTS_TABLE = "raw_flights"
AUDIT_TABLE = "ingestion_file_audit"

REPORT_SCHEMA = (
    "source_file string, rows_extracted bigint, rows_skipped bigint, rows_loaded bigint, first_date date,"
    " last_date date, dep_delay_sum bigint"
)

BROKEN_HEADER = "BROKEN_HEADER"
MISSING_COLUMNS = "MISSING_COLUMNS"


def start_feed_ingest(
    warehouse: Warehouse,
    feed: FileFeed,
    input_dir: str,
    master_data: MasterData | None = None,
    every: str | None = None,
    clock: Callable[[], datetime] = utc_now,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Append CSV files arriving in `input_dir` to the raw flights table and update the derived reference tables.

    Records are parsed and assigned IDs as in a batch load. Every non-empty file gets a row in the audit table.
    A file with a malformed header or a missing required column loads no rows, regardless of other files in its batch.
    """
    spark = warehouse.spark
    stream_name = f"{feed.name}_ingest"
    inbox = CsvInbox(
        spark, input_dir, warehouse.checkpoint_path(f"{stream_name}_notices")
    )
    master_data = master_data or MasterData.read(spark, None)
    error_conditions = {
        BROKEN_HEADER: "absent IS NULL",
        MISSING_COLUMNS: f"arrays_overlap(absent, array({', '.join(map(literal, feed.required))}))",
    }

    def ingest_batch(batch: Batch) -> None:
        lines = inbox.split(batch.rows, feed.columns).withColumns(
            column_map(status=case_when(error_conditions, literal(OK)))
        )
        loaded_at = clock()

        def write_flights() -> None:
            flights_with_ids = with_final_ids(warehouse, feed, flights).drop(
                *feed.place_columns
            )
            batch.append_once(
                warehouse.table(FLIGHTS_TABLE),
                with_load_columns(flights_with_ids, loaded_at),
            )

        def write_reference_tables() -> None:
            batch.append_once(warehouse.table(MENTIONS_TABLE), mentions(feed, flights))
            land_derived_lists(
                warehouse, feed, warehouse.read(MENTIONS_TABLE), loaded_at, master_data
            )

        def write_audit() -> None:
            batch.append_once(
                warehouse.table(AUDIT_TABLE), _build_file_audit(feed, lines)
            )

        with cached(
            feed.flights(lines.filter(f"status = {literal(OK)}"), with_places=True)
        ) as flights:
            run_concurrently(spark, write_flights, write_reference_tables, write_audit)

    query = start(
        inbox.stream(max_batch_bytes),
        ingest_batch,
        warehouse.checkpoint_path(stream_name),
        every,
    )
    if every:
        inbox.keep_posting(query)
    return query


def _build_file_audit(feed: FileFeed, lines: DataFrame) -> DataFrame:
    """Return each file's `status` and counts of extracted rows, skipped rows and malformed lines, excluding headers."""
    counts = aliased_columns(
        body_lines="count(*) - 1",
        rows_extracted="greatest(count_if(is_sound) - 1, 0)",
        landed=f"count_if(status = {literal(OK)} AND {feed.is_parsable})",
    )
    return (
        lines.groupBy("file_path", "status")
        .agg(*counts)
        .selectExpr(
            f"{feed.source_file} AS source_file",
            "status",
            "rows_extracted",
            "rows_extracted - landed AS rows_skipped",
            "body_lines - rows_extracted AS broken_lines",
        )
    )


def build_ingest_report(warehouse: Warehouse) -> DataFrame:
    """Reconcile audit counts with the raw table per source file. The report is empty until a file is ingested."""
    if not all(warehouse.table(name).exists() for name in (AUDIT_TABLE, FLIGHTS_TABLE)):
        return create_report_dataframe(warehouse.spark, [], REPORT_SCHEMA)
    audit_counts = (
        warehouse.read(AUDIT_TABLE)
        .groupBy("source_file")
        .agg(
            *aliased_columns(
                rows_extracted="sum(rows_extracted)", rows_skipped="sum(rows_skipped)"
            )
        )
    )
    load_stats = (
        warehouse.read(FLIGHTS_TABLE)
        .groupBy("source_file")
        .agg(
            *aliased_columns(
                rows="count(*)",
                first_date="min(flight_date)",
                last_date="max(flight_date)",
                minutes="sum(dep_delay_min)",
            )
        )
    )
    return audit_counts.join(load_stats, "source_file", "left").selectExpr(
        "source_file",
        "rows_extracted",
        "rows_skipped",
        "coalesce(rows, 0) AS rows_loaded",
        "first_date",
        "last_date",
        "coalesce(minutes, 0) AS dep_delay_sum",
    )
