"""Backfill updated cancellation reasons across all stored flights."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightloom.functions.flights import cancellation_reason
from flightloom.jobs.incremental import REASONS_TABLE
from flightloom.models import marts, staging
from flightloom.session import map_concurrently, create_report_dataframe
from flightloom.sources.reasons import read_reason_list, reasons_by_code
from flightloom.storage.warehouse import Warehouse

CHANGE_SCHEMA = (
    "flight_id bigint, flight_date date, carrier_code string, cancellation_code string, old_reason string,"
    " new_reason string"
)


def update_cancellation_reasons(warehouse: Warehouse, path: str) -> DataFrame:
    """Replace the reason lookup table from a CSV file and return the stored flights whose reason changes.

    Later builds use the new lookup table. Only the affected partitions are rewritten, followed by the
    cancellations mart. An interrupted run is safe to retry.
    """
    reasons_df = read_reason_list(warehouse.spark, path)
    reasons = reasons_by_code(reasons_df)
    warehouse.table(REASONS_TABLE).replace(reasons_df)
    if not warehouse.table("fact_flights").exists():
        return create_report_dataframe(warehouse.spark, [], CHANGE_SCHEMA)

    new_reason = cancellation_reason("cancellation_code", reasons)
    is_outdated = f"NOT (cancellation_reason <=> {new_reason})"
    outdated_df = warehouse.read("fact_flights").filter(is_outdated)

    def backfill_table(name: str) -> None:
        table = warehouse.table(name)
        if table.exists():
            days = [
                day
                for (day,) in table.read()
                .filter(is_outdated)
                .select("flight_date")
                .distinct()
                .collect()
            ]
            table.replace_days(
                staging.with_cancellation_reasons(table.read_days(days), reasons),
                days,
                clustered=True,
            )

    map_concurrently(warehouse.spark, backfill_table, ("stg_flights", "fact_flights"))
    mart_df = marts.cancellations(
        warehouse.read("fact_flights"), warehouse.read("dim_airline")
    )
    warehouse.table("cancellations").replace(mart_df)
    return outdated_df.selectExpr(
        "flight_id",
        "flight_date",
        "carrier_code",
        "cancellation_code",
        "cancellation_reason AS old_reason",
        f"{new_reason} AS new_reason",
    )
