"""Streaming data quality metrics for each load of the raw feed. Defects are reported but never block ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flightloom.functions.expressions import aliased_columns
from flightloom.models.staging import get_known_airport_codes
from flightloom.operators.joins import with_membership_flag
from flightloom.quality.checks import between, in_set, not_null
from flightloom.quality.validation import PLAUSIBLE_DELAY_RANGE
from flightloom.session import changed_settings
from flightloom.storage.warehouse import Warehouse
from flightloom.streaming.batches import Batch, start

DEFECTS_TABLE = "live_load_defects"

# The state store only receives partial aggregates, so a few partitions suffice whatever the session's shuffle setting.
STATE_PARTITIONS = 4

DEFECT_CONDITIONS = {
    "null_carrier_rows": not_null("carrier_code").offends,
    "null_tail_rows": not_null("tail_number").offends,
    "unknown_airport_rows": "(origin IS NOT NULL AND NOT origin_known) OR (dest IS NOT NULL AND NOT dest_known)",
    "bad_flag_rows": in_set("cancelled", (0, 1)).offends,
    "bad_dep_delay_rows": between("dep_delay_min", *PLAUSIBLE_DELAY_RANGE).offends,
}
NON_CRITICAL_DEFECTS = ("null_tail_rows",)


def count_defects_per_batch(raw_flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count rows and each defect type per `batch_id`, checking uncleaned values. Supports batch and streaming input."""
    for endpoint in ("origin", "dest"):
        raw_flights = with_membership_flag(
            raw_flights,
            endpoint,
            get_known_airport_codes(airports),
            f"{endpoint}_known",
        )
    count_exprs = {
        name: f"count_if({condition})" for name, condition in DEFECT_CONDITIONS.items()
    }
    critical_count_expr = " + ".join(
        name for name in DEFECT_CONDITIONS if name not in NON_CRITICAL_DEFECTS
    )
    defect_counts = raw_flights.groupBy("batch_id").agg(
        *aliased_columns(row_count="count(*)", **count_exprs)
    )
    return defect_counts.selectExpr("*", f"{critical_count_expr} > 0 AS has_critical")


def start_quality_monitor(
    raw_flights: DataFrame,
    airports: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the defects table after each micro-batch with the aggregation state, one row of counts per load."""

    def overwrite_defects(batch: Batch) -> None:
        warehouse.table(DEFECTS_TABLE).replace(batch.rows)

    defect_counts = count_defects_per_batch(raw_flights, airports)
    with changed_settings(
        raw_flights.sparkSession,
        {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)},
    ):
        return start(
            defect_counts,
            overwrite_defects,
            warehouse.checkpoint_path(DEFECTS_TABLE),
            every,
            output_mode="complete",
        )
