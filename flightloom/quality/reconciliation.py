"""Reconcile rows across source files, raw tables, staging tables and the fact table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from flightloom.functions.expressions import case_when, literal, aliased_columns
from flightloom.functions.text import normalised_code
from flightloom.models.staging import get_known_airport_codes
from flightloom.operators.compare import diff_by_key, count_key_overlap
from flightloom.operators.joins import join_group_summary, with_membership_flag
from flightloom.session import (
    map_concurrently,
    create_report_dataframe,
    run_concurrently,
)
from flightloom.storage import files

RECONCILED = "RECONCILED"
FAIL = "FAIL"

SOURCE_KEYS = {
    "flights": "flight_id",
    "airports": "airport_code",
    "carriers": "carrier_code",
    "weather": None,
}
REJECTION_REASONS = ("superseded", "duplicate", "unknown_origin", "unknown_dest")

RECONCILIATION_COLUMNS = (
    "source_name string, source_rows bigint, raw_rows bigint, load_fidelity boolean, duplicates_removed bigint,"
    " staging_rows bigint, matched_rows bigint, raw_only_rows bigint, staging_only_rows bigint,"
    " unexplained_rows bigint, status string"
)


@dataclass(frozen=True)
class SourceReconciliation:
    """The reconciliation result for one source. Key-level counts are None if it has no key or no staging table."""

    source_name: str
    status: str
    source_rows: int
    raw_rows: int
    load_fidelity: bool
    duplicates_removed: int = 0
    staging_rows: int | None = None
    matched_rows: int | None = None
    raw_only_rows: int | None = None
    staging_only_rows: int | None = None
    unexplained_rows: int | None = None


@dataclass(frozen=True)
class ReconciliationReport:
    """The reconciliation results for all four sources."""

    accounts: list[SourceReconciliation]

    @property
    def passed(self) -> bool:
        """Whether every source reconciles."""
        return all(result.status == RECONCILED for result in self.accounts)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per source."""
        return create_report_dataframe(
            spark, map(asdict, self.accounts), RECONCILIATION_COLUMNS
        )


def reconcile(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    tables: Mapping[str, DataFrame],
    report_path: str,
) -> ReconciliationReport:
    """Compare each source with its `raw_` and `stg_` table, and write the JSON report.

    `sources` are re-read from the files, so their counts are independent of the load. If `tables` has no staging
    table for a source, only the raw load is checked.
    """

    def reconcile_source(name: str) -> SourceReconciliation:
        raw_df = tables[f"raw_{name}"]
        staging_df = tables.get(f"stg_{name}")
        source_rows, (counts, staging_reconciled) = run_concurrently(
            spark,
            sources[name].count,
            lambda: _reconcile_staging_counts(raw_df, staging_df, SOURCE_KEYS[name]),
        )
        load_reconciled = source_rows == counts["raw_rows"]
        status = RECONCILED if load_reconciled and staging_reconciled else FAIL
        return SourceReconciliation(
            name, status, source_rows, load_fidelity=load_reconciled, **counts
        )

    result = ReconciliationReport(
        map_concurrently(spark, reconcile_source, SOURCE_KEYS)
    )
    report = {
        "overall": "PASS" if result.passed else FAIL,
        "detail": list(map(asdict, result.accounts)),
    }
    files.write_json(spark, report_path, report)
    return result


def _reconcile_staging_counts(
    raw_df: DataFrame, staging_df: DataFrame | None, key_column: str | None
) -> tuple[dict[str, int], bool]:
    """Return the raw-to-staging counts and whether they reconcile, with no unexplained missing or extra rows."""
    if key_column is None:
        raw_rows = raw_df.count()
        if staging_df is None:
            return {"raw_rows": raw_rows}, True
        staging_rows = staging_df.count()
        return {
            "raw_rows": raw_rows,
            "staging_rows": staging_rows,
        }, staging_rows <= raw_rows

    overlap = count_key_overlap(
        raw_df, raw_df.filter("false") if staging_df is None else staging_df, key_column
    ).first()
    duplicate_count = overlap.left_rows - overlap.left_keys
    counts = {"raw_rows": overlap.left_rows, "duplicates_removed": duplicate_count}
    if staging_df is None:
        return counts, True
    unexplained_count = max(overlap.left_only_rows - duplicate_count, 0)
    counts.update(
        staging_rows=overlap.right_rows,
        matched_rows=overlap.matched_rows,
        raw_only_rows=overlap.left_only_rows,
        staging_only_rows=overlap.right_only_rows,
        unexplained_rows=unexplained_count,
    )
    return counts, not unexplained_count and not overlap.right_only_rows


def find_rejected_flights(
    raw_flights_df: DataFrame, airports_df: DataFrame
) -> DataFrame:
    """Count the raw rows rejected by staging, per flight, load time and `reason`."""
    duplicate_keys_df = (
        raw_flights_df.groupBy("flight_id")
        .agg(*aliased_columns(latest="max(loaded_at)", rows="count(*)"))
        .filter("rows > 1")
    )
    flagged_df = join_group_summary(
        raw_flights_df, duplicate_keys_df.drop("rows"), ["flight_id"]
    )
    for airport_column in ("origin", "dest"):
        flagged_df = with_membership_flag(
            flagged_df,
            normalised_code(airport_column),
            get_known_airport_codes(airports_df),
            f"{airport_column}_known",
        )

    rejection_reason = case_when(
        {
            "superseded": "loaded_at < latest",
            "unknown_origin": "NOT origin_known",
            "unknown_dest": "NOT dest_known",
        }
    )
    version_counts_df = (
        flagged_df.filter("latest IS NOT NULL OR NOT (origin_known AND dest_known)")
        .groupBy("flight_id", "loaded_at", *aliased_columns(fate=rejection_reason))
        .agg(*aliased_columns(copies="count(*)"))
        .selectExpr("*", "if(fate = 'superseded', 0, copies - 1) AS duplicates")
    )
    unpivot_expr = "stack(2, fate, copies - duplicates, 'duplicate', duplicates) AS (reason, row_count)"
    return version_counts_df.selectExpr("flight_id", "loaded_at", unpivot_expr).filter(
        "reason IS NOT NULL AND row_count > 0"
    )


def flight_balance(
    raw_flights_df: DataFrame, rejected_df: DataFrame, stg_flights_df: DataFrame
) -> DataFrame:
    """Return one row comparing raw, staged and rejected flight counts; `unaccounted_rows` is 0 if no rows were lost.

    This is stricter than `reconcile`, where removed duplicates can mask the loss of an equal number of rows.
    """
    counts_df = (
        raw_flights_df.selectExpr("'raw' AS reason", "count(*) AS row_count")
        .union(stg_flights_df.selectExpr("'staged'", "count(*)"))
        .union(rejected_df.select("reason", "row_count"))
    )
    agg_exprs = {
        f"{category}_rows": f"sum(if(reason = {literal(category)}, row_count, 0))"
        for category in ("raw", "staged", *REJECTION_REASONS)
    }
    return counts_df.agg(
        *aliased_columns(
            **agg_exprs,
            unaccounted_rows="sum(if(reason = 'raw', row_count, -row_count))",
        )
    )


def find_fact_drift(incremental_df: DataFrame, full_rebuild_df: DataFrame) -> DataFrame:
    """Return flights that differ between the incremental fact table and a full rebuild, with the changed columns."""
    return diff_by_key(incremental_df, full_rebuild_df, "flight_id").select(
        "flight_id",
        *aliased_columns(
            difference=case_when(
                {"missing": "left IS NULL", "extra": "right IS NULL"}, "'changed'"
            ),
            incremental_date="left.flight_date",
            full_date="right.flight_date",
            changed_columns="array_join(changed, ',')",
        ),
    )
