"""Data profiling for inspecting a feed before it is used downstream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flightloom.functions.dates import month_label
from flightloom.functions.expressions import column_map, literal, aliased_columns
from flightloom.functions.numbers import ratio, rounded_mean, rounded_percent
from flightloom.functions.text import base_name, normalised_code, null_if_blank
from flightloom.models.marts import ALL
from flightloom.operators.joins import join_null_safe
from flightloom.session import run_concurrently
from flightloom.sources.csv_tree import CsvTree, DeliveryError
from flightloom.sources.feeds import BTS, SCHEDULE_KEY
from flightloom.storage import files
from flightloom.storage.scratch import materialize
from flightloom.storage.warehouse import Warehouse

PROFILE_TABLE = "ingestion_profile"

# BTS columns whose null rates are monitored.
NULL_RATE_COLUMNS = (
    "flightdate",
    "reporting_airline",
    "tail_number",
    "origin",
    "dest",
    "depdelay",
    "arrdelay",
    "cancelled",
    "cancellationcode",
    "distance",
    "carrierdelay",
    "weatherdelay",
    "nasdelay",
    "securitydelay",
    "lateaircraftdelay",
)

# No real flight departs this many minutes early, so such a delay is a sentinel value.
SENTINEL_DELAY_THRESHOLD = -900

# Sketches with 2^14 entries are exact up to that cardinality and accurate to about 0.8% above it.
SKETCH_LOG_SIZE = 14


def compute_null_rates(
    records_df: DataFrame, columns: Sequence[str] = NULL_RATE_COLUMNS
) -> DataFrame:
    """Compute each column's null count and percentage in one scan."""

    def build_null_rate_expr(column: str) -> str:
        null_count = f"count_if({column} IS NULL)"
        return (
            f"struct({literal(column)} AS column_name, {null_count} AS null_rows,"
            f" coalesce({rounded_percent(null_count, 'count(*)')}, 0D) AS null_pct)"
        )

    return records_df.agg(
        *aliased_columns(
            rates=f"array({', '.join(map(build_null_rate_expr, columns))})"
        )
    ).selectExpr("inline(rates)")


def cast_bts_records(records_df: DataFrame) -> DataFrame:
    """Cast the date and numeric columns of parsable BTS records, without rounding or filling in defaults."""
    numeric_casts = {
        column: f"try_cast({column} AS double)" for column in BTS.number_columns
    }
    typed_columns = column_map(
        **numeric_casts,
        flightdate="try_cast(flightdate AS date)",
        file_name=base_name("file_path"),
    )
    return (
        BTS.parsable(records_df)
        .withColumns(typed_columns)
        .drop("file_path", *BTS.place_columns)
    )


def profile_files(typed_df: DataFrame) -> DataFrame:
    """Profile counts, date and delay ranges and known anomalies in `cast_bts_records` output, per file and overall."""
    exploded_df = typed_df.withColumns(
        column_map(file_name=f"explode(array(file_name, {literal(ALL)}))")
    )
    delay_aggs = {}
    for name, column in (("dep_delay", "depdelay"), ("arr_delay", "arrdelay")):
        delay_aggs |= {
            f"min_{name}": f"min({column})",
            f"max_{name}": f"max({column})",
            f"avg_{name}": rounded_mean(column, 2),
        }
    totals_df = exploded_df.groupBy("file_name").agg(
        *aliased_columns(
            row_count="count(*)",
            first_date="min(flightdate)",
            last_date="max(flightdate)",
            **delay_aggs,
            cancelled_rows="count_if(cancelled = 1)",
            cancelled_null_delay_rows="count_if(cancelled = 1 AND depdelay IS NULL)",
            sentinel_rows=f"count_if(depdelay <= {SENTINEL_DELAY_THRESHOLD})",
        )
    )
    # Compute distinct counts separately from the totals so their large shuffle includes only key columns.
    code_counts_df = (
        exploded_df.selectExpr(
            "file_name", "reporting_airline", "explode(array(origin, dest)) AS airport"
        )
        .distinct()
        .groupBy("file_name")
        .agg(
            *aliased_columns(
                carriers="count(DISTINCT reporting_airline)",
                airports="count(DISTINCT airport)",
            )
        )
    )
    schedule_columns = (
        "flightdate",
        "reporting_airline",
        "flight_number_reporting_airline",
        "origin",
        "crsdeptime",
    )
    scheduled_flights_df = exploded_df.select("file_name", *schedule_columns).distinct()
    scheduled_counts_df = scheduled_flights_df.groupBy("file_name").agg(
        *aliased_columns(scheduled_flights="count(*)")
    )
    return (
        totals_df.join(code_counts_df, "file_name")
        .join(scheduled_counts_df, "file_name")
        .selectExpr(
            "file_name",
            "row_count",
            "first_date",
            "last_date",
            "carriers",
            "airports",
            *delay_aggs,
            "cancelled_rows",
            "cancelled_null_delay_rows",
            "row_count - scheduled_flights AS surplus_rows",
            "sentinel_rows",
        )
    )


def profile_delivery(csv_tree: CsvTree, warehouse: Warehouse) -> DataFrame:
    """Profile the BTS files, write overall statistics and null rates as JSON, and return the stored profile."""
    csv_tree.require([BTS.date_column])
    typed_df = materialize(cast_bts_records(csv_tree.lines(BTS.columns)))
    if typed_df.isEmpty():
        raise DeliveryError(f"no parsable records under {csv_tree.folder}")

    profile_df, null_rates = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(PROFILE_TABLE).replace(profile_files(typed_df)),
        compute_null_rates(typed_df).collect,
    )
    report = {
        "all_files": profile_df.filter(f"file_name = {literal(ALL)}")
        .drop("file_name")
        .first()
        .asDict(),
        "null_rates": [row.asDict() for row in null_rates],
    }
    files.write_json(warehouse.spark, warehouse.report_path("profile"), report)
    return profile_df


def find_duplicate_flights(flights_df: DataFrame) -> DataFrame:
    """Return duplicated scheduled flights with counts of their `reports`, distinct `flight_ids` and distinct `versions`.

    Duplicates are rare, so they are detected on the key columns first and only those rows are compared in full.
    """
    counts_df = flights_df.groupBy(*SCHEDULE_KEY).agg(
        *aliased_columns(reports="count(*)")
    )
    duplicate_keys_df = materialize(counts_df.filter("reports > 1"))
    return (
        join_null_safe(
            flights_df.drop("source_file", "loaded_at", "batch_id"),
            duplicate_keys_df,
            SCHEDULE_KEY,
        )
        .distinct()
        .groupBy(*SCHEDULE_KEY, "reports")
        .agg(
            *aliased_columns(
                flight_ids="count(DISTINCT flight_id)", versions="count(*)"
            )
        )
    )


def load_lag_profile(raw_flights_df: DataFrame) -> DataFrame:
    """Return flight counts and cumulative share by load lag, the days from a flight to the load of its final version.

    Daily merges with an n-day lookback capture the final version of flights with a lag of up to n + 1 days.
    """
    flight_lags_df = raw_flights_df.groupBy("flight_id").agg(
        *aliased_columns(
            lag_days="datediff(date(max(loaded_at)), max_by(flight_date, loaded_at))",
            was_corrected="min(loaded_at) < max(loaded_at)",
        )
    )
    cumulative_share = ratio(
        "sum(flights) OVER (ORDER BY lag_days)", "sum(flights) OVER ()"
    )
    return (
        flight_lags_df.groupBy("lag_days")
        .agg(
            *aliased_columns(
                flights="count(*)", corrected_flights="count_if(was_corrected)"
            )
        )
        .selectExpr("*", f"{cumulative_share} AS settled_share")
    )


def approximate_profile(raw_flights_df: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct counts of flights, aircraft and routes, per month and overall.

    One scan builds a theta sketch per month and measure; the overall row is the union of the monthly sketches.
    """
    origin = normalised_code("origin")
    dest = normalised_code("dest")
    sketch_inputs = {
        "distinct_flights": "flight_id",
        "distinct_tails": null_if_blank("tail_number"),
        "distinct_routes": f"if(origin IS NULL OR dest IS NULL, NULL, xxhash64({origin}, {dest}))",
    }
    sketches = {
        name: f"theta_sketch_agg({expr}, {SKETCH_LOG_SIZE})"
        for name, expr in sketch_inputs.items()
    }
    estimates = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_LOG_SIZE}))"
        for name in sketch_inputs
    }
    label = (
        f"if(grouping(month_start) = 1, {literal(ALL)}, {month_label('month_start')})"
    )
    return (
        raw_flights_df.groupBy(
            *aliased_columns(month_start="trunc(flight_date, 'month')")
        )
        .agg(*aliased_columns(rows="count(*)", **sketches))
        .rollup("month_start")
        .agg(*aliased_columns(flight_month=label, row_count="sum(rows)", **estimates))
        .drop("month_start")
    )
