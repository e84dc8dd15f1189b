"""Compare the file feeds with each other and with the master data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from flightloom.functions.expressions import case_when, literal, aliased_columns
from flightloom.functions.flights import UNKNOWN_DELAY
from flightloom.functions.text import normalised_code
from flightloom.session import RowCountObserver, run_concurrently
from flightloom.sources.feeds import FileFeed
from flightloom.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Flight IDs are incompatible across feeds, so flights are matched on this natural key.
MATCH_KEY = ("flight_date", "carrier_code", "flight_number", "origin")
COMPARED_COLUMNS = (
    "arr_delay_min",
    "cancelled",
    "dep_delay_min",
    "dest",
    "distance_miles",
    "diverted",
    "scheduled_departure_min",
)

# Required master data attributes for each kind of code.
MASTER_ATTRIBUTES = {
    "airport": ("latitude", "longitude", "tz_offset", "hub_weight"),
    "carrier": ("is_low_cost", "fleet_size", "founded_year"),
}


def compare_feeds(
    left_feed: FileFeed, left_df: DataFrame, right_feed: FileFeed, right_df: DataFrame
) -> DataFrame:
    """Compare two feeds to show what switching would drop or change, with one row per `MATCH_KEY` in either feed.

    Each row has both feeds' row counts and a `status`: `<feed>_only`, `ambiguous` (conflicting duplicates within a
    feed), `differ` (see `differing_columns`) or `agree`. The feeds are unioned and aggregated together, so duplicate
    keys cause no join fan-out. Records that are unparsable or have an incomplete key are counted and logged.
    """
    prepared_dfs = run_concurrently(
        left_df.sparkSession,
        lambda: _prepare_for_comparison(left_feed, left_df),
        lambda: _prepare_for_comparison(right_feed, right_df),
    )
    left_name = left_feed.name
    right_name = right_feed.name
    agg_exprs = {
        f"{feed_name}_{suffix}": f"{agg_expr} FILTER (WHERE feed = {literal(feed_name)})"
        for feed_name in (left_name, right_name)
        for suffix, agg_expr in (
            ("rows", "count(*)"),
            ("least", "min(compared)"),
            ("most", "max(compared)"),
        )
    }
    status_conditions = {
        f"{left_name}_only": f"{right_name}_rows = 0",
        f"{right_name}_only": f"{left_name}_rows = 0",
        "ambiguous": f"{left_name}_least <> {left_name}_most OR {right_name}_least <> {right_name}_most",
        "differ": f"{left_name}_least <> {right_name}_least",
    }
    diff_columns_sql = ", ".join(
        f"if({left_name}_least.{column} <=> {right_name}_least.{column}, NULL, {literal(column)})"
        for column in COMPARED_COLUMNS
    )
    return (
        prepared_dfs[0]
        .union(prepared_dfs[1])
        .groupBy(*MATCH_KEY)
        .agg(*aliased_columns(**agg_exprs))
        .select("*", *aliased_columns(status=case_when(status_conditions, "'agree'")))
        .select(
            *MATCH_KEY,
            f"{left_name}_rows",
            f"{right_name}_rows",
            "status",
            *aliased_columns(
                differing_columns=f"if(status = 'differ', concat_ws(',', {diff_columns_sql}), '')"
            ),
        )
    )


def find_master_data_gaps(
    flights_df: DataFrame, airport_master_df: DataFrame, carrier_master_df: DataFrame
) -> DataFrame:
    """Return the codes in each `feed` that are `unlisted` or `incomplete` in master data, with their flight counts.

    Codes are compared without normalisation. A flight with the same origin and destination counts once.
    """
    stack_args = "'airport', origin, 'airport', nullif(dest, origin), 'carrier', carrier_code, 'all', 'all'"
    code_usage_df = (
        flights_df.selectExpr(
            "feed", "flight_date", f"stack(4, {stack_args}) AS (code_kind, code)"
        )
        .filter("code <> ''")
        .groupBy("feed", "code_kind", "code")
        .agg(
            *aliased_columns(
                flight_rows="count(*)",
                first_date="min(flight_date)",
                last_date="max(flight_date)",
            )
        )
    )
    counts_df = materialize(code_usage_df)
    feed_totals_df = counts_df.filter("code_kind = 'all'").selectExpr(
        "feed", "flight_rows AS feed_rows"
    )
    master_codes_df = _flag_completeness(airport_master_df, "airport").union(
        _flag_completeness(carrier_master_df, "carrier")
    )
    return (
        counts_df.filter("code_kind <> 'all'")
        .join(master_codes_df, ["code_kind", "code"], "left")
        .filter("is_complete IS NOT TRUE")
        .join(feed_totals_df, "feed")
        .selectExpr(
            "feed",
            "code_kind",
            "code",
            "if(is_complete IS NULL, 'unlisted', 'incomplete') AS gap",
            "flight_rows",
            "flight_rows / feed_rows AS row_share",
            "first_date",
            "last_date",
        )
    )


def _prepare_for_comparison(feed: FileFeed, records_df: DataFrame) -> DataFrame:
    cleaning_exprs = {
        column: f"nullif({normalised_code(column)}, '')"
        for column in ("carrier_code", "origin", "dest")
    }
    cleaning_exprs |= {
        column: f"nullif({column}, {UNKNOWN_DELAY})"
        for column in ("dep_delay_min", "arr_delay_min")
    }
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in MATCH_KEY)
    input_observer = RowCountObserver(records_df, records="true")
    columns = aliased_columns(
        **{
            column: cleaning_exprs.get(column, column)
            for column in (*MATCH_KEY, *COMPARED_COLUMNS)
        }
    )
    parsed_observer = RowCountObserver(
        feed.flights(input_observer.rows).select(*columns),
        flights="true",
        set_aside=f"NOT ({has_key})",
    )
    valid_df = parsed_observer.rows.filter(has_key).selectExpr(
        *MATCH_KEY, f"struct({', '.join(COMPARED_COLUMNS)}) AS compared"
    )
    prepared_df = materialize(valid_df).selectExpr("*", f"{literal(feed.name)} AS feed")
    unparsable_count = (
        input_observer.counts["records"] - parsed_observer.counts["flights"]
    )
    logger.info(
        "%s: %d records are unparsable, %d lack a key",
        feed.name,
        unparsable_count,
        parsed_observer.counts["set_aside"],
    )
    return prepared_df


def _flag_completeness(master_df: DataFrame, code_kind: str) -> DataFrame:
    is_complete = " AND ".join(
        f"{column} IS NOT NULL" for column in MASTER_ATTRIBUTES[code_kind]
    )
    return master_df.select(
        *aliased_columns(
            code_kind=literal(code_kind),
            code=f"{code_kind}_code",
            is_complete=is_complete,
        )
    )
