"""Freshness checks for raw loads and features."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from flightloom.functions.expressions import case_when, literal, aliased_columns

SECONDS_PER_HOUR = 3600


class FreshnessRule(NamedTuple):
    """A table's date or timestamp column and the age in hours above which each status applies, most severe first."""

    column: str
    limits: Mapping[str, int]


_DAILY_LOAD_RULE = FreshnessRule("loaded_at", {"error": 72, "warn": 36})

# Weather is excluded because the file feeds provide no weather data.
FRESHNESS_RULES = {
    "raw_flights": _DAILY_LOAD_RULE,
    "raw_airports": _DAILY_LOAD_RULE,
    "raw_carriers": _DAILY_LOAD_RULE,
    "flight_features": FreshnessRule("flight_date", {"warn": 24}),
}


def check_freshness(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Return the latest timestamp (`newest`), age at `as_of` and status of each given table that has a rule.

    An empty table gets its rule's most severe status.
    """

    def check_table(table_name: str, rule: FreshnessRule) -> DataFrame:
        stale_conditions = {
            status: f"(age_hours <= {max_age_hours}) IS NOT TRUE"
            for status, max_age_hours in rule.limits.items()
        }
        age_seconds = f"double(CAST({literal(as_of)} - newest AS decimal(24, 6)))"
        return (
            tables[table_name]
            .agg(
                *aliased_columns(
                    table_name=literal(table_name),
                    newest=f"CAST(max({rule.column}) AS timestamp_ntz)",
                )
            )
            .selectExpr("*", f"{age_seconds} / {SECONDS_PER_HOUR} AS age_hours")
            .select("*", *aliased_columns(status=case_when(stale_conditions, "'pass'")))
        )

    return reduce(
        DataFrame.union,
        [
            check_table(name, rule)
            for name, rule in FRESHNESS_RULES.items()
            if name in tables
        ],
    )
