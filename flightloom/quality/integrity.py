"""Tests for the built tables: keys, nulls, accepted values, referential integrity and two business assertions."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flightloom.functions.expressions import Value, literal
from flightloom.functions.flights import CAUSE_COLUMNS, DELAY_BUCKETS, DISTANCE_BUCKETS
from flightloom.operators.joins import with_membership_flag
from flightloom.quality.checks import (
    Check,
    CheckResult,
    ReferenceValues,
    Suite,
    satisfies,
    in_set,
    not_null,
    run_checks,
    unique,
)
from flightloom.session import create_report_dataframe
from flightloom.storage.warehouse import Warehouse


class ForeignKey(NamedTuple):
    """A flight fact foreign key: the dimension key it references and the natural key column it is derived from."""

    dimension: ReferenceValues
    natural_column: str


FACT_FOREIGN_KEYS = {
    "date_key": ForeignKey(ReferenceValues("dim_date", "date_key"), "flight_date"),
    "origin_airport_key": ForeignKey(
        ReferenceValues("dim_airport", "airport_key"), "origin_airport"
    ),
    "dest_airport_key": ForeignKey(
        ReferenceValues("dim_airport", "airport_key"), "dest_airport"
    ),
    "airline_key": ForeignKey(
        ReferenceValues("dim_airline", "airline_key"), "carrier_code"
    ),
}


def _primary_key_checks(*columns: str) -> list[Check]:
    return [
        check
        for column in columns
        for check in (unique(column).per_value(), not_null(column))
    ]


def _not_null_checks(*columns: str) -> list[Check]:
    return [not_null(column) for column in columns]


def _accepted_values_check(column: str, values: Collection[Value]) -> Check:
    return in_set(column, values, name="accepted_values").per_value()


# The 44 tests for the built tables.
MODEL_TESTS: Suite = {
    "stg_flights": [
        *_primary_key_checks("flight_id"),
        *_not_null_checks("origin_airport", "dest_airport"),
        _accepted_values_check("delay_bucket", DELAY_BUCKETS),
    ],
    "stg_airports": _primary_key_checks("airport_code"),
    "stg_carriers": _primary_key_checks("carrier_code"),
    "stg_weather": _not_null_checks("airport_code"),
    "dim_date": _primary_key_checks("date_key"),
    "dim_airport": _primary_key_checks("airport_key", "airport_code"),
    "dim_airline": _primary_key_checks("airline_key", "carrier_code"),
    "fact_flights": [
        *_primary_key_checks("flight_id"),
        *_not_null_checks("date_key"),
        *(
            in_set(column, foreign_key.dimension, name="relationships")
            for column, foreign_key in FACT_FOREIGN_KEYS.items()
        ),
    ],
    "fact_flight_delays": [_accepted_values_check("delay_cause", CAUSE_COLUMNS)],
    "daily_ops_summary": [
        *_primary_key_checks("flight_date"),
        *_not_null_checks("delay_rate"),
        satisfies("delay_rate", "delay_rate BETWEEN 0 AND 1"),
        satisfies("total_flights", "total_flights > 0"),
        satisfies("delayed_flights", "delayed_flights >= 0"),
    ],
    "flight_features": [
        *_primary_key_checks("flight_id"),
        *_not_null_checks(
            "is_delayed_dep",
            "dep_hour",
            "day_of_week",
            "month",
            "distance_miles",
            "scheduled_departures_hour",
        ),
        _accepted_values_check("dep_hour", range(24)),
        _accepted_values_check("distance_bucket", DISTANCE_BUCKETS),
    ],
}

_OUT_OF_BOUNDS = "on_time_pct NOT BETWEEN 0 AND 100"

ASSERTIONS = {
    "fact_flights": Check(
        "positive_distance",
        "distance_miles",
        offends="(distance_miles > 0) IS NOT TRUE",
    ),
    "route_performance": Check(
        "route_pct_bounds", "on_time_pct", offends=_OUT_OF_BOUNDS
    ),
    "operational_kpis": Check(
        "carrier_pct_bounds", "on_time_pct", offends=_OUT_OF_BOUNDS
    ),
}

# The column that identifies a failing row in each table with an assertion.
ASSERTION_SUBJECTS = {
    "fact_flights": "flight_id",
    "route_performance": "route",
    "operational_kpis": "carrier_code",
}


def check_warehouse(
    warehouse: Warehouse,
    table_names: Collection[str] | None = None,
    with_assertions: bool = True,
) -> list[CheckResult]:
    """Run the model tests, and optionally the assertions, on `table_names` (all stored tables by default)."""
    suite = {name: list(checks) for name, checks in MODEL_TESTS.items()}
    if with_assertions:
        for name, assertion in ASSERTIONS.items():
            suite.setdefault(name, []).append(assertion)
    suite = {
        name: checks
        for name, checks in suite.items()
        if table_names is None or name in table_names
    }
    reference_tables = {
        check.listed_in.table
        for checks in suite.values()
        for check in checks
        if check.listed_in
    }
    return run_checks(
        {name: warehouse.read(name) for name in {*suite, *reference_tables}}, suite
    )


def results_to_dataframe(spark: SparkSession, results: list[CheckResult]) -> DataFrame:
    """Return one row per test, with its number of `failures` and whether it `passed`."""
    schema = "table_name string, column_name string, check_name string, unexpected_count bigint, success boolean"
    report_df = create_report_dataframe(spark, map(asdict, results), schema)
    return report_df.toDF(
        "table_name", "column_name", "test_name", "failures", "passed"
    )


def find_assertion_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the check name, row identifier (`subject`) and `bad_value` of each business assertion violation."""
    flight_violations_df, route_violations_df, carrier_violations_df = (
        tables[name]
        .filter(check.offends)
        .selectExpr(
            f"{literal(check.name)} AS check_name",
            f"string({ASSERTION_SUBJECTS[name]}) AS subject",
            f"{check.column} AS bad_value",
        )
        for name, check in ASSERTIONS.items()
    )
    return flight_violations_df.union(route_violations_df).union(carrier_violations_df)


def orphan_keys(fact_df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per flight and foreign key missing from its dimension, in one scan. Null keys are ignored."""
    stack_args = []
    for column, (reference, natural_column) in FACT_FOREIGN_KEYS.items():
        fact_df = with_membership_flag(
            fact_df,
            column,
            dimensions[reference.table].select(reference.value),
            f"has_{column}",
        )
        stack_args.append(
            f"{literal(column)}, if(has_{column}, NULL, string({column})), string({natural_column})"
        )
    return (
        fact_df.filter(" OR ".join(f"NOT has_{column}" for column in FACT_FOREIGN_KEYS))
        .selectExpr(
            "flight_id",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (key_column, key_value, natural_value)",
        )
        .filter("key_value IS NOT NULL")
    )
