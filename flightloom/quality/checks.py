"""Declarative data quality checks, evaluated on full tables.

All row-level checks on a table share one scan; each uniqueness check adds an aggregation over its key columns.
Only the per-check counts are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame

from flightloom.functions.expressions import Value, literal, aliased_columns, is_in
from flightloom.operators.joins import with_membership_flag
from flightloom.session import map_concurrently, run_concurrently

CRITICAL = "critical"
WARN = "warn"
WHOLE_TABLE = "(table)"


@dataclass(frozen=True)
class ReferenceValues:
    """Allowed values, defined by an expression over a reference table."""

    table: str
    value: str


@dataclass(frozen=True)
class Check:
    """A data quality check on a table. The factory functions below create the common types.

    Exactly one of `offends`, `listed_in`, `unique_over` and `row_bounds` defines a violation. `offends` is a
    row-level predicate, with null treated as false, and applies only to rows that match the `among` filter.
    """

    name: str
    column: str
    offends: str | None = None
    among: str = "true"
    listed_in: ReferenceValues | None = None
    unique_over: Sequence[str] = ()
    row_bounds: tuple[int, int] | None = None
    counts_values: bool = False
    severity: str = CRITICAL
    mostly: float = 1.0

    def warn(self, mostly: float = 1.0) -> Check:
        """Return a copy with warning severity. `mostly` is the minimum fraction of evaluated rows that must pass."""
        return replace(self, severity=WARN, mostly=mostly)

    def per_value(self) -> Check:
        """Return a copy that counts distinct failing values instead of failing rows."""
        return replace(self, counts_values=True)


@dataclass(frozen=True)
class CheckResult:
    """The result of a check. Both counts are None for a row count check."""

    table_name: str
    check_name: str
    column_name: str
    severity: str
    success: bool
    unexpected_count: int | None
    element_count: int | None


Suite = Mapping[str, Sequence[Check]]


def not_null(column: str) -> Check:
    """Check that the column is not null. All other checks except `null_where` ignore nulls."""
    return Check("not_null", column, offends=f"{column} IS NULL")


def null_where(column: str, condition: str) -> Check:
    """Check that the column is null in rows that match the condition."""
    return Check("null_where", column, offends=f"{column} IS NOT NULL", among=condition)


def in_set(
    column: str, allowed_values: Iterable[Value] | ReferenceValues, name: str = "in_set"
) -> Check:
    """Check that values belong to a fixed set or exist in a reference table."""
    if isinstance(allowed_values, ReferenceValues):
        return Check(name, column, listed_in=allowed_values)
    return Check(name, column, offends=f"NOT {is_in(column, allowed_values)}")


def between(column: str, min_value: float, max_value: float) -> Check:
    """Check that values are within inclusive bounds."""
    return Check(
        "between",
        column,
        offends=f"{column} NOT BETWEEN {literal(min_value)} AND {literal(max_value)}",
    )


def matches_regex(column: str, pattern: str) -> Check:
    """Check that values fully match a regular expression."""
    anchored_pattern = literal(rf"^(?:{pattern})\z")
    return Check("regex", column, offends=f"{column} NOT RLIKE {anchored_pattern}")


def length(column: str, expected_length: int) -> Check:
    """Check that values have exactly `expected_length` characters."""
    return Check("length", column, offends=f"length({column}) <> {expected_length}")


def satisfies(column: str, condition: str) -> Check:
    """Check that a condition on the column is true or null for every row."""
    return Check("expression_is_true", column, offends=f"NOT ({condition})")


def unique(column: str) -> Check:
    """Check that values are unique. Every row with a duplicated value counts as a violation."""
    return Check("unique", column, unique_over=(column,))


def compound_unique(*columns: str) -> Check:
    """Check that a composite key is unique. Nulls compare as equal, but all-null keys are ignored."""
    return Check("compound_unique", WHOLE_TABLE, unique_over=columns)


def row_count(min_rows: int, max_rows: int) -> Check:
    """Check that the row count is within inclusive bounds."""
    return Check("row_count", WHOLE_TABLE, row_bounds=(min_rows, max_rows))


def run_checks(
    tables: Mapping[str, DataFrame], suite: Suite, skip_empty: bool = False
) -> list[CheckResult]:
    """Run a suite, checking all tables concurrently. `tables` must also include any reference tables."""

    def check_table(table_name: str) -> list[CheckResult]:
        df, checks = tables[table_name], suite[table_name]
        uniqueness_checks = [check for check in checks if check.unique_over]
        (total_rows, counts_by_check), duplicate_counts = run_concurrently(
            df.sparkSession,
            lambda: _count_row_violations(
                df,
                [check for check in checks if check.offends or check.listed_in],
                tables,
            ),
            lambda: map_concurrently(
                df.sparkSession,
                lambda check: _count_duplicates(df, check),
                uniqueness_checks,
            ),
        )
        counts_by_check.update(
            {
                check: (duplicate_count, total_rows)
                for check, duplicate_count in zip(uniqueness_checks, duplicate_counts)
            }
        )
        return (
            []
            if skip_empty and not total_rows
            else [
                _build_check_result(table_name, check, total_rows, counts_by_check)
                for check in checks
            ]
        )

    if not suite:
        return []
    spark = tables[next(iter(suite))].sparkSession
    return [
        result
        for results in map_concurrently(spark, check_table, suite)
        for result in results
    ]


def _count_row_violations(
    df: DataFrame, checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> tuple[int, dict[Check, tuple[int, int]]]:
    """Count the table's rows and each row-level check's violations and evaluated rows in one scan."""
    violation_predicates = {}
    for index, check in enumerate(checks):
        if check.listed_in:
            reference_df = tables[check.listed_in.table].selectExpr(
                check.listed_in.value
            )
            df = with_membership_flag(
                df, check.column, reference_df, f"_listed_{index}"
            )
            violation_predicates[check] = (
                f"{check.column} IS NOT NULL AND NOT _listed_{index}"
            )
        else:
            violation_predicates[check] = f"({check.among}) AND ({check.offends})"

    count_exprs = [
        f"array(count_if({predicate}), count_if({check.among}))"
        for check, predicate in violation_predicates.items()
    ]
    total_rows, *counts = df.selectExpr("count(*)", *count_exprs).first()
    counts_by_check = {}
    for (check, predicate), (violation_count, evaluated_count) in zip(
        violation_predicates.items(), counts
    ):
        if violation_count and check.counts_values:
            violation_count = (
                df.filter(predicate).select(check.column).distinct().count()
            )
        counts_by_check[check] = (violation_count, evaluated_count)
    return total_rows, counts_by_check


def _count_duplicates(df: DataFrame, check: Check) -> int:
    keyed_df = df.filter(
        " OR ".join(f"{column} IS NOT NULL" for column in check.unique_over)
    )
    duplicate_keys_df = (
        keyed_df.groupBy(*check.unique_over)
        .agg(*aliased_columns(_copies="count(*)"))
        .filter("_copies > 1")
    )
    return duplicate_keys_df.selectExpr(
        "count(*)" if check.counts_values else "coalesce(sum(_copies), 0)"
    ).first()[0]


def _build_check_result(
    table_name: str,
    check: Check,
    total_rows: int,
    counts_by_check: Mapping[Check, tuple[int, int]],
) -> CheckResult:
    if check.row_bounds:
        min_rows, max_rows = check.row_bounds
        return CheckResult(
            table_name,
            check.name,
            check.column,
            check.severity,
            min_rows <= total_rows <= max_rows,
            None,
            None,
        )
    violation_count, evaluated_count = counts_by_check[check]
    success = (
        evaluated_count - violation_count
        >= Fraction(str(check.mostly)) * evaluated_count
    )
    return CheckResult(
        table_name,
        check.name,
        check.column,
        check.severity,
        success,
        violation_count,
        evaluated_count,
    )
