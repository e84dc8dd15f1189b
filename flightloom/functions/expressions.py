"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

Value = str | bool | int | float | date | datetime | None


def literal(value: Value) -> str:
    """Format a Python value as a SQL literal. Floats become DOUBLE and datetimes become TIMESTAMP_NTZ."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # The brace is escaped because Spark would substitute ${name} even inside quotes.
        return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def is_in(value: str, allowed: Iterable[Value]) -> str:
    """Build an IN predicate over the given constants. It evaluates to null if `value` is null."""
    return f"({value} IN ({', '.join(map(literal, allowed))}))"


def case_when(conditions_by_label: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the first matching label, or the `otherwise` expression."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions_by_label.items()
    )
    return f"CASE {branches} ELSE {otherwise} END"


def bucketize(value: str, upper_bounds: Mapping[str, float], default: str) -> str:
    """Return the first label whose exclusive upper bound exceeds `value`, or `default` for other values and nulls."""
    return case_when(
        {label: f"{value} < {literal(bound)}" for label, bound in upper_bounds.items()},
        literal(default),
    )


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for `select` or `agg`, aliased to their keyword names."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def column_map(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping for `withColumns` from the keyword arguments."""
    return {name: F.expr(expression) for name, expression in expressions.items()}
