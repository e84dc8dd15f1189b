"""The semantic layer: sixteen measures that can be grouped and filtered by any attribute of the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from flightloom.functions.dates import calendar_fields, month_label
from flightloom.functions.expressions import literal, aliased_columns
from flightloom.functions.flights import CAUSE_COLUMNS, NOT_CANCELLED, coalesce_unknown
from flightloom.functions.numbers import ratio
from flightloom.models.marts import ALL

AIRPORT_ATTRIBUTES = ("city", "state", "region", "is_major_hub")

# Additive aggregates from which every measure can be derived at any grain.
PARTIAL_AGGREGATES = {
    "_flights": "count(*)",
    "_cancelled": "count_if(is_cancelled)",
    "_on_time": "count_if(is_on_time)",
    "_delayed": "count_if(is_delayed)",
    "_arr_minutes": f"sum(arr_delay_min) FILTER (WHERE {NOT_CANCELLED})",
    "_arrivals": f"count(arr_delay_min) FILTER (WHERE {NOT_CANCELLED})",
    "_dep_minutes": f"sum(dep_delay_min) FILTER (WHERE {NOT_CANCELLED})",
    "_departures": f"count(dep_delay_min) FILTER (WHERE {NOT_CANCELLED})",
    **{f"_{column}": f"sum({column})" for column in CAUSE_COLUMNS.values()},
}

MEASURES = {
    "total_flights": "sum(_flights)",
    "cancelled_flights": "sum(_cancelled)",
    "completed_flights": "sum(_flights - _cancelled)",
    "on_time_flights": "sum(_on_time)",
    "delayed_flights": "sum(_delayed)",
    "cancellation_rate": ratio("sum(_cancelled)", "sum(_flights)"),
    "completion_rate": ratio("sum(_flights - _cancelled)", "sum(_flights)"),
    "on_time_rate": ratio("sum(_on_time)", "sum(_flights - _cancelled)"),
    "avg_arr_delay_min": ratio("sum(_arr_minutes)", "sum(_arrivals)"),
    "avg_dep_delay_min": ratio("sum(_dep_minutes)", "sum(_departures)"),
    **{column: f"sum(_{column})" for column in CAUSE_COLUMNS.values()},
    "total_delay_minutes": " + ".join(
        f"sum(_{column})" for column in CAUSE_COLUMNS.values()
    ),
}


def join_dimensions(
    fact: DataFrame, dim_airline: DataFrame, dim_airport: DataFrame
) -> DataFrame:
    """Enrich every flight with carrier, calendar and airport (`origin_*` and `dest_*`) attributes."""
    joined = fact.join(
        dim_airline.select("carrier_code", "carrier_name", "carrier_type"),
        "carrier_code",
        "left",
    )
    attributes = {
        "carrier_name": "carrier_name",
        "carrier_type": coalesce_unknown("carrier_type"),
    }
    for role in ("origin", "dest"):
        airports = dim_airport.selectExpr(
            f"airport_code AS {role}_airport", f"struct(*) AS {role}"
        )
        joined = joined.join(airports, f"{role}_airport", "left")
        attributes |= {
            f"{role}_{attribute}": f"{role}.{attribute}"
            for attribute in AIRPORT_ATTRIBUTES
        }
    calendar_exprs = {
        name: expr
        for name, expr in calendar_fields("flight_date").items()
        if not name.startswith("date_")
    }
    return joined.select(
        *fact.columns,
        *aliased_columns(
            **attributes, **calendar_exprs, flight_month=month_label("flight_date")
        ),
    )


def compute_measures(
    flights: DataFrame,
    group_cols: Sequence[str] = (),
    condition: str | Column = "true",
    subtotals: bool = False,
) -> DataFrame:
    """Compute the measures for flights matching `condition`, grouped by `group_cols`.

    With `subtotals`, the result is a cube over `group_cols`, which are cast to strings and show '(all)' when rolled
    up. Subtotals are derived from the finest-grain partial aggregates, so flights are still aggregated only once.
    """
    partials = (
        flights.filter(condition)
        .groupBy(*group_cols)
        .agg(*aliased_columns(**PARTIAL_AGGREGATES))
    )
    if not (subtotals and group_cols):
        return partials.groupBy(*group_cols).agg(*aliased_columns(**MEASURES))
    labels = {
        f"_{column}_label": f"if(grouping({column}) = 1, {literal(ALL)}, string({column}))"
        for column in group_cols
    }
    return (
        partials.cube(*group_cols)
        .agg(*aliased_columns(**labels, **MEASURES))
        .drop(*group_cols)
        .toDF(*group_cols, *MEASURES)
    )
