"""Temporal splits of the feature table, so a model is always evaluated on flights later than its training data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from flightloom.functions.expressions import case_when, literal

TRAIN, VAL, TEST = "train", "val", "test"
LABEL = "is_delayed_dep"

# Training and evaluation require non-null schedule features.
USABLE_ROW_FILTER = "dep_hour IS NOT NULL AND distance_miles IS NOT NULL"

DateRanges = Mapping[str, tuple[date, date]]

# Inclusive start and end dates of each split.
DEFAULT_SPLITS: DateRanges = {
    TRAIN: (date(2024, 2, 1), date(2024, 5, 31)),
    VAL: (date(2024, 6, 1), date(2024, 6, 30)),
    TEST: (date(2025, 1, 1), date(2025, 1, 31)),
}


def temporal_split(
    features: DataFrame, date_ranges: DateRanges = DEFAULT_SPLITS
) -> DataFrame:
    """Return the usable feature rows within the date ranges, with the matching range's name as `split_name`."""
    sorted_ranges = sorted(date_ranges.values())
    if any(
        earlier_end >= later_start
        for (_, earlier_end), (later_start, _) in zip(sorted_ranges, sorted_ranges[1:])
    ):
        raise ValueError("the date ranges of the splits overlap")
    conditions = {
        name: f"flight_date BETWEEN {literal(start)} AND {literal(end)}"
        for name, (start, end) in date_ranges.items()
    }
    in_any_split = " OR ".join(conditions.values())
    return features.filter(f"{USABLE_ROW_FILTER} AND ({in_any_split})").selectExpr(
        "*", f"{case_when(conditions)} AS split_name"
    )


def only(split_df: DataFrame, *split_names: str) -> DataFrame:
    """Filter to the rows in the named splits."""
    return split_df.filter(f"split_name IN ({', '.join(map(literal, split_names))})")
