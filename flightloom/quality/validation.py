"""Validation suites and reporting for each feed's raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from flightloom.functions.flights import CANCELLATION_REASONS
from flightloom.functions.text import normalised_code
from flightloom.quality.checks import (
    CRITICAL,
    CheckResult,
    ReferenceValues,
    Suite,
    between,
    compound_unique,
    in_set,
    length,
    not_null,
    null_where,
    matches_regex,
    row_count,
    run_checks,
    unique,
)
from flightloom.session import create_report_dataframe
from flightloom.sources.feeds import BTS, KAGGLE, SCHEDULE_KEY
from flightloom.sources.operational import OPERATIONAL
from flightloom.storage import files

RESULT_COLUMNS = (
    "table_name string, check_name string, column_name string, severity string, success boolean,"
    " unexpected_count bigint, element_count bigint"
)

# Plausible delay range for the operational feed, in minutes.
PLAUSIBLE_DELAY_RANGE = (-120, 1800)

_AIRPORT_REFERENCE = ReferenceValues("raw_airports", normalised_code("airport_code"))
_COMMON_FLIGHT_CHECKS = (
    not_null("flight_id"),
    not_null("flight_date"),
    not_null("carrier_code"),
    in_set("cancelled", (0, 1)),
)
_COMMON_AIRPORT_CHECKS = (
    not_null("airport_code"),
    unique("airport_code"),
    length("airport_code", 3),
)
_COMMON_CARRIER_CHECKS = (
    not_null("carrier_code"),
    unique("carrier_code"),
    not_null("carrier_name"),
)

# The 25 checks for the operational feed. They are critical unless marked as warnings.
OPERATIONAL_SUITE: Suite = {
    "raw_flights": (
        *_COMMON_FLIGHT_CHECKS,
        unique("flight_id"),
        in_set("origin", _AIRPORT_REFERENCE),
        in_set("dest", _AIRPORT_REFERENCE),
        between("dep_delay_min", *PLAUSIBLE_DELAY_RANGE),
        between("arr_delay_min", *PLAUSIBLE_DELAY_RANGE).warn(),
        in_set("cancellation_code", CANCELLATION_REASONS).warn(),
        not_null("tail_number").warn(mostly=0.99),
        row_count(1_000, 5_000_000).warn(),
    ),
    "raw_airports": (
        *_COMMON_AIRPORT_CHECKS,
        between("latitude", -90, 90),
        between("longitude", -180, 180),
    ),
    "raw_carriers": _COMMON_CARRIER_CHECKS,
    "raw_weather": (
        not_null("weather_date"),
        not_null("airport_code"),
        in_set("is_severe", (0, 1)),
        not_null("precipitation_in").warn(mostly=0.95),
        between("temperature_f", -40, 130).warn(),
    ),
}

# The 18 checks for the BTS feed, which has longer delays and no airport reference table of its own.
BTS_SUITE: Suite = {
    "raw_flights": (
        *_COMMON_FLIGHT_CHECKS,
        matches_regex("origin", "[A-Z0-9]{3}"),
        matches_regex("dest", "[A-Z0-9]{3}"),
        between("distance_miles", 10, 6000),
        compound_unique(*SCHEDULE_KEY).warn(mostly=0.999),
        null_where("dep_delay_min", "cancelled = 1").warn(mostly=0.9),
        between("dep_delay_min", -60, 2000).warn(),
        between("arr_delay_min", -90, 2200).warn(),
        row_count(100_000, 50_000_000).warn(),
    ),
    "raw_airports": _COMMON_AIRPORT_CHECKS,
    "raw_carriers": _COMMON_CARRIER_CHECKS,
}

SUITES = {
    OPERATIONAL: OPERATIONAL_SUITE,
    KAGGLE.name: OPERATIONAL_SUITE,
    BTS.name: BTS_SUITE,
}


@dataclass(frozen=True)
class ValidationReport:
    """The results of running a validation suite on the raw layer."""

    results: list[CheckResult]

    @property
    def summary(self) -> dict[str, int]:
        """Counts of total, passed and failed checks, and of critical failures."""
        failures = [result for result in self.results if not result.success]
        return {
            "total": len(self.results),
            "passed": len(self.results) - len(failures),
            "failed": len(failures),
            "critical_failed": sum(result.severity == CRITICAL for result in failures),
        }

    def blocks(self, strict: bool) -> bool:
        """Return whether the run should stop.

        Raw data is expected to be dirty, so critical failures stop the run only in strict mode.
        """
        return strict and self.summary["critical_failed"] > 0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per check."""
        return create_report_dataframe(spark, map(asdict, self.results), RESULT_COLUMNS)


def validate(
    spark: SparkSession,
    raw_tables: Mapping[str, DataFrame],
    suite: Suite,
    report_path: str,
) -> ValidationReport:
    """Run a suite on the raw tables, skipping empty ones, and write the JSON report."""
    report = ValidationReport(run_checks(raw_tables, suite, skip_empty=True))
    files.write_json(
        spark,
        report_path,
        {"summary": report.summary, "results": list(map(asdict, report.results))},
    )
    return report
