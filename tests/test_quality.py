"""Tests for data quality checks and for reconciliation, which distinguishes filtered rows from data loss."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from flightloom.quality import checks
from flightloom.quality.freshness import check_freshness
from flightloom.quality.reconciliation import (
    flight_balance,
    reconcile,
    find_rejected_flights,
)
from flightloom.quality.validation import BTS_SUITE, OPERATIONAL_SUITE, validate
from tests.support import (
    LOAD,
    airports,
    carrier,
    flight,
    make_df,
    rows,
    make_staged_flights,
    table,
)

SAMPLE_ROWS = [
    (1, "AB"),
    (1, "AB"),
    (1, "ab"),
    (5, ""),
    (9, "AB\n"),
    (2, None),
    (2, None),
    (None, None),
    (None, None),
    (0, "CD"),
]

CHECK_CASES = [
    (checks.not_null("n"), False, 2, 10),
    (checks.not_null("n").warn(mostly=0.8), True, 2, 10),
    (checks.not_null("n").warn(mostly=0.81), False, 2, 10),
    (checks.null_where("code", "n IN (1, 2)"), False, 3, 5),
    (checks.null_where("code", "n = 77"), True, 0, 0),
    (checks.unique("n"), False, 5, 10),
    (checks.unique("n").per_value(), False, 2, 10),
    (checks.compound_unique("n", "code"), False, 4, 10),
    (checks.in_set("code", ["AB", "CD"]), False, 3, 10),
    (checks.in_set("n", [0, 5, 9]).per_value(), False, 2, 10),
    (
        checks.in_set("code", checks.ReferenceValues("listed", "upper(code)")),
        False,
        4,
        10,
    ),
    (checks.between("n", 1, 5), False, 2, 10),
    (checks.matches_regex("code", "[A-Z]{2}"), False, 3, 10),
    (checks.length("code", 2), False, 2, 10),
    (checks.satisfies("n", "n > 0"), False, 1, 10),
    (checks.row_count(10, 10), True, None, None),
    (checks.row_count(11, 99), False, None, None),
]


def test_each_check_type_reports_expected_result(spark):
    tables = {
        "sample": make_df(spark, "n int, code string", SAMPLE_ROWS),
        "listed": make_df(spark, "code string", [("ab",), ("Ab",), (None,)]),
    }
    results = checks.run_checks(tables, {"sample": [case[0] for case in CHECK_CASES]})
    assert [(r.success, r.unexpected_count, r.element_count) for r in results] == [
        case[1:] for case in CHECK_CASES
    ]


def test_suite_sizes():
    assert [
        sum(map(len, suite.values())) for suite in (OPERATIONAL_SUITE, BTS_SUITE)
    ] == [25, 18]


@pytest.mark.parametrize(
    ("check", "blocks"),
    [(checks.not_null("n"), True), (checks.not_null("n").warn(), False)],
)
def test_validation_blocks_only_on_critical_failure_in_strict_mode(
    spark, tmp_path, check, blocks
):
    tables = {
        "full": make_df(spark, "n int", [(None,)]),
        "empty": make_df(spark, "n int", []),
    }
    report = validate(
        spark,
        tables,
        {"full": [check], "empty": [check]},
        str(tmp_path / "report.json"),
    )
    assert (report.blocks(strict=True), report.blocks(strict=False)) == (blocks, False)
    saved_report = json.loads((tmp_path / "report.json").read_text())
    assert saved_report["summary"] == {
        "total": 1,
        "passed": 0,
        "failed": 1,
        "critical_failed": int(blocks),
    }
    assert saved_report["results"][0]["unexpected_count"] == 1


@pytest.mark.parametrize(
    ("source_ids", "staged_ids", "status", "unexplained"),
    [
        ([1, 1, 2, 3], [1, 2, 3], "RECONCILED", 0),
        ([1, 1, 2, 3], [1], "FAIL", 1),
        ([1, 1, 2, 3], [1, 2, 3, 4], "FAIL", 0),
        ([1, 1, 2, 3], None, "RECONCILED", None),
        ([1, 1, 2, 3, 4], None, "FAIL", None),
    ],
    ids=["whole", "rows lost", "row invented", "load only", "load short"],
)
def test_reconciliation(spark, tmp_path, source_ids, staged_ids, status, unexplained):
    def make_flights(ids):
        return table(spark, "raw_flights", map(flight, ids))

    sources = {
        "flights": make_flights(source_ids),
        "airports": airports(spark),
        "carriers": table(spark, "raw_carriers", [carrier("XA")]),
        "weather": table(spark, "raw_weather", []),
    }
    tables = {f"raw_{name}": source_df for name, source_df in sources.items()} | {
        "raw_flights": make_flights([1, 1, 2, 3])
    }
    if staged_ids:
        tables["stg_flights"] = make_flights(staged_ids)

    result = reconcile(spark, sources, tables, str(tmp_path / "report.json"))
    flight_result = result.accounts[0]
    assert (
        flight_result.status,
        flight_result.duplicates_removed,
        flight_result.unexplained_rows,
    ) == (status, 1, unexplained)
    assert result.passed == (status == "RECONCILED")
    assert json.loads((tmp_path / "report.json").read_text())["overall"] == (
        "PASS" if result.passed else "FAIL"
    )


def test_reconcile_flight_counts_detects_loss_masked_by_duplicates(spark):
    records = [flight(1), flight(1), flight(2), flight(3, dest="ZZZ")]
    raw_df = table(spark, "raw_flights", records)
    counts_df = flight_balance(
        raw_df,
        find_rejected_flights(raw_df, airports(spark)),
        make_staged_flights(spark, records).filter("flight_id <> 2"),
    )
    assert rows(
        counts_df, "raw_rows", "duplicate_rows", "unknown_dest_rows", "unaccounted_rows"
    ) == [(4, 1, 1, 1)]


@pytest.mark.parametrize(
    ("hours", "status"),
    [(-1, "pass"), (36, "pass"), (36.25, "warn"), (72, "warn"), (200, "error")],
)
def test_freshness_thresholds_are_exclusive_and_ignore_daylight_saving(
    spark, hours, status
):
    as_of = LOAD["loaded_at"] + timedelta(hours=hours)
    assert rows(
        check_freshness({"raw_airports": airports(spark)}, as_of), "age_hours", "status"
    ) == [(hours, status)]
