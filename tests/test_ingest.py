"""Tests for ingesting CSV batches into raw tables."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from flightloom.cli import main
from flightloom.sources.feeds import BTS
from tests.support import make_bts_record, rows, table, values, write_csv

FIXED_NOW = datetime(2025, 2, 4, 6)


def parse_csv_line_strict(line):
    """Parse a CSV line into fields with a state machine. Return None if it is empty or has invalid quoting."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "bare"
    return fields if line and state != "quoted" else None


NOTE_COLUMN_TYPES = {"n": "int", "note": "string"}


def test_profiling_fails_without_parsable_records(spark, tmp_path, warehouse):
    profile_args = [
        "profile",
        "--warehouse",
        warehouse.path,
        "--input",
        str(tmp_path / "in"),
    ]
    write_csv(
        tmp_path / "in" / "a.csv", BTS.columns, [make_bts_record(flightdate="never")]
    )
    assert main(profile_args, spark) == 1
    write_csv(tmp_path / "in" / "b.csv", BTS.columns, [make_bts_record()])
    assert main(profile_args, spark) == 0
