"""Test that streaming matches batch output in any arrival order, even when every micro-batch fails and is replayed."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flightloom.cli import main
from flightloom.plans import sql
from flightloom.sources import flight_ids
from flightloom.sources.feeds import BTS
from flightloom.sources.tables import read_table
from flightloom.storage.commits import CommitLog
from flightloom.streaming import flights, ingest, monitor
from tests.support import airports, make_bts_record, flight, rows, table, write_csv


@pytest.fixture
def interrupted(monkeypatch):
    """Fail a stream after its first table commit but before Spark commits the micro-batch, then restart it."""
    original_publish = CommitLog.publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise RuntimeError("killed")

    def run_with_restart(start_query):
        with monkeypatch.context() as patch:
            patch.setattr(CommitLog, "publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="killed"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_restart


def test_counts_defects_per_batch(spark):
    records = [
        flight(1, batch_id="a", tail_number=None, dep_delay_min=1800),
        flight(2, batch_id="a", origin=None, cancelled=None, dep_delay_min=-120),
        flight(3, batch_id="b", carrier_code=None, origin="aaa", dest="ZZZ"),
        flight(4, batch_id="b", cancelled=2, dep_delay_min=1801),
        flight(5, batch_id="b", dep_delay_min=-121),
    ]
    defect_counts_df = monitor.count_defects_per_batch(
        table(spark, "raw_flights", records), airports(spark)
    )
    assert rows(defect_counts_df) == [
        ("a", 2, 0, 1, 0, 0, 0, False),
        ("b", 3, 1, 0, 1, 1, 2, True),
    ]


def test_files_are_ingested_exactly_once_with_columns_matched_by_name(
    warehouse, tmp_path, interrupted
):
    input_files = {
        "a [1].csv": (
            BTS.columns,
            [make_bts_record(), make_bts_record(), make_bts_record(flightdate="soon")],
        ),
        "_x/b.csv": (BTS.columns[::-1], [make_bts_record(depdelay="-9999")]),
        "c.csv": (BTS.required, [make_bts_record(distance="far")]),
    }
    assert rows(ingest.build_ingest_report(warehouse)) == []
    for name, (columns, records) in input_files.items():
        write_csv(tmp_path / "inbox" / name, columns, records)
        interrupted(
            lambda: ingest.start_feed_ingest(warehouse, BTS, str(tmp_path / "inbox"))
        )
    day = date(2024, 3, 1)
    assert rows(ingest.build_ingest_report(warehouse)) == [
        ("bts/a [1].csv", 3, 1, 2, day, day, 24),
        ("bts/b.csv", 1, 0, 1, day, day, -9999),
        ("bts/c.csv", 1, 1, 0, None, None, 0),
    ]


def test_streamed_files_are_audited_and_loaded_into_fact_table(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(flight_ids, "HASH_BITS", 6)
    inbox = tmp_path / "inbox"
    stream_args = [
        "stream",
        "bts",
        "--warehouse",
        warehouse.path,
        "--input",
        str(inbox),
    ]
    write_csv(
        inbox / ".a.csv",
        BTS.columns,
        [make_bts_record(tail_number=f"T{n}") for n in range(12)],
    )
    assert main(stream_args, spark) == 0

    # These files are intentionally malformed.
    write_csv(
        inbox / "cut.csv",
        BTS.columns,
        [make_bts_record(tail_number=f"T{n}", dest="CCC") for n in range(10, 24)],
    )
    with (inbox / "cut.csv").open("a") as file:
        file.write("2024-03-01,X")
    (inbox / "_header.csv").write_text('"flightdate\n2024-03-01\n')
    write_csv(inbox / "narrow.csv", ["flightdate"], [make_bts_record()])
    assert main(stream_args, spark) == 0

    assert rows(warehouse.read(ingest.AUDIT_TABLE)) == [
        ("bts/.a.csv", "OK", 12, 0, 0),
        ("bts/_header.csv", "BROKEN_HEADER", 0, 0, 1),
        ("bts/cut.csv", "OK", 14, 0, 1),
        ("bts/narrow.csv", "MISSING_COLUMNS", 1, 1, 0),
    ]
    assert main(["refresh", "--warehouse", warehouse.path, "--feed", "bts"], spark) == 0
    assert rows(warehouse.read("fact_flights").groupBy("dest_airport").count()) == [
        ("BBB", 10),
        ("CCC", 14),
    ]


def test_running_stream_ingests_files_with_special_names_exactly_once(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("flightloom.streaming.inbox.NOTICE_INTERVAL_SECONDS", 0.5)
    file_names = [
        "a 10:30.csv",
        "_b.csv",
        "_c=1.csv",
        "_k=v/d.csv",
        "_metadata/e.csv",
        "_metadata.csv",
        "f/.g/h.csv",
    ]
    for name in file_names:
        write_csv(tmp_path / "lot" / name, BTS.columns, [make_bts_record()])
    (tmp_path / "inbox").mkdir()
    query = ingest.start_feed_ingest(
        warehouse, BTS, str(tmp_path / "inbox"), every="1 second"
    )
    try:
        (tmp_path / "lot").rename(tmp_path / "inbox" / "lot")
        for _ in range(120):
            query.processAllAvailable()
            if query.awaitTermination(0.5) or ingest.build_ingest_report(
                warehouse
            ).count() == len(file_names):
                break
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(warehouse.read("raw_flights"), "source_file") == sorted(
        (f"bts/{Path(name).name}",) for name in file_names
    )
