"""Tests for the warehouse build, test, reconcile and publish jobs, mostly run through the CLI."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from flightloom.cli import main
from flightloom.jobs.build import BUILT_TABLES, BuildOptions, build
from flightloom.jobs.publish import (
    EXPORT_TABLES,
    EXTRACT_TABLES,
    Export,
    Extract,
    load_dashboard_tables,
)
from flightloom.plans import quality, sql, upkeep
from flightloom.sources.feeds import BTS
from flightloom.sources.tables import RAW_TABLES, read_raw_layer
from flightloom.storage.warehouse import Warehouse
from tests.support import (
    make_bts_record,
    flight,
    rows,
    run_sql,
    write_csv,
    write_operational_feed,
)


@pytest.fixture
def command(spark, capsys):
    def run_cli(warehouse, *args):
        capsys.readouterr()
        exit_code = main([*map(str, args), "--warehouse", warehouse.path], spark)
        return exit_code, json.loads(capsys.readouterr().out)

    return run_cli


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    build(warehouse, raw=read_raw_layer(spark, awkward_dir))
    return warehouse


@pytest.fixture(scope="module")
def expected_failures(awkward_dir):
    feature_table = run_sql(sql.load_statement("flight_features"), awkward_dir)
    nullable_columns = ("dep_hour", "distance_miles", "scheduled_departures_hour")
    return {
        ("fact_flights", "airline_key", "relationships"): run_sql(
            sql.load_statement("orphan_keys"), awkward_dir
        ).num_rows,
        **{
            ("flight_features", column, "not_null"): feature_table[column].null_count
            for column in nullable_columns
        },
    }


def test_build_succeeds_on_empty_tables(spark, empty_dir):
    assert (
        rows(upkeep.warehouse_build(spark, empty_dir), "row_count", "failed_tests")
        == [(0, 0)] * 16
    )
    assert rows(
        upkeep.dashboard_payload(spark, empty_dir), "section", "item_key", "flights"
    ) == [("meta", None, 0)]


def test_failed_data_tests_exit_nonzero_and_do_not_record_feed(built, command):
    assert command(built, "test")[0] == 1
    assert command(built, "test", "--only", "dim_airport") == (
        0,
        {"tests": 4, "failed_tests": []},
    )
    assert built.last_feed() is None


def test_build_rebuilds_only_selected_table(built, command):
    files_before = {name: built.read(name).inputFiles() for name in BUILT_TABLES}
    assert command(built, "build", "--only", "delay_trends")[0] == 0
    assert [
        name
        for name in BUILT_TABLES
        if built.read(name).inputFiles() != files_before[name]
    ] == ["delay_trends"]
    assert [
        Path(folder).parents[1].name for folder in command(built, "superseded")[1]
    ] == ["delay_trends"]
    with pytest.raises(ValueError, match="no such tables"):
        BuildOptions(only=["nonsense"])


def test_export_round_trips_and_overwrites_previous_export(
    spark, built, command, tmp_path
):
    assert command(built, "export", "--output", tmp_path) == command(
        built, "export", "--output", tmp_path
    )
    for name in EXPORT_TABLES:
        exported_df = Export(spark, str(tmp_path)).read(name)
        stored_df = built.read(name)
        assert (exported_df.dtypes, rows(exported_df)) == (
            stored_df.dtypes,
            rows(stored_df),
        )


def test_export_does_not_overwrite_unrelated_data(built, command, tmp_path):
    (tmp_path / "dim_date.parquet").write_text("someone's own")
    assert command(built, "export", "--output", tmp_path)[0] == 1
    assert [path.read_text() for path in tmp_path.iterdir()] == ["someone's own"]


def test_failed_publish_preserves_previous_extract(spark, built, tmp_path):
    extract = Extract(spark, str(tmp_path))
    tables = {name: built.read(name) for name in EXPORT_TABLES}
    extract.publish(tables, "first")
    summary_before = rows(extract.summary())
    empty_tables = {name: df.limit(0) for name, df in tables.items()}
    with pytest.raises(PySparkException):
        extract.publish(
            empty_tables
            | {"dim_airline": spark.range(1).filter("raise_error('lost') IS NULL")},
            "second",
        )
    assert (extract.provenance().source, rows(extract.summary())) == (
        "first",
        summary_before,
    )


def test_measures_are_exported(built, command, tmp_path):
    _, report = command(
        built,
        "measures",
        "--by",
        "year",
        "--where",
        "quarter = 1",
        "--subtotals",
        "--output",
        tmp_path,
    )
    assert report == [{"table_name": "measures", "row_count": 3, "column_count": 17}]


def test_extract_is_compressed_has_provenance_and_loads_without_warehouse(
    spark, built, warehouse, command, tmp_path
):
    output_dir = tmp_path / "public"
    _, provenance = command(built, "publish", "--output", output_dir)
    assert (output_dir / "provenance.txt").read_text().splitlines() == [
        "source=operational",
        f"flights={built.read('fact_flights').count()}",
        f"from={provenance['first_date']}",
        f"to={provenance['last_date']}",
    ]
    part_file = next((output_dir / "delay_trends.parquet").glob("part-*"))
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"

    extract = Extract(spark, str(output_dir))
    from_extract = load_dashboard_tables(warehouse, extract)
    from_warehouse = load_dashboard_tables(built, extract)
    assert all(
        rows(from_extract[name]) == rows(from_warehouse[name])
        for name in EXTRACT_TABLES
    )
    assert (
        from_extract["dim_airline"].inputFiles()
        != from_warehouse["dim_airline"].inputFiles()
    )

    payload = json.loads(
        (output_dir / "dashboard.json").read_text(encoding="utf-8"),
        parse_constant=pytest.fail,
    )
    assert list(payload) == [
        "meta",
        "kpis",
        "trends",
        "cancellations",
        "routes",
        "airports",
    ]
    kpis = [row.asDict() for row in built.read("operational_kpis").collect()]
    assert payload["kpis"] == sorted(
        kpis, key=lambda kpi: (-kpi["total_flights"], kpi["carrier_code"])
    )
    assert (
        payload["trends"][-1]["date_day"]
        == payload["meta"]["to"]
        == provenance["last_date"]
    )


@pytest.mark.parametrize(
    ("changes", "status", "stages"),
    [
        ({"distance_miles": 0.0, "cancelled": 2}, "BUILD_FAILED", 3),
        ({"dest": "ZZZ"}, "RECONCILE_FAILED", 4),
    ],
)
def test_daily_batch_stops_at_failed_stage_but_not_on_raw_validation_failures(
    warehouse, command, tmp_path, changes, status, stages
):
    write_operational_feed(tmp_path / "in", [flight(1), flight(2, **changes)])
    exit_code, report = command(warehouse, "run", "--input", tmp_path / "in")
    assert (
        exit_code,
        report["status"],
        len(report["stages"]),
        report["critical_failed"],
    ) == (1, status, stages, 1)
    assert (
        command(warehouse, "validate")[0],
        command(warehouse, "validate", "--strict")[0],
    ) == (0, 1)
    assert command(warehouse, "reconcile", "--input", tmp_path / "in")[0] == int(
        status == "RECONCILE_FAILED"
    )


def test_failed_ingest_stops_daily_batch(warehouse, command, tmp_path):
    exit_code, report = command(
        warehouse, "run", "--feed", "bts", "--input", tmp_path / "absent"
    )
    assert (
        exit_code == 1
        and "no CSV files" in report["error"]
        and not warehouse.table_names()
    )
    assert (
        json.loads(Path(warehouse.report_path("daily_run")).read_text())["status"]
        == "INGEST_FAILED"
    )


def test_incremental_backfills_match_full_load(spark, warehouse, command, tmp_path):
    def make_records(month, days, **overrides):
        return [
            make_bts_record(flightdate=f"2024-{month:02d}-{day:02d}", **overrides)
            for day in days
        ]

    batches = [
        {
            "01/data.csv": make_records(1, [5]),
            "03/data.csv": make_records(3, [1, 1]),
            "05/data.csv": make_records(4, [9], dest="OLD"),
        },
        {
            "02/data.csv": make_records(2, [10, 20], depdelay="40"),
            "05/data.csv": make_records(5, [2], reporting_airline="XB"),
        },
        {},
    ]
    for batch_index, batch_files in enumerate(batches):
        january_folders = [
            folder
            for folder in warehouse.table("fact_flights").folders()
            if folder.endswith("2024-01")
        ]
        for name, records in batch_files.items():
            write_csv(tmp_path / str(batch_index) / name, BTS.columns, records)
            write_csv(tmp_path / "all" / name, BTS.columns, records)
        assert (
            command(
                warehouse,
                "backfill",
                "--feed",
                "bts",
                "--input",
                tmp_path / str(batch_index),
            )[0]
            == 0
        )
        assert set(january_folders) <= set(warehouse.table("fact_flights").folders())

    full_load_warehouse = Warehouse(spark, str(tmp_path / "at once"))
    assert (
        command(
            full_load_warehouse, "run", "--feed", "bts", "--input", tmp_path / "all"
        )[0]
        == 0
    )
    for name in (*RAW_TABLES, *BUILT_TABLES):
        audit_columns = ("loaded_at", "source_file", "batch_id", "valid_from")
        assert rows(warehouse.read(name).drop(*audit_columns)) == rows(
            full_load_warehouse.read(name).drop(*audit_columns)
        ), name
    assert (
        command(
            full_load_warehouse, "backfill", "--feed", "bts", "--input", tmp_path / "1"
        )[0]
        == 1
    )


def test_updated_reason_lookup_applies_to_existing_flights_and_later_builds(
    warehouse, command, tmp_path
):
    cancelled_flights = [
        flight(n, cancelled=1, cancellation_code=code)
        for n, code in enumerate(["A", "D", "E", "e"])
    ]
    write_operational_feed(
        tmp_path / "in", [*cancelled_flights, flight(9, flight_date=date(2024, 9, 1))]
    )
    assert command(warehouse, "run", "--input", tmp_path / "in")[0] == 0
    reasons_path = tmp_path / "reasons.csv"
    reasons_path.write_text(
        "cancellation_code,cancellation_reason\nA,Crew\nE,Crew\n E ,Crew\n"
    )

    for changed_count in (3, 0):
        assert command(warehouse, "reasons", "--input", reasons_path) == (
            0,
            {"changed_flights": changed_count},
        )
        mart_rows = rows(
            warehouse.read("cancellations"), "cancellation_reason", "cancelled_flights"
        )
        assert mart_rows == [("Crew", 2), ("Unknown", 2)]
        assert (
            command(
                warehouse,
                "build",
                "--full-refresh",
                "--only",
                "stg_flights",
                "fact_flights",
            )[0]
            == 0
        )
    reasons_path.write_text("cancellation_code,cancellation_reason\nA,Crew\nA,Fog\n")
    assert command(warehouse, "reasons", "--input", reasons_path)[0] == 1
