"""Tests for atomic table writes, merges that rewrite only affected partitions, and shared scratch storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from flightloom.session import run_concurrently
from flightloom.storage import scratch
from flightloom.storage.commits import CommitLog
from flightloom.storage.table import DAY, Table
from tests.support import make_df, rows

SCHEMA = "id int, day date, note string"
JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 10)
MARCH = date(2024, 3, 5)
EXISTING_ROWS = [(1, JANUARY, "a"), (2, FEBRUARY, "b"), (3, MARCH, "c")]


@pytest.fixture
def dated(spark, tmp_path):
    table = Table(spark, str(tmp_path / "data" / "my table"), "day")
    table.replace(make_df(spark, SCHEMA, EXISTING_ROWS), {"feed": "one"})
    return table


@pytest.mark.parametrize("max_keys", [10, 0], ids=["broadcast", "shuffled"])
def test_upsert_moves_row_without_rewriting_other_partitions(
    spark, dated, monkeypatch, max_keys
):
    monkeypatch.setattr("flightloom.storage.table.MAX_BROADCAST_KEYS", max_keys)
    unaffected_files = {
        path for path in dated.read().inputFiles() if "2024-01" not in path
    }
    dated.upsert(make_df(spark, SCHEMA, [(1, MARCH, "moved"), (4, MARCH, "new")]), "id")
    assert rows(dated.read()) == [
        (1, MARCH, "moved"),
        *EXISTING_ROWS[1:],
        (4, MARCH, "new"),
    ]
    assert unaffected_files < set(dated.read().inputFiles())
    assert [Path(folder).name for folder in dated.superseded_folders()] == [
        "period=2024-01"
    ]
    assert dated.properties() == {"feed": "one"}


def test_failed_write_preserves_previous_version(spark, dated):
    failing_df = spark.range(100).selectExpr(
        "int(id)",
        "DATE '2025-01-01' AS day",
        "if(id = 99, raise_error('lost'), 'x') AS note",
    )
    with pytest.raises(PySparkException):
        dated.replace(failing_df, {"feed": "two"})
    assert (rows(dated.read()), dated.newest_date(), dated.properties()) == (
        EXISTING_ROWS,
        MARCH,
        {"feed": "one"},
    )


def test_table_supports_switch_to_daily_partitions_and_prunes_on_read(spark, dated):
    dated.grain = DAY
    dated.append(
        make_df(spark, SCHEMA, [(4, date(2024, 3, 6), "d"), (5, date(2024, 3, 1), "e")])
    )
    recent_df = dated.read(since=MARCH)
    assert rows(recent_df, "id") == [(3,), (4,)]
    assert sorted(Path(path).parent.name for path in recent_df.inputFiles()) == [
        "period=2024-03",
        "period=2024-03-06",
    ]
    assert dated.newest_date() == date(2024, 3, 6)

    dated.upsert(make_df(spark, SCHEMA, [(3, JANUARY, "c"), (4, JANUARY, "d")]), "id")
    assert (dated.newest_date(), dated.read().count()) == (date(2024, 3, 1), 5)


def test_appends_are_compacted_to_limit_folder_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("flightloom.storage.table.MERGE_WIDTH", 3)
    table = Table(spark, str(tmp_path))
    folder_counts = []
    for n in range(10):
        table.append(spark.range(n, n + 1))
        folder_counts.append(len(table.folders()))
    assert rows(table.read()) == list(zip(range(10))) and folder_counts == [
        1,
        2,
        1,
        2,
        3,
        2,
        3,
        4,
        1,
        2,
    ]


def test_replace_days_overwrites_given_dates_and_preserves_null_dates(spark, dated):
    dated.append(make_df(spark, SCHEMA, [(4, date(2024, 3, 6), "d"), (5, None, "e")]))
    dated.replace_days(make_df(spark, SCHEMA, [(6, MARCH, "f")]), [JANUARY, MARCH])
    assert rows(dated.read(), "id") == [(2,), (4,), (5,), (6,)]
    assert rows(dated.read_days([FEBRUARY, MARCH]), "id") == [(2,), (6,)]


def test_empty_table_preserves_schema_and_accepts_upserts(spark, dated):
    dated.replace(make_df(spark, SCHEMA, []))
    assert (dated.read().columns, dated.read().count(), dated.newest_date()) == (
        ["id", "day", "note"],
        0,
        None,
    )
    dated.upsert(make_df(spark, SCHEMA, EXISTING_ROWS), "id")
    assert rows(dated.read()) == EXISTING_ROWS


def test_append_rejects_schema_mismatch(spark, dated):
    with pytest.raises(ValueError, match="holds"):
        dated.append(make_df(spark, "id bigint, day date, note string", EXISTING_ROWS))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "nothing")).read()


def test_commit_log_returns_latest_commit(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for version in range(1, 20):
        log.publish({"n": version}, log.latest())
        assert (log.latest().number, log.latest().content) == (version, {"n": version})


def test_commit_log_rejects_conflicting_commit(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    base_commit = log.latest()
    log.publish({"writer": 1}, base_commit)
    with pytest.raises(FileExistsError):
        log.publish({"writer": 2}, base_commit)
    assert log.latest().content == {"writer": 1}


def test_scratch_space_uses_checkpoint_dir(spark):
    scratch_root = scratch.get_scratch_root(spark).removeprefix("file:")
    assert all(
        scratch_root in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_space_cleans_up_only_its_own_files(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.scratch_space(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3)).inputFiles()
        )
    assert not any(Path(path.removeprefix("file:")).exists() for path in scoped_files)
    assert existing_df.count() == scratch.materialize(spark.range(3)).count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)
