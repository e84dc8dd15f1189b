"""Daily batch job that ingests a feed's files, then builds, tests and reconciles the warehouse."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import datetime

from flightloom.jobs.build import BuildOptions, build
from flightloom.jobs.ingest import MasterData, ingest, reread_sources
from flightloom.quality.reconciliation import (
    SOURCE_KEYS,
    ReconciliationReport,
    reconcile,
)
from flightloom.quality.validation import SUITES, ValidationReport, validate
from flightloom.session import utc_now
from flightloom.sources.tables import RAW_TABLES
from flightloom.storage import files
from flightloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

SUCCESS = "SUCCESS"


@dataclass(frozen=True)
class StageResult:
    """The status and duration of one pipeline stage."""

    name: str
    status: str
    seconds: float


@dataclass
class DailyRun:
    """A run's stage results so far, and the number of critical raw-layer checks that failed."""

    stages: list[StageResult] = field(default_factory=list)
    critical_failed: int = 0

    @property
    def status(self) -> str:
        """SUCCESS, or a status naming the first failed stage, such as BUILD_FAILED."""
        return next(
            (
                f"{stage.name.upper()}_FAILED"
                for stage in self.stages
                if stage.status != "OK"
            ),
            SUCCESS,
        )

    def perform(self, name: str, stage_fn: Callable[[], bool]) -> bool:
        """Run a stage and record its status and duration. Exceptions are recorded as failures and propagated."""
        start_time, succeeded = time.monotonic(), False
        try:
            succeeded = stage_fn()
        finally:
            stage = StageResult(
                name,
                "OK" if succeeded else "FAIL",
                round(time.monotonic() - start_time, 3),
            )
            logger.info("%s: %s after %.1f s", stage.name, stage.status, stage.seconds)
            self.stages.append(stage)
        return succeeded


def validate_warehouse(warehouse: Warehouse, feed: str) -> ValidationReport:
    """Run the feed's validation suite on the stored raw tables."""
    raw_tables = {name: warehouse.read(name) for name in RAW_TABLES}
    return validate(
        warehouse.spark, raw_tables, SUITES[feed], warehouse.report_path("validation")
    )


def reconcile_warehouse(
    warehouse: Warehouse, feed: str, input_path: str
) -> ReconciliationReport:
    """Reconcile the feed's source rows against the raw tables and any existing staging tables."""
    staging_tables = [
        f"stg_{source}"
        for source in SOURCE_KEYS
        if warehouse.table(f"stg_{source}").exists()
    ]
    tables = {name: warehouse.read(name) for name in (*RAW_TABLES, *staging_tables)}
    sources = reread_sources(warehouse, feed, input_path)
    return reconcile(
        warehouse.spark, sources, tables, warehouse.report_path("reconciliation")
    )


def run_daily_batch(
    warehouse: Warehouse,
    feed: str,
    input_path: str,
    master_data: MasterData | None = None,
    run_time: datetime | None = None,
) -> DailyRun:
    """Ingest, validate, build and reconcile, stopping at the first stage that fails.

    Data quality issues in the raw layer are reported but never fail the run, because staging cleans them up.
    """
    run, run_time = DailyRun(), run_time or utc_now()

    def monitor_raw_layer() -> bool:
        run.critical_failed = validate_warehouse(warehouse, feed).summary[
            "critical_failed"
        ]
        return True

    stages = {
        "ingest": lambda: ingest(
            warehouse, feed, input_path, run_time, master_data
        ).succeeded,
        "validate": monitor_raw_layer,
        "build": lambda: build(warehouse, BuildOptions(feed, clock=run_time)).succeeded,
        "reconcile": lambda: reconcile_warehouse(warehouse, feed, input_path).passed,
    }
    try:
        for name, stage_fn in stages.items():
            if not run.perform(name, stage_fn):
                break
    finally:
        report = {
            "feed": feed,
            "started_at": run_time,
            "status": run.status,
            **asdict(run),
        }
        files.write_json(warehouse.spark, warehouse.report_path("daily_run"), report)
    return run
