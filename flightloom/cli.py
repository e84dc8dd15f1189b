"""The command line. Each command runs one job, prints its outcome as JSON, and exits with 1 if the job failed."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timezone
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flightloom.jobs import daily, incremental, score
from flightloom.jobs.backfill import merge_delivery
from flightloom.jobs.build import BUILT_TABLES, BuildOptions, BuildResult, build
from flightloom.jobs.ingest import FEEDS, MasterData, ingest
from flightloom.jobs.payload import write_payload
from flightloom.jobs.publish import EXPORT_TABLES, EXTRACT_TABLES, Export, Extract
from flightloom.jobs.reasons import update_cancellation_reasons
from flightloom.jobs.train import NotEnoughData, train
from flightloom.ml.monitoring import ALERT_SHARE
from flightloom.ml.splits import DEFAULT_SPLITS
from flightloom.ml.store import BOOSTED, LOGISTIC, ModelStore
from flightloom.models import measures
from flightloom.quality.freshness import FRESHNESS_RULES, check_freshness
from flightloom.quality.integrity import check_warehouse
from flightloom.quality.profile import profile_delivery
from flightloom.session import get_session, utc_now
from flightloom.sources.csv_tree import CsvTree, DeliveryError
from flightloom.sources.feeds import FILE_FEEDS
from flightloom.sources.operational import OPERATIONAL
from flightloom.sources.tables import read_table
from flightloom.storage import files
from flightloom.storage.scratch import scratch_space
from flightloom.storage.table import DAY, MONTH
from flightloom.storage.warehouse import Warehouse
from flightloom.streaming.batches import stream_table
from flightloom.streaming.flights import start_daily_summary, start_fact_upsert
from flightloom.streaming.ingest import start_feed_ingest
from flightloom.streaming.monitor import start_quality_monitor
from flightloom.streaming.requests import start_request_scoring

PUBLICATION_STREAM_STARTERS = {
    "fact": start_fact_upsert,
    "summary": start_daily_summary,
    "defects": start_quality_monitor,
}


class CommandResult(NamedTuple):
    """A command's report and success flag."""

    report: Any
    succeeded: bool = True


def _run(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Run the daily batch: ingest, validate, build, test and reconcile."""
    master_data = MasterData.read(warehouse.spark, args.master_data)
    run = daily.run_daily_batch(
        warehouse, args.feed, args.input, master_data, args.clock
    )
    return CommandResult(
        {"status": run.status, **asdict(run)}, run.status == daily.SUCCESS
    )


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Land a feed's files as the raw tables."""
    result = ingest(
        warehouse,
        args.feed,
        args.input,
        args.clock,
        MasterData.read(warehouse.spark, args.master_data),
    )
    return CommandResult(asdict(result), result.succeeded)


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Merge new, late or re-sent files of a file feed into the warehouse, however old their flights are."""
    if args.feed not in FILE_FEEDS:
        raise DeliveryError(
            f"only the feeds {' and '.join(FILE_FEEDS)} come as separate files"
        )
    master_data = MasterData.read(warehouse.spark, args.master_data)
    ingest_result, build_result = merge_delivery(
        warehouse, FILE_FEEDS[args.feed], args.input, args.clock, master_data
    )
    return CommandResult(
        asdict(ingest_result) | _build_report(build_result),
        ingest_result.succeeded and build_result.succeeded,
    )


def _update_reasons(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Store a CSV list of cancellation reasons, and carry it through to the stored flights and their mart."""
    return CommandResult(
        {"changed_flights": update_cancellation_reasons(warehouse, args.input).count()}
    )


def _validate(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Check the raw tables against their feed's expectations."""
    report = daily.validate_warehouse(warehouse, args.feed)
    return CommandResult(report.summary, not report.blocks(args.strict))


def _build(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Build and test the staging tables, star schema, marts and features."""
    result = build(
        warehouse,
        BuildOptions(
            args.feed, args.only, args.full_refresh, args.lookback_days, args.clock
        ),
    )
    return CommandResult(_build_report(result), result.succeeded)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Bring just the fact, the daily trends and the daily summary up to date."""
    raw_flights = warehouse.read("raw_flights")
    airports = warehouse.read("raw_airports")
    result = incremental.refresh_flights(
        warehouse, args.feed, raw_flights, airports, args.lookback_days
    )
    return CommandResult(result._asdict())


def _test(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Run the model tests and assertions on the stored tables."""
    results = check_warehouse(warehouse, args.only)
    failed_tests = [asdict(result) for result in results if not result.success]
    return CommandResult(
        {"tests": len(results), "failed_tests": failed_tests}, not failed_tests
    )


def _reconcile(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Account for every row from the source files to staging."""
    result = daily.reconcile_warehouse(warehouse, args.feed, args.input)
    return CommandResult(list(map(asdict, result.accounts)), result.passed)


def _check_freshness(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Report whether the raw loads and the feature table are recent enough."""
    tables = {
        name: warehouse.read(name)
        for name in FRESHNESS_RULES
        if warehouse.table(name).exists()
    }
    if not tables:
        raise FileNotFoundError(f"nothing has been loaded into {warehouse.path}")
    report = _collect_records(check_freshness(tables, args.clock))
    return CommandResult(report, all(record["status"] != "error" for record in report))


def _profile(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Profile the regulator's files before loading them."""
    profile_delivery(CsvTree.open(warehouse.spark, args.input), warehouse)
    return CommandResult(
        files.read_json(warehouse.spark, warehouse.report_path("profile"))
    )


def _export_measures(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Evaluate the BI measures for any grouping and filter, and export them as Parquet."""
    flights = measures.join_dimensions(
        *map(warehouse.read, ("fact_flights", "dim_airline", "dim_airport"))
    )
    export = Export(warehouse.spark, args.output)
    export.write(
        {
            "measures": measures.compute_measures(
                flights, args.by, args.where, args.subtotals
            )
        }
    )
    return CommandResult(_collect_records(export.contents(["measures"])))


def _export(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Export the star schema and the marts as plain Parquet."""
    export = Export(warehouse.spark, args.output)
    export.write({name: warehouse.read(name) for name in EXPORT_TABLES})
    return CommandResult(_collect_records(export.contents(EXPORT_TABLES)))


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Publish the small extract, and the dashboard's JSON document beside it."""
    extract = Extract(warehouse.spark, args.output)
    source = warehouse.table("fact_flights").properties().get("feed", "")
    extract.publish(
        {name: warehouse.read(name) for name in ("fact_flights", *EXTRACT_TABLES)},
        source,
    )
    write_payload(extract, files.join(args.output, "dashboard.json"))
    return CommandResult(asdict(extract.provenance()))


def _train(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Train delay models on the stored feature table and publish them."""
    splits = {name: tuple(getattr(args, name)) for name in DEFAULT_SPLITS}
    for name in args.model:
        train(
            name,
            warehouse.read("flight_features"),
            _get_model_store(warehouse),
            splits,
            args.clock,
        )
    return CommandResult(_collect_records(_get_model_store(warehouse).metrics()))


def _score(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Score the latest day's flights; fails if too many are high risk."""
    run = score.run_daily_scoring(
        warehouse, _get_model_store(warehouse), args.clock, args.alert_share
    )
    return CommandResult(asdict(run), not run.is_alert)


def _forecast(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Rate the planned flights in a Parquet schedule, each from what was loaded by the morning before it."""
    input_dfs = map(warehouse.read, ("raw_flights", "raw_airports", "dim_airline"))
    scored = score.score_schedule(
        warehouse,
        _get_model_store(warehouse),
        warehouse.spark.read.parquet(args.input),
        *input_dfs,
    )
    return CommandResult(
        _collect_records(
            scored.selectExpr(
                "count(*) AS flights", "count_if(is_high_risk) AS high_risk_flights"
            )
        )[0]
    )


def _score_risk_requests(
    warehouse: Warehouse, args: argparse.Namespace
) -> CommandResult:
    """Answer the delay-risk requests in the input folder's risk_requests.parquet."""
    requests = read_table(warehouse.spark, args.input, "risk_requests")
    rejected = score.score_request_table(
        requests, _get_model_store(warehouse), warehouse.table(score.ANSWERS_TABLE)
    )
    return CommandResult({"rejected": rejected})


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """Process the files that appear in the input folder, continuing from the stream's checkpoint."""
    if args.job in FILE_FEEDS:
        master_data = MasterData.read(warehouse.spark, args.master_data)
        query = start_feed_ingest(
            warehouse, FILE_FEEDS[args.job], args.input, master_data, args.every
        )
    elif args.job in PUBLICATION_STREAM_STARTERS:
        publications = stream_table(warehouse.spark, args.input, "raw_flights")
        query = PUBLICATION_STREAM_STARTERS[args.job](
            publications, warehouse.read("raw_airports"), warehouse, args.every
        )
    else:
        requests = stream_table(warehouse.spark, args.input, "risk_requests")
        query = start_request_scoring(
            requests, _get_model_store(warehouse), warehouse, args.every
        )
    query.awaitTermination()
    return CommandResult({"stream": args.job, "id": query.id})


def _list_superseded(warehouse: Warehouse, args: argparse.Namespace) -> CommandResult:
    """List the data folders that no table uses any more, for a retention policy to expire."""
    tables = map(warehouse.table, warehouse.table_names())
    return CommandResult(
        [folder for table in tables for folder in table.superseded_folders()]
    )


def _build_report(result: BuildResult) -> dict[str, Any]:
    failed_tests = list(map(asdict, result.failures))
    return {
        "mode": result.mode,
        "ignored_flights": result.ignored_flights,
        "failed_tests": failed_tests,
    }


def _get_model_store(warehouse: Warehouse) -> ModelStore:
    return ModelStore(warehouse.spark, files.join(warehouse.path, "models"))


def _collect_records(df: DataFrame) -> list[dict[str, Any]]:
    return [row.asDict() for row in df.collect()]


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


OPTIONS: dict[str, dict[str, Any]] = {
    "--warehouse": {
        "required": True,
        "help": "folder of the tables, reports and models",
    },
    "--grain": {
        "choices": (MONTH, DAY),
        "help": "how flight tables are partitioned when written (default: month)",
    },
    "--input": {"required": True, "help": "the delivered file or folder"},
    "--output": {"required": True, "help": "folder to write to"},
    "--feed": {
        "choices": FEEDS,
        "default": OPERATIONAL,
        "help": "the feed that the data comes from",
    },
    "--master-data": {
        "help": "folder with airport_master.parquet and carrier_master.parquet"
    },
    "--clock": {
        "type": _parse_utc_timestamp,
        "help": "the run's time in ISO form, UTC unless it has a zone (default: now)",
    },
    "--strict": {"action": "store_true", "help": "fail if a critical check does"},
    "--only": {
        "nargs": "+",
        "choices": BUILT_TABLES,
        "metavar": "TABLE",
        "help": "just these tables",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the incremental tables",
    },
    "--lookback-days": {
        "type": int,
        "default": incremental.LOOKBACK_DAYS,
        "help": "how far back changes are merged",
    },
    "--by": {
        "nargs": "*",
        "default": [],
        "metavar": "COLUMN",
        "help": "columns to group by",
    },
    "--where": {"default": "true", "help": "SQL condition on the flights"},
    "--subtotals": {
        "action": "store_true",
        "help": "also group by every subset of the columns",
    },
    "--model": {
        "nargs": "+",
        "choices": (LOGISTIC, BOOSTED),
        "default": (LOGISTIC, BOOSTED),
        "help": "what to train",
    },
    "--alert-share": {
        "type": float,
        "default": ALERT_SHARE,
        "help": "alert above this share of high-risk flights",
    },
    "--every": {
        "help": "run a batch at this interval, such as '5 minutes' (default: catch up and stop)"
    },
    "job": {
        "choices": (*FILE_FEEDS, *PUBLICATION_STREAM_STARTERS, "requests"),
        "help": "the stream to run",
    },
    **{
        f"--{name}": {
            "nargs": 2,
            "type": date.fromisoformat,
            "default": date_range,
            "metavar": ("FIRST", "LAST"),
        }
        for name, date_range in DEFAULT_SPLITS.items()
    },
}

COMMANDS: dict[
    str, tuple[Callable[[Warehouse, argparse.Namespace], CommandResult], Sequence[str]]
] = {
    "run": (_run, ["--feed", "--input", "--master-data", "--clock"]),
    "ingest": (_ingest, ["--feed", "--input", "--master-data", "--clock"]),
    "backfill": (_backfill, ["--feed", "--input", "--master-data", "--clock"]),
    "reasons": (_update_reasons, ["--input"]),
    "validate": (_validate, ["--feed", "--strict"]),
    "build": (
        _build,
        ["--feed", "--only", "--full-refresh", "--lookback-days", "--clock"],
    ),
    "refresh": (_refresh, ["--feed", "--lookback-days"]),
    "test": (_test, ["--only"]),
    "reconcile": (_reconcile, ["--feed", "--input"]),
    "freshness": (_check_freshness, ["--clock"]),
    "profile": (_profile, ["--input"]),
    "measures": (_export_measures, ["--by", "--where", "--subtotals", "--output"]),
    "export": (_export, ["--output"]),
    "publish": (_publish, ["--output"]),
    "train": (_train, ["--model", "--train", "--val", "--test", "--clock"]),
    "score": (_score, ["--alert-share", "--clock"]),
    "forecast": (_forecast, ["--input"]),
    "answer": (_score_risk_requests, ["--input"]),
    "stream": (_stream, ["job", "--input", "--master-data", "--every"]),
    "superseded": (_list_superseded, []),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flightloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in ("--warehouse", "--grain", *options):
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(handler=handler, clock=utc_now())
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, clean up its scratch data and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flightloom").setLevel(logging.INFO)
    session = spark or get_session()
    try:
        with scratch_space(session):
            result = args.handler(Warehouse(session, args.warehouse, args.grain), args)
    except (DeliveryError, NotEnoughData, FileNotFoundError, FileExistsError) as exc:
        result = CommandResult({"error": str(exc)}, succeeded=False)
    print(json.dumps(result.report, indent=2, default=lambda value: value.isoformat()))
    return 0 if result.succeeded else 1
