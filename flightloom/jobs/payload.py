"""Build the ordered JSON payload for the static dashboard from the published extract."""

from __future__ import annotations

import json
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flightloom.functions.expressions import literal, aliased_columns
from flightloom.jobs.publish import Extract
from flightloom.models.marts import TREND_CALENDAR
from flightloom.operators.ordered import with_running_totals
from flightloom.session import map_concurrently, create_report_dataframe
from flightloom.storage import files
from flightloom.storage.scratch import new_scratch_path


class Section(NamedTuple):
    """A JSON array in the payload, sorted by its `volume` column descending, then by its `key`."""

    name: str
    key: str
    volume: str = "0"


SECTIONS = (
    Section("kpis", "carrier_code", "total_flights"),
    Section("trends", "date_day"),
    Section("cancellations", "cancellation_reason", "cancelled_flights"),
    Section("routes", "route", "total_flights"),
    Section("airports", "airport_code"),
)


def write_payload(extract: Extract, path: str) -> None:
    """Write the payload as one UTF-8 file by rendering and sorting lines in Spark and concatenating the part files."""
    spark = extract.spark
    elements_df = reduce(
        DataFrame.union, map(_serialize_rows, SECTIONS, _build_section_dfs(extract))
    )
    lines_df = with_running_totals(
        elements_df, ["section"], ["smallness", "key", "json"], ["items"]
    ).selectExpr(
        "section",
        "running_items AS line_no",
        "if(running_items < total_items, concat(json, ','), json) AS text",
    )
    parts_dir = new_scratch_path(spark, "payload")
    lines_df.union(_build_json_envelope(extract)).orderBy("section", "line_no").select(
        "text"
    ).write.text(parts_dir, compression="none")
    files.concatenate(
        spark,
        (files.join(parts_dir, name) for name in files.list_names(spark, parts_dir)),
        path,
    )


def read_payload(spark: SparkSession, path: str) -> DataFrame:
    """Parse the payload as a single JSON document, returning one row per array element and one for `meta`."""
    array_fields = ", ".join(f"{section.name} array<string>" for section in SECTIONS)
    stack_args = ", ".join(
        f"{literal(section.name)}, {literal(section.key)}, {section.name}"
        for section in SECTIONS
    )
    payload_df = spark.read.schema(f"meta string, {array_fields}").json(
        path, multiLine=True, mode="FAILFAST"
    )
    return (
        payload_df.selectExpr(
            f"stack({len(SECTIONS) + 1}, 'meta', 'to', array(meta), {stack_args}) AS (section, key, items)"
        )
        .selectExpr("section", "key", "posexplode(items) AS (position, item_json)")
        .selectExpr("*", "from_json(item_json, 'map<string, string>') AS item")
        .selectExpr(
            "section",
            "position + 1 AS item_no",
            "item[key] AS item_key",
            "bigint(coalesce(item['total_flights'], item['cancelled_flights'], item['flights'])) AS flights",
            "item_json",
        )
    )


def _build_section_dfs(extract: Extract) -> list[DataFrame]:
    """Return one DataFrame per section, in `SECTIONS` order."""
    table_names = (
        "operational_kpis",
        "delay_trends",
        "cancellations",
        "route_performance",
        "dim_airport",
    )
    kpis_df, trends_df, cancellations_df, routes_df, airports_df = map_concurrently(
        extract.spark, extract.read, table_names
    )
    return [
        kpis_df,
        trends_df.drop(*TREND_CALENDAR),
        cancellations_df.groupBy("cancellation_reason").agg(
            *aliased_columns(cancelled_flights="sum(cancelled_flights)")
        ),
        routes_df,
        airports_df.select("airport_code", "city", "state", "region", "is_major_hub"),
    ]


def _serialize_rows(section: Section, rows: DataFrame) -> DataFrame:
    """Serialize rows as JSON objects with explicit nulls. JSON has no NaN or infinity, so those become null too."""
    field_exprs = ", ".join(
        (
            f"if(abs({name}) < double('inf'), {name}, NULL) AS {name}"
            if dtype == "double"
            else name
        )
        for name, dtype in rows.dtypes
    )
    return rows.selectExpr(
        f"{SECTIONS.index(section)} AS section",
        f"-bigint({section.volume}) AS smallness",
        f"string({section.key}) AS key",
        f"to_json(struct({field_exprs}), map('ignoreNullFields', 'false')) AS json",
        "1 AS items",
    )


def _build_json_envelope(extract: Extract) -> DataFrame:
    """Build the JSON lines that go before, between and after the section arrays, including `meta`."""
    provenance = extract.provenance()
    meta = {
        "source": provenance.source,
        "flights": provenance.flights,
        "from": provenance.first_date,
        "to": provenance.last_date,
    }
    prefixes = [
        '{"meta":' + json.dumps(meta, default=str, ensure_ascii=False),
        *("]" for _ in SECTIONS),
    ]
    suffixes = [*(f',"{section.name}":[' for section in SECTIONS), "}"]
    lines = (
        {"section": index, "line_no": 0, "text": prefix + suffix}
        for index, (prefix, suffix) in enumerate(zip(prefixes, suffixes))
    )
    return create_report_dataframe(
        extract.spark, lines, "section int, line_no bigint, text string"
    )
