"""Parse the BTS and Kaggle file feeds and map them to the raw flights schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flightloom import schemas
from flightloom.functions.dates import minutes_after_midnight, parse_date_strict
from flightloom.functions.expressions import column_map, literal, aliased_columns
from flightloom.functions.flights import CAUSE_COLUMNS
from flightloom.functions.numbers import is_plain_decimal, parse_rounded_int
from flightloom.functions.text import base_name, null_if_blank
from flightloom.sources.flight_ids import candidate_id_expr

# Natural key of a scheduled flight, independent of the source feed.
SCHEDULE_KEY = (
    "flight_date",
    "carrier_code",
    "flight_number",
    "origin",
    "scheduled_departure_min",
)


@dataclass(frozen=True)
class FileFeed:
    """Defines how a feed's string records, each with a `file_path`, map to the raw flights table.

    `mapping` provides a SQL expression for every raw flight column except the ID, which is hashed from the
    `identity` columns. The `integer_columns` are rounded before the mapping is applied. `place_columns` are the
    feed's city and state columns, used to derive airports.
    """

    name: str
    columns: Sequence[str]
    required: Sequence[str]
    date_column: str
    integer_columns: Sequence[str]
    mapping: Mapping[str, str]
    identity: Sequence[str]
    place_columns: Sequence[str] = ()

    @property
    def number_columns(self) -> tuple[str, ...]:
        """Names of all numeric source columns."""
        return (*self.integer_columns, "distance")

    @property
    def source_file(self) -> str:
        """SQL expression for the stored `source_file` value: `<feed name>/<file base name>`."""
        return f"concat({literal(self.name + '/')}, {base_name('file_path')})"

    @property
    def is_parsable(self) -> str:
        """SQL predicate checking that the date is valid and each numeric field is empty or a plain decimal."""
        is_valid_number = f"coalesce(field = '' OR {is_plain_decimal('field')}, true)"
        numbers = f"array({', '.join(self.number_columns)})"
        return f"{parse_date_strict(self.date_column)} IS NOT NULL AND forall({numbers}, field -> {is_valid_number})"

    def parsable(self, records_df: DataFrame) -> DataFrame:
        """Filter to parsable records and replace empty strings with null, without casting any columns."""
        nullif_exprs = {column: f"nullif({column}, '')" for column in self.columns}
        return records_df.filter(self.is_parsable).select(
            *aliased_columns(**nullif_exprs), "file_path"
        )

    def flights(
        self,
        records_df: DataFrame,
        with_places: bool = False,
        source_file: str | None = None,
    ) -> DataFrame:
        """Map each parsable record to a raw flight with a candidate ID and `source_file`, keeping duplicates.

        IDs are final only after `flight_ids.resolve_id_collisions`. `source_file` overrides the default expression.
        """
        location_columns = self.place_columns if with_places else ()
        # A single transform, rather than one expression per column, keeps the generated code small enough to compile.
        integers_expr = f"transform(array({', '.join(self.integer_columns)}), field -> {parse_rounded_int('field')})"
        return (
            self.parsable(records_df)
            .selectExpr("*", f"{integers_expr} AS integers")
            .withColumns(
                column_map(
                    **{
                        column: f"get(integers, {i})"
                        for i, column in enumerate(self.integer_columns)
                    }
                )
            )
            .select(
                *aliased_columns(
                    **self.mapping, source_file=source_file or self.source_file
                ),
                *location_columns,
            )
            .selectExpr(f"{candidate_id_expr(self.identity)} AS flight_id", "*")
            .selectExpr(*schemas.FLIGHTS, "source_file", *location_columns)
        )


# Maps each delay cause column to its BTS source field.
_BTS_CAUSES = {
    "carrier_delay_min": "carrierdelay",
    "weather_delay_min": "weatherdelay",
    "nas_delay_min": "nasdelay",
    "security_delay_min": "securitydelay",
    "late_aircraft_delay_min": "lateaircraftdelay",
}

_COMMON_MAPPING = {
    "origin": "origin",
    "dest": "dest",
    "distance_miles": "try_cast(distance AS double)",
    "cancelled": "cancelled",
    "diverted": "diverted",
}

BTS = FileFeed(
    name="bts",
    columns=schemas.BTS_COLUMNS,
    required=(
        "flightdate",
        "reporting_airline",
        "flight_number_reporting_airline",
        "origin",
        "dest",
        "crsdeptime",
        "distance",
        "cancelled",
        "diverted",
    ),
    date_column="flightdate",
    integer_columns=(
        "flight_number_reporting_airline",
        "crsdeptime",
        "crselapsedtime",
        "depdelay",
        "arrdelay",
        "cancelled",
        "diverted",
        *_BTS_CAUSES.values(),
    ),
    mapping={
        **_COMMON_MAPPING,
        "flight_date": "try_cast(flightdate AS date)",
        "carrier_code": "reporting_airline",
        "flight_number": "flight_number_reporting_airline",
        "tail_number": null_if_blank("tail_number"),
        "scheduled_departure_min": minutes_after_midnight("crsdeptime"),
        "scheduled_air_time_min": "crselapsedtime",
        "dep_delay_min": "depdelay",
        "arr_delay_min": "arrdelay",
        "cancellation_code": "coalesce(trim(cancellationcode), '')",
        **{column: f"coalesce({field}, 0)" for column, field in _BTS_CAUSES.items()},
    },
    identity=(*SCHEDULE_KEY, "tail_number"),
    place_columns=("origincityname", "originstate", "destcityname", "deststate"),
)

KAGGLE = FileFeed(
    name="kaggle",
    columns=schemas.KAGGLE_COLUMNS,
    required=tuple(
        column
        for column in schemas.KAGGLE_COLUMNS
        if column not in ("dep_delay", "arr_delay")
    ),
    date_column="fl_date",
    integer_columns=(
        "op_carrier_fl_num",
        "crs_dep_time",
        "dep_delay",
        "arr_delay",
        "cancelled",
        "diverted",
    ),
    mapping={
        **_COMMON_MAPPING,
        "flight_date": "try_cast(fl_date AS date)",
        "carrier_code": "op_carrier",
        "flight_number": "op_carrier_fl_num",
        "tail_number": "string(NULL)",
        "scheduled_departure_min": minutes_after_midnight("crs_dep_time"),
        "scheduled_air_time_min": "int(NULL)",
        "dep_delay_min": "dep_delay",
        "arr_delay_min": "arr_delay",
        "cancellation_code": "''",
        **dict.fromkeys(CAUSE_COLUMNS.values(), "0"),
    },
    identity=SCHEDULE_KEY,
)

FILE_FEEDS = {feed.name: feed for feed in (BTS, KAGGLE)}
