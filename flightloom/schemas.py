"""Explicit schemas for all input tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

LOAD_COLUMNS: Schema = {
    "loaded_at": "timestamp_ntz",
    "source_file": "string",
    "batch_id": "string",
}

FLIGHTS: Schema = {
    "flight_id": "bigint",
    "flight_date": "date",
    "carrier_code": "string",
    "flight_number": "int",
    "tail_number": "string",
    "origin": "string",
    "dest": "string",
    "scheduled_departure_min": "int",
    "distance_miles": "double",
    "scheduled_air_time_min": "int",
    "dep_delay_min": "int",
    "arr_delay_min": "int",
    "cancelled": "int",
    "cancellation_code": "string",
    "diverted": "int",
    "carrier_delay_min": "int",
    "weather_delay_min": "int",
    "nas_delay_min": "int",
    "security_delay_min": "int",
    "late_aircraft_delay_min": "int",
}

AIRPORTS: Schema = {
    "airport_code": "string",
    "airport_name": "string",
    "city": "string",
    "state": "string",
    "latitude": "double",
    "longitude": "double",
    "tz_offset": "int",
    "hub_weight": "int",
}

CARRIERS: Schema = {
    "carrier_code": "string",
    "carrier_name": "string",
    "is_low_cost": "boolean",
    "fleet_size": "int",
    "founded_year": "int",
}

WEATHER: Schema = {
    "weather_date": "date",
    "airport_code": "string",
    "temperature_f": "double",
    "precipitation_in": "double",
    "wind_speed_mph": "double",
    "visibility_mi": "double",
    "conditions": "string",
    "is_severe": "int",
}

# The 23 columns selected from the monthly Bureau of Transportation Statistics (BTS) on-time files.
BTS_COLUMNS = (
    "flightdate",
    "reporting_airline",
    "flight_number_reporting_airline",
    "tail_number",
    "origin",
    "origincityname",
    "originstate",
    "dest",
    "destcityname",
    "deststate",
    "crsdeptime",
    "crselapsedtime",
    "depdelay",
    "arrdelay",
    "cancelled",
    "cancellationcode",
    "diverted",
    "distance",
    "carrierdelay",
    "weatherdelay",
    "nasdelay",
    "securitydelay",
    "lateaircraftdelay",
)

# The 11 columns selected from the yearly files of the public Kaggle dataset.
KAGGLE_COLUMNS = (
    "fl_date",
    "op_carrier",
    "op_carrier_fl_num",
    "origin",
    "dest",
    "crs_dep_time",
    "dep_delay",
    "arr_delay",
    "cancelled",
    "diverted",
    "distance",
)

TABLES: Mapping[str, Schema] = {
    "raw_flights": {**FLIGHTS, **LOAD_COLUMNS},
    "raw_airports": {**AIRPORTS, **LOAD_COLUMNS},
    "raw_carriers": {**CARRIERS, **LOAD_COLUMNS},
    "raw_weather": {**WEATHER, **LOAD_COLUMNS},
    "carrier_loads": {**CARRIERS, **LOAD_COLUMNS},
    "airport_master": AIRPORTS,
    "carrier_master": CARRIERS,
    "bts_feed": dict.fromkeys((*BTS_COLUMNS, "file_path"), "string"),
    "kaggle_feed": dict.fromkeys((*KAGGLE_COLUMNS, "file_path"), "string"),
    "bts_csv_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "risk_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "carrier_code": "string",
        "origin": "string",
        "dest": "string",
        "flight_date": "string",
        "dep_hour": "int",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
