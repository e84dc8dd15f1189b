"""Small, deterministic versions of all input tables with a high rate of edge cases. All values are synthetic."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from random import Random

from flightloom import schemas
from flightloom.functions.flights import CAUSE_COLUMNS
from flightloom.sources.feeds import BTS, KAGGLE
from tests.support import LOAD, Record, airport, make_bts_record, carrier, flight

# Date ranges around a leap day, a daylight saving transition, the dataset split boundaries, a long gap and New Year.
DAYS = [
    date.fromisoformat(start) + timedelta(offset)
    for start in (
        "2024-01-29",
        "2024-02-27",
        "2024-03-08",
        "2024-05-29",
        "2024-06-27",
        "2024-11-27",
        "2024-12-29",
        "2025-01-12",
    )
    for offset in range(6)
]
AIRPORT_CODES = (
    ["AAA"] * 9 + ["BBB"] * 6 + ["CCC", "DDD", " aaa ", "ééé", "EEEE", "ZZZ", "", None]
)
CARRIER_CODES = ["XA"] * 5 + ["XB"] * 3 + [" xb", "XC", "XD", "NO", "", None]
DELAYS = [None, -9999, -121, -1, -1, 0, 0, 3, 7, 14, 15, 59, 60, 179, 180, 1800, 2300]
FLAGS = [0] * 12 + [1, 2, None]
DISTANCES = [None, -1.0, 0.0, 100.1, 100.2, 499.9, 500.0, 1499.9, 1500.0]
NUMERIC_STRINGS = [
    None,
    "",
    "0",
    "0.00",
    "1",
    "1.00",
    "2.5",
    "3.5",
    "-0.5",
    "-9999",
    "0730",
    "730",
    "2400",
    "17.25",
]
BAD_NUMBERS = ["n/a", "1e3", "12,00", " 7", "+7", "7.", ".5", "1234567890"]
BAD_DATES = [
    "2024-02-30",
    "2024-3-1",
    "3/1/2024",
    "20240301",
    " 2024-03-01",
    "2024-03-01T00",
    "0000-01-01",
    "",
]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[Record]]:
    """Generate records for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "raw_flights": _flights(rng),
        "raw_airports": _generate_airports(),
        "raw_carriers": [
            carrier("XA", carrier_name=' Aéro "A", Ltd '),
            carrier("xb ", is_low_cost=True),
            carrier("XB", is_low_cost=None, carrier_name=None),
            carrier("xc", is_low_cost=True),
            carrier("XD"),
            carrier("IDLE"),
        ],
        "carrier_loads": _generate_carrier_snapshots(rng),
        "raw_weather": _generate_weather(rng),
        "airport_master": [
            airport("AAA", latitude=1.0, longitude=2.0, hub_weight=9),
            airport("UNSEEN"),
        ],
        "carrier_master": [
            carrier("XA", is_low_cost=None, founded_year=1990),
            carrier("UNSEEN"),
        ],
        "bts_feed": _generate_feed_records(
            rng, BTS.date_column, "reporting_airline", BTS.number_columns
        ),
        "kaggle_feed": _generate_feed_records(
            rng, KAGGLE.date_column, "op_carrier", KAGGLE.number_columns
        ),
        "bts_csv_lines": _generate_corrupted_lines(),
        "risk_requests": _generate_requests(rng),
    }


def _make_load_metadata(load_date: date) -> Record:
    return LOAD | {
        "loaded_at": datetime.combine(load_date, time(6, 0, 0, 250)),
        "batch_id": f"batch_{load_date:%Y%m%d}_060000",
    }


def _flights(rng: Random) -> list[Record]:
    records = []
    for flight_id in range(-5, 2400):
        day = rng.choice(DAYS)
        for lag_days in rng.sample([1, 2, 3, 4, 5, 40], rng.choice([1, 1, 1, 2, 3])):
            record = flight(
                flight_id,
                flight_date=day - timedelta(rng.choice([0] * 8 + [1, 5])),
                carrier_code=rng.choice(CARRIER_CODES),
                tail_number=rng.choice(
                    ["T1", "T1", " T1 ", "t1", " ", None, 'a "b",\nc']
                ),
                origin=rng.choice(AIRPORT_CODES),
                dest=rng.choice(AIRPORT_CODES),
                scheduled_departure_min=rng.choice(
                    [None, 0, 150, 600, 600, 659, 660, 1439, 1440]
                ),
                distance_miles=rng.choice(DISTANCES),
                dep_delay_min=rng.choice(DELAYS),
                arr_delay_min=rng.choice(DELAYS),
                cancelled=rng.choice(FLAGS),
                cancellation_code=rng.choice(
                    ["A", " B ", "C", "D", "a", "X", "", None]
                ),
                diverted=rng.choice(FLAGS),
                **{
                    column: rng.choice([None, -3, 0, 0, 5, 40])
                    for column in CAUSE_COLUMNS.values()
                },
                **_make_load_metadata(day + timedelta(lag_days)),
            )
            records += [record] * rng.choice([1] * 9 + [3])
    int32_max = 2**31 - 1
    records.append(
        flight(
            2**63 - 1,
            dep_delay_min=int32_max,
            arr_delay_min=int32_max,
            **dict.fromkeys(CAUSE_COLUMNS.values(), int32_max),
        )
    )
    return records


def _generate_airports() -> list[Record]:
    later_load = _make_load_metadata(date(2025, 2, 1))
    return [
        airport("AAA", city="old", hub_weight=1),
        airport("aaa ", city="loses the tie", **later_load),
        *[
            airport(
                " AAA",
                city=" a/B  o'éé-x ÑU",
                state=" wa",
                latitude=47.4,
                longitude=-122.3,
                hub_weight=7,
                **later_load,
            )
        ]
        * 2,
        airport(
            "BBB", city="", state=None, latitude=33.6, longitude=-84.4, hub_weight=6
        ),
        airport("CCC", city=None, state="TX", latitude=123.0, longitude=400.0),
        airport("DDD", state="AK", latitude=10.0),
        airport("ÉÉÉ", state="ny", latitude=0.0, longitude=0.0),
        airport("EEEE", airport_name=None),
        airport("IDL"),
    ]


def _generate_carrier_snapshots(rng: Random) -> list[Record]:
    load_times = [
        datetime.combine(day, time(hour)) for day in DAYS[3::4] for hour in (0, 6, 18)
    ]
    return [
        carrier(
            code,
            carrier_name=rng.choice(["Air"] * 6 + [" Air ", "AIR", None]),
            is_low_cost=rng.choice([True] * 8 + [None]),
            fleet_size=rng.choice([10] * 8 + [11]),
            founded_year=rng.randrange(1950, 2000),
            loaded_at=load_time,
        )
        for load_time in load_times
        for code in ("XA", "xa", "XB ", "XC")
        if rng.random() < 0.7
    ]


def _generate_weather(rng: Random) -> list[Record]:
    observations = [
        {
            "weather_date": day,
            "airport_code": code,
            "temperature_f": rng.choice([None, 33.9, 34.0, 55.0, 55.1, 999.9]),
            "precipitation_in": rng.choice([None, 0.0, 0.05, 0.06, 0.3, 0.31]),
            "wind_speed_mph": rng.choice([None, 18.0, 18.1, 28.0, 28.1]),
            "visibility_mi": rng.choice([None, 1.4, 1.5, 10.0]),
            "conditions": rng.choice([None, "", " Snow ", "snow", "Clear"]),
            "is_severe": rng.choice([None, 0, 0, 1, 9]),
            **_make_load_metadata(day + timedelta(lag_days)),
        }
        for day in DAYS
        for code in ("AAA", " aaa", "BBB", "ZZZ")
        for lag_days in (1, 2)
        if rng.random() < 0.5
    ]
    return observations + observations[:9]


def _generate_feed_records(
    rng: Random, date_column: str, carrier_column: str, numeric_columns: tuple[str, ...]
) -> list[Record]:
    records = []
    for _ in range(900):
        record = make_bts_record(
            tail_number=rng.choice(["T1", " T1", "T2", " ", "", None]),
            origin=rng.choice(AIRPORT_CODES),
            dest=rng.choice(AIRPORT_CODES),
            origincityname=rng.choice([None, "", "Birch, CA", 'Cedar "Falls"']),
            destcityname=rng.choice([None] * 200 + [", CA"]),
            originstate=rng.choice([None, "", "CA", "WA"]),
            cancellationcode=rng.choice([None, "", " ", " a "]),
            file_path=rng.choice(
                ["a/one [1].csv", "b/one [1].csv", "two+2 (100%).csv"]
            ),
        )
        record |= {column: rng.choice(NUMERIC_STRINGS) for column in numeric_columns}
        record |= {
            date_column: rng.choice(["2024-02-29", "2024-03-01"]),
            carrier_column: rng.choice(CARRIER_CODES),
        }
        if rng.random() < 0.06:
            record[date_column] = rng.choice(BAD_DATES)
        elif rng.random() < 0.06:
            record[rng.choice(numeric_columns)] = rng.choice(BAD_NUMBERS)
        records += [record] * rng.choice([1] * 9 + [2])
    return [*records, records[0] | {date_column: "never", "file_path": "only bad.csv"}]


def _generate_corrupted_lines() -> list[Record]:
    """Generate line records for files with deliberately corrupted lines."""
    lines_by_path = {
        "full.csv": [
            ",".join(schemas.BTS_COLUMNS),
            ",".join(map(str, range(23))),
            "," * 22,
            "," * 23,
            "",
        ],
        "a/b [2]+.csv": [
            '"DEST",Origin,x,origin',
            'B,"A, ""a""",,no',
            '"",  A ,,',
            'B,A",,',
            'B,A,,"cut',
            '"DEST",Origin,x,origin',
        ],
        "a/broken.csv": ['"FlightDate,Origin', "2024-03-01,AAA"],
        "a/header only.csv": ["FlightDate, Origin"],
        "gates.csv": ["gate,stand", "1,2"],
        "notes.txt": ["Origin", "AAA"],
        "LOUD.CSV": ["Origin", "AAA"],
    }
    return [
        {"file_path": path, "line_no": 5 + 2 * index, "line_text": line}
        for path, lines in lines_by_path.items()
        for index, line in reversed(list(enumerate(lines)))
    ]


def _generate_requests(rng: Random) -> list[Record]:
    requests = [
        {
            "request_id": request_id,
            "received_at": datetime(2025, 1, 20) + timedelta(minutes=request_id),
            "carrier_code": rng.choice([*CARRIER_CODES, "xa", "X", "IDLE"]),
            "origin": rng.choice([*AIRPORT_CODES, "aaa"]),
            "dest": rng.choice(AIRPORT_CODES),
            "flight_date": rng.choice(
                ["2025-02-01", "2025-02-02", "2025-02-03"] * 9
                + [*BAD_DATES, "2025-02-01\n", None]
            ),
            "dep_hour": rng.choice([0, 5, 10, 10, 11, 23, 24, -1, None]),
        }
        for request_id in range(500)
    ]
    return requests + requests[::20]
