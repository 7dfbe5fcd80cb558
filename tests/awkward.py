"""A small data folder full of awkward rows. Everything in it, the broken payloads too, is made up for the tests.

It has NaN and infinity, missing keys, values and pauses exactly on every limit, a city with a third of all rows,
many copies of one observation, and cities at the pole, across the date line and on top of each other.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from skyledger import schemas
from skyledger.warehouse.model import AGGREGATES, CITIES, MEASUREMENTS, Table
from tests.builders import (
    local_timestamp,
    make_document,
    make_lake_row,
    make_message,
    table,
)

_HOT_KEY_CITY = 1
_POSITIONS = {
    _HOT_KEY_CITY: (10, 106),
    2: (10, 106.02),
    3: (10, 106.04),
    4: (10, 106),
    5: (10.3, 106),
    6: (10.6, 106),
    7: (10.9, 106),
    8: (-16.5, 179.99),
    -9: (-16.5, -179.99),
    10: (89.9, 0),
    11: (89.9, 180),
    2**40: (-45, -70),
}
_NEW_CITY = 20
_NEVER_FITTING_CITY = 21
_RARELY_FITTING_CITY = 22
_CITY_IDS = [*_POSITIONS, _NEW_CITY, _NEVER_FITTING_CITY, _RARELY_FITTING_CITY]
_INTERVALS_SECONDS = [
    600,
    600,
    600,
    601,
    1800,
    3600,
    3600,
    3601,
    7200,
    7201,
    10800,
    14400,
    21600,
    21601,
]
_EDGE_CASE_NAMES = [
    "",
    " Ås ",
    "a/b:c=d'e",
    "007",
    "50%",
    "__HIVE_DEFAULT_PARTITION__",
    "🌧" * 100,
    "x" * 101,
    None,
]

_EDGE_CASE_LAKE_VALUES = {
    "city_id": [None],
    "observed_at": [None],
    "local_date": [None],
    "city_name": _EDGE_CASE_NAMES,
    "latitude": [None, math.nan, 999.9999995, 10.0000005],
    "weather_condition": [" RAIN ", "unknown", "Haze", "", "y" * 51],
    "weather_description": [None, "", "z" * 101],
    "temperature_celsius": [
        math.nan,
        math.inf,
        0.0,
        999.95,
        999.94,
        -20.25,
        1.05,
        9726.0,
    ],
    "feels_like_celsius": [None, math.nan],
    "pressure_hpa": [None, 1_000_000],
    "humidity_percent": [0, 255],
    "wind_speed_mps": [-1.0, 0.0, 0.5, 3.4, 8.0, 13.9, 1.005, 999.995, -math.inf],
    "wind_direction_deg": [None, -1, 0, 22, 23, 360, 361],
    "wind_gust_mps": [math.nan, 3276.7],
    "rain_1h_mm": [math.nan, math.inf, -1.0],
    "country_code": [None, "", " xa ", "XB"],
    "sunrise_time": [None],
    "timezone_hours": [None, math.nan, -9.5, 5.75, 18.5],
}
_EDGE_CASE_FIELDS = {
    "name": [*_EDGE_CASE_NAMES, 12, ["list"]],
    "coord": [None, {"lat": -0.005, "lon": 1.005}],
    "weather": [None, [], [{"main": "Mist"}, {"main": "Snow"}]],
    "main": [
        None,
        {"temp": math.nan, "humidity": 50},
        {"temp": "300", "pressure": 1013.5, "humidity": 0},
    ],
    "wind": [None, {"speed": -1}, {"speed": 120}, {"speed": 121, "deg": 2**31}],
    "sys": [None, {"country": "xa"}],
    "id": [None, "7", 1.5],
    "extra": [True, {"deep": {"deeper": 1}, "Flag": None}],
}


def write_edge_case_tables(path: Path, empty: bool = False) -> str:
    """Write the edge-case tables as Parquet files. If `empty` is set, write the same schemas with no rows."""
    rng = Random(7)
    lake_rows = _generate_lake_rows(rng)
    documents = list(_generate_documents(rng))
    tables = {
        "sites": (schemas.SITE, _generate_sites()),
        "api_responses": (schemas.RESPONSE, _generate_responses(rng, documents)),
        "weather_messages": (schemas.MESSAGE, _generate_messages(rng, documents)),
        "lake_observations": (schemas.LAKE_ROW, lake_rows),
        CITIES.name: (CITIES.shape, _generate_cities()),
        MEASUREMENTS.name: (MEASUREMENTS.shape, _generate_facts(rng, lake_rows)),
        AGGREGATES.name: (AGGREGATES.shape, _generate_aggregates(rng)),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(table(schema, [] if empty else rows), path / f"{name}.parquet")
    return str(path)


def _generate_timestamps(rng: Random, time: datetime, hours: int) -> Iterator[datetime]:
    end = time + timedelta(hours=hours)
    while time <= end:
        yield time
        time += timedelta(seconds=rng.choice(_INTERVALS_SECONDS))


def _inject_edge_cases(
    rng: Random, row: dict, edge_cases: dict[str, list], probability: float
) -> dict:
    return row | {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < probability
    }


def _to_table_rows(target_table: Table, rows: list[dict]) -> list[dict]:
    decimal_columns = [
        name
        for name, type_ in target_table.shape.items()
        if type_.startswith("decimal")
    ]
    typed_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row[name] is not None
        }
        for row in rows
    ]
    return (
        [row | {target_table.serial: 3 * i} for i, row in enumerate(typed_rows, 1)]
        if target_table.serial
        else typed_rows
    )


def _generate_sites() -> list[dict]:
    positions = [
        ("10", "106"),
        (" +10.0 ", "106.000"),
        ("10.15", "106"),
        ("90", "-180"),
        ("-90", "0"),
        ("0", "0"),
    ]
    positions += [
        ("-16.5", "180"),
        ("10,5", "1"),
        ("91", "0"),
        ("1e1", "1"),
        ("1.", ".5"),
        ("1\n", "1"),
        (None, ""),
    ]
    names = [None, "", "  ", "Town 1", "town 1"]
    entries = [(name, *position) for name in names for position in positions]
    entries += [("Same place", *position) for position in positions[:2] * 2]
    return [dict(zip(schemas.SITE, entry)) for entry in entries]


def _generate_cities() -> list[dict]:
    entries = [
        (city_id, f"Stored {city_id % 5}", *position)
        for city_id, position in _POSITIONS.items()
    ]
    return _to_table_rows(
        CITIES, [dict(zip(CITIES.columns, entry)) for entry in entries]
    )


def _generate_lake_rows(rng: Random) -> list[dict]:
    rows = []
    for city_id in _CITY_IDS:
        weather = {}
        for day, hours in (("2024-05-22", 40), ("2024-06-02", 10), ("2024-06-08", 16)):
            for time in _generate_timestamps(rng, local_timestamp("20:00", day), hours):
                if rng.random() < 0.4:
                    weather = {
                        "temperature_celsius": float(rng.randint(20, 30)),
                        "pressure_hpa": rng.randint(1000, 1020),
                        "wind_direction_deg": rng.choice([10, 190, 350]),
                        "rain_1h_mm": rng.choice([0.0, 0.0, 1.25, 4.0]),
                        "weather_condition": rng.choice(["Clear", "Clouds", "Rain"]),
                    }
                sun_times = {
                    "sunrise_time": local_timestamp("06:00", str(time.date())),
                    "sunset_time": local_timestamp("20:00", str(time.date())),
                }
                rows.append(make_lake_row(city_id, time, **weather, **sun_times))
    hot_key_rows = [row for row in rows if row["city_id"] == _HOT_KEY_CITY]
    jittered_rows = [
        row | {"observed_at": row["observed_at"] + timedelta(seconds=rng.random())}
        for row in hot_key_rows * 3
    ]
    rows += [*rng.sample(rows, 40), *jittered_rows, *[hot_key_rows[5]] * 120]
    rows = [_inject_edge_cases(rng, row, _EDGE_CASE_LAKE_VALUES, 0.04) for row in rows]
    rows += [
        make_lake_row(30, time)
        for time in _generate_timestamps(
            rng, local_timestamp("23:30", "1969-12-31"), 12
        )
    ]
    for row in rows:
        if row["city_id"] == _NEVER_FITTING_CITY or (
            row["city_id"] == _RARELY_FITTING_CITY and rng.random() < 0.9
        ):
            row["longitude"] = None
    rng.shuffle(rows)
    return [row | {"row_id": 2 * i} for i, row in enumerate(rows)]


def _generate_facts(rng: Random, lake_rows: list[dict]) -> list[dict]:
    loaded_rows = [
        row
        for row in lake_rows
        if row["city_id"] in (*_POSITIONS, _NEW_CITY) and row["observed_at"]
    ][:200]
    rows = [
        make_lake_row(row["city_id"], row["observed_at"])
        for row in loaded_rows + loaded_rows[:40]
    ]
    rows.append(make_lake_row(2, local_timestamp("23:59:59", "2024-05-18")))
    edge_cases = {
        "temperature_celsius": [-0.1, 20.2],
        "rain_1h_mm": [None, 999.99],
        "wind_gust_mps": [None],
    }
    return _to_table_rows(
        MEASUREMENTS, [_inject_edge_cases(rng, row, edge_cases, 0.2) for row in rows]
    )


def _generate_aggregates(rng: Random) -> list[dict]:
    rows = []
    for city_id in (*_POSITIONS, _NEW_CITY):
        for age_days in range(1 if city_id == 11 else 160):
            is_area_outage = (
                city_id in (5, 6, 7) and age_days in (20, 21) or age_days == 40
            )
            if is_area_outage or (age_days and rng.random() < 0.1):
                continue
            temperature = 21.3 if city_id == 3 else rng.randint(100, 260) / 10
            rows.append(
                dict.fromkeys(AGGREGATES.columns, rng.randint(0, 9))
                | {
                    "city_id": city_id,
                    "aggregate_date": date(2024, 5, 23) - timedelta(age_days),
                    "avg_temperature": temperature,
                    "max_temperature": math.ceil(temperature),
                    "max_wind_gust": rng.choice([None, rng.randint(0, 3000) / 100]),
                }
            )
    return _to_table_rows(AGGREGATES, rows)


def _generate_documents(rng: Random) -> Iterator[dict]:
    for city_id in _CITY_IDS:
        for time in _generate_timestamps(rng, local_timestamp("05:00"), 11):
            body = make_document(
                city_id,
                time,
                wind={"speed": rng.choice([2.0, 5.49, 5.5, 7.99, 8.0, 15.0])},
            )
            body["main"]["temp"] = rng.choice([272.65, 273.0, 273.65, 300.65, 301.2])
            yield from [body] * (8 if city_id == _HOT_KEY_CITY else rng.randint(1, 2))


def _time_after_observation(body: dict, seconds: float) -> datetime:
    return datetime.fromtimestamp(body["dt"] + seconds).astimezone()


def _generate_messages(rng: Random, documents: list[dict]) -> list[dict]:
    delays = [-90.0005, 0, 30, 30, 600, 600.0009, 630, 630.000001, 5400]
    arrivals = [
        (
            _time_after_observation(body, rng.choice(delays)),
            _inject_edge_cases(rng, body, _EDGE_CASE_FIELDS, 0.06),
        )
        for body in documents
    ]
    valid_json = json.dumps(documents[0]).encode()
    malformed_payloads = [
        None,
        b"",
        b" \t\r\n",
        b"no json",
        b"[%s]" % valid_json,
        valid_json[:-1],
        valid_json + b" x",
        b"{}",
        b'{"id": 1}',
    ]
    arrivals += [(local_timestamp("09:00"), payload) for payload in malformed_payloads]
    arrivals.append(
        (
            local_timestamp("13:00"),
            make_document(2, local_timestamp("23:59:59", "2024-06-09")),
        )
    )
    arrivals.sort(key=lambda arrival: arrival[0])
    return [
        make_message(3 * i, content, time)
        | {"topic_partition": i % 2, "topic_offset": i**3 // 50}
        for i, (time, content) in enumerate(arrivals)
    ]


def _generate_responses(rng: Random, documents: list[dict]) -> list[dict]:
    field_edge_cases = {
        "id": [None],
        "dt": [None],
        "name": _EDGE_CASE_NAMES,
        "main": [None],
        "weather": _EDGE_CASE_FIELDS["weather"],
    }
    column_edge_cases = {
        "site_name": [None],
        "attempt": [2],
        "http_status": [None, 399, 400, 429],
        "body": [None],
    }
    rows = [
        {
            "response_id": i,
            "site_name": body["name"],
            "fetched_at": _time_after_observation(body, rng.choice([0, 30, 30.000001])),
            "attempt": 1,
            "http_status": 200,
            "body": _inject_edge_cases(rng, body, field_edge_cases, 0.05),
        }
        for i, body in enumerate(documents)
    ]
    rows = [_inject_edge_cases(rng, row, column_edge_cases, 0.1) for row in rows]
    return rows + rng.sample(rows, 20)
