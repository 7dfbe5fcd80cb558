"""Small, ordinary rows that tests vary. All places and readings are made up for the tests."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schemas import LAKE_ROW, MESSAGE, SchemaSpec, to_ddl
from skyledger.sources.channels import stream_parquet

ZONE = timezone(timedelta(hours=7))


def local_timestamp(time_of_day: str, day: str = "2024-06-10") -> datetime:
    """Return a timestamp in the library's default time zone."""
    return datetime.fromisoformat(f"{day}T{time_of_day}").replace(tzinfo=ZONE)


def table(shape: SchemaSpec, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(shape)))
    )


def make_dataframe(
    spark: SparkSession, shape: SchemaSpec, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the given schema. Columns missing from a row are null."""
    return spark.createDataFrame(table(shape, rows))


def make_document(city_id: int | None, time: datetime, **overrides: object) -> dict:
    """Build a complete API response body, with `overrides` replacing top-level fields."""
    epoch_seconds = int(time.timestamp())
    return {
        "coord": {"lon": 106.0049, "lat": 10.005},
        "weather": [
            {"id": 5, "main": "Rain", "description": "light rain", "icon": "r1"}
        ],
        "base": "ground",
        "main": {
            "temp": 300.0,
            "feels_like": 302.0,
            "temp_min": 299.0,
            "temp_max": 301.0,
        }
        | {"pressure": 1010, "humidity": 80, "sea_level": 1010, "grnd_level": 1008},
        "visibility": 9000,
        "wind": {"speed": 3.5, "deg": 200, "gust": 6.25},
        "rain": {"1h": 0.5},
        "clouds": {"all": 75},
        "dt": epoch_seconds,
        "sys": {
            "type": 1,
            "id": 9,
            "country": "XA",
            "sunrise": epoch_seconds - 3600,
            "sunset": epoch_seconds + 3600,
        },
        "timezone": 20700,
        "id": city_id,
        "name": f"Town {city_id}",
        "cod": 200,
        **overrides,
    }


def make_message(
    message_id: int, payload: dict | bytes | None, received_at: datetime | None = None
) -> dict:
    """Build a message from a document or raw bytes. For a document, `received_at` defaults to its event time."""
    if isinstance(payload, dict):
        received_at = received_at or datetime.fromtimestamp(payload["dt"], ZONE)
        payload = json.dumps(payload, ensure_ascii=message_id % 2 == 0).encode()
    envelope = {
        "message_id": message_id,
        "topic_partition": 0,
        "topic_offset": message_id,
    }
    return {
        **envelope,
        "received_at": received_at or local_timestamp("12:00"),
        "payload": payload,
    }


def messages(spark: SparkSession, *payloads: dict | bytes | None) -> DataFrame:
    """Build a DataFrame of messages with sequential IDs starting at 1."""
    return make_dataframe(
        spark,
        MESSAGE,
        (
            make_message(message_id, payload)
            for message_id, payload in enumerate(payloads, 1)
        ),
    )


def make_lake_row(
    city_id: int | None, time: datetime | None, **overrides: object
) -> dict:
    """Build a lake row that satisfies the warehouse constraints, then apply the column `overrides`."""
    return {
        "city_id": city_id,
        "city_name": f"Town {city_id}",
        "latitude": 10.0,
        "longitude": 106.0,
        "observed_at": time,
        "weather_condition": "Clear",
        "weather_description": "clear sky",
        "temperature_celsius": 27.0,
        "feels_like_celsius": 29.0,
        "temp_min_celsius": 26.0,
        "temp_max_celsius": 28.0,
        "pressure_hpa": 1010,
        "humidity_percent": 80,
        "wind_speed_mps": 3.5,
        "wind_direction_deg": 200,
        "wind_gust_mps": 6.25,
        "rain_1h_mm": 0.0,
        "cloud_coverage_percent": 10,
        "country_code": "XA",
        "timezone_hours": 7.0,
        "local_date": time and time.astimezone(ZONE).date(),
        **overrides,
    }


def lake(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of lake rows. `row_id` defaults to the row's 1-based position."""
    return make_dataframe(
        spark,
        LAKE_ROW,
        ({"row_id": row_id, **row} for row_id, row in enumerate(rows, 1)),
    )


class FileStreamSource:
    """A streaming source backed by a directory that tests add Parquet files to."""

    def __init__(self, spark: SparkSession, path: Path, shape: SchemaSpec = MESSAGE):
        path.mkdir()
        self.stream = stream_parquet(spark, str(path), shape)
        self._path = path
        self._shape = shape
        self._rows = 0

    def add(self, *rows: dict) -> None:
        """Write the rows as one Parquet file."""
        pq.write_table(table(self._shape, rows), self._path / f"{self._rows}.parquet")
        self._rows += len(rows)

    def send(self, *payloads: dict | bytes | None) -> None:
        """Write the payloads as one file of messages, continuing the ID sequence."""
        self.add(
            *(
                make_message(message_id, payload)
                for message_id, payload in enumerate(payloads, self._rows + 1)
            )
        )
