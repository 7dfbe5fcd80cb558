"""Schema definitions for data from ingestion through to the lake.

A schema spec maps field names to a Spark type name, a nested spec (struct) or a one-element list (array).
The warehouse tables, which also define constraints, are declared in `skyledger.warehouse.model`.
"""

from __future__ import annotations

SchemaSpec = dict[str, "str | Shape | list[Shape]"]

# The weather service's response format. Temperatures are in Kelvin, times in epoch seconds.
WEATHER_ENTRY: SchemaSpec = {
    "id": "int",
    "main": "string",
    "description": "string",
    "icon": "string",
}
DOCUMENT: SchemaSpec = {
    "coord": {"lon": "double", "lat": "double"},
    "weather": [WEATHER_ENTRY],
    "base": "string",
    "main": {
        "temp": "double",
        "feels_like": "double",
        "temp_min": "double",
        "temp_max": "double",
        "pressure": "int",
        "humidity": "int",
        "sea_level": "int",
        "grnd_level": "int",
    },
    "visibility": "int",
    "wind": {"speed": "double", "deg": "int", "gust": "double"},
    "rain": {"1h": "double"},
    "clouds": {"all": "int"},
    "dt": "bigint",
    "sys": {
        "type": "int",
        "id": "int",
        "country": "string",
        "sunrise": "bigint",
        "sunset": "bigint",
    },
    "timezone": "int",
    "id": "bigint",
    "name": "string",
    "cod": "int",
}

SITE: SchemaSpec = {"site_name": "string", "lat": "string", "lon": "string"}

RESPONSE: SchemaSpec = {
    "response_id": "bigint",
    "site_name": "string",
    "fetched_at": "timestamp",
    "attempt": "int",
    "http_status": "int",
    "body": DOCUMENT,
}

MESSAGE: SchemaSpec = {
    "message_id": "bigint",
    "topic_partition": "int",
    "topic_offset": "bigint",
    "received_at": "timestamp",
    "payload": "binary",
}
# Extra column holding the broker timestamp in microseconds, for messages whose ids do not reflect arrival order.
BROKER_TIME = "broker_time"

OBSERVATION: SchemaSpec = {
    "city_id": "bigint",
    "city_name": "string",
    "latitude": "double",
    "longitude": "double",
    "observed_at": "timestamp",
    "weather_condition": "string",
    "weather_description": "string",
    "temperature_celsius": "double",
    "feels_like_celsius": "double",
    "temp_min_celsius": "double",
    "temp_max_celsius": "double",
    "pressure_hpa": "int",
    "humidity_percent": "int",
    "wind_speed_mps": "double",
    "wind_direction_deg": "int",
    "wind_gust_mps": "double",
    "rain_1h_mm": "double",
    "cloud_coverage_percent": "int",
    "country_code": "string",
    "sunrise_time": "timestamp",
    "sunset_time": "timestamp",
    "timezone_hours": "double",
    "local_date": "date",
}
OBSERVATION_KEY = ("city_id", "observed_at")

LAKE_ROW: SchemaSpec = {"row_id": "bigint", **OBSERVATION}
HOURLY_LAKE_ROW: SchemaSpec = {
    "message_id": "bigint",
    **OBSERVATION,
    "local_hour": "string",
}

MEASURES = (
    "temperature_celsius",
    "feels_like_celsius",
    "temp_min_celsius",
    "temp_max_celsius",
    "pressure_hpa",
    "humidity_percent",
    "wind_speed_mps",
    "wind_direction_deg",
    "wind_gust_mps",
    "rain_1h_mm",
    "cloud_coverage_percent",
)


def to_ddl(schema: str | SchemaSpec) -> str:
    """Convert a schema spec to a DDL string accepted by Spark's readers and `from_json`."""
    if isinstance(schema, str):
        return schema
    return ", ".join(
        f"`{name}` {_type_name(field_type)}" for name, field_type in schema.items()
    )


def _type_name(field_type: str | SchemaSpec | list[SchemaSpec]) -> str:
    if isinstance(field_type, list):
        return f"array<{_type_name(field_type[0])}>"
    return (
        field_type if isinstance(field_type, str) else f"struct<{to_ddl(field_type)}>"
    )
