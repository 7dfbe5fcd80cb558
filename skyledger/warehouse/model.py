"""Schemas of the three warehouse tables. Validation rules, casts and database DDL are all derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from skyledger.schemas import SchemaSpec


@dataclass(frozen=True)
class Field:
    """A column definition. As in SQL, `default` applies when the column is omitted, not when its value is null."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    default: int | None = None

    @property
    def digits(self) -> tuple[int, int]:
        """The precision and scale of a decimal column."""
        precision, scale = (
            self.type.removeprefix("decimal(").removesuffix(")").split(",")
        )
        return int(precision), int(scale)


@dataclass(frozen=True)
class Table:
    """A table definition. Loads supply the `fields`; the `serial` id and `load_time` are generated on write."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    serial: str | None = None
    load_time: str | None = None

    @property
    def columns(self) -> list[str]:
        """The field names."""
        return [field.name for field in self.fields]

    @property
    def stored_fields(self) -> list[Field]:
        """All stored fields in order: the serial id (if any), the declared fields and the load time (if any)."""
        serial = [Field(self.serial, "bigint")] if self.serial else []
        load_time = (
            [Field(self.load_time, "timestamp", required=False)]
            if self.load_time
            else []
        )
        return [*serial, *self.fields, *load_time]

    @property
    def shape(self) -> SchemaSpec:
        """The stored schema, as a mapping of column name to Spark type."""
        return {field.name: field.type for field in self.stored_fields}


def _statistic_fields(measure: str, data_type: str) -> list[Field]:
    return [
        Field(f"{statistic}_{measure}", data_type)
        for statistic in ("avg", "max", "min")
    ]


CITIES = Table(
    name="cities",
    key=("city_id",),
    fields=(
        Field("city_id", "bigint"),
        Field("city_name", "string", max_length=100),
        Field("latitude", "decimal(9,6)"),
        Field("longitude", "decimal(9,6)"),
    ),
)

MEASUREMENTS = Table(
    name="weather_measurements",
    key=("city_id", "observed_at"),
    serial="measurement_id",
    load_time="created_at",
    fields=(
        Field("city_id", "bigint"),
        Field("observed_at", "timestamp"),
        Field("temperature_celsius", "decimal(4,1)"),
        Field("feels_like_celsius", "decimal(4,1)"),
        Field("temp_min_celsius", "decimal(4,1)"),
        Field("temp_max_celsius", "decimal(4,1)"),
        Field("pressure_hpa", "int"),
        Field("humidity_percent", "int"),
        Field("wind_speed_mps", "decimal(5,2)"),
        Field("wind_direction_deg", "int", required=False),
        Field("wind_gust_mps", "decimal(5,2)", required=False),
        Field("rain_1h_mm", "decimal(5,2)", required=False, default=0),
        Field("cloud_coverage_percent", "int"),
        Field("weather_condition", "string", max_length=50),
        Field("weather_description", "string", max_length=100),
        Field("sunrise_time", "timestamp", required=False),
        Field("sunset_time", "timestamp", required=False),
    ),
)

AGGREGATES = Table(
    name="weather_daily_aggregates",
    key=("city_id", "aggregate_date"),
    serial="aggregate_id",
    load_time="updated_at",
    fields=(
        Field("city_id", "bigint"),
        Field("aggregate_date", "date"),
        *_statistic_fields("temperature", "decimal(4,1)"),
        *_statistic_fields("feels_like", "decimal(4,1)"),
        *_statistic_fields("pressure", "decimal(8,2)"),
        *_statistic_fields("humidity", "decimal(5,2)"),
        *_statistic_fields("wind_speed", "decimal(5,2)"),
        Field("max_wind_gust", "decimal(5,2)", required=False),
        Field("total_rainfall", "decimal(8,2)", required=False, default=0),
        Field("measurement_count", "int"),
    ),
)

# Listed in a load order that satisfies the foreign keys.
TABLES = (CITIES, MEASUREMENTS, AGGREGATES)
