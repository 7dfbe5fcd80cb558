"""Diurnal statistics based on each city's local time, sunrise and sunset."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import HOUR, MICROS_PER_SECOND, micros_between
from skyledger.functions.columns import alias_exprs
from skyledger.lake.readings import CITY_DAY, values
from skyledger.operators.ranks import median, rank_values
from skyledger.schemas import OBSERVATION_KEY


def compute_diurnal_profile(lake: DataFrame) -> DataFrame:
    """Compute median temperature, mean humidity and the fraction of rows with rain per city and local hour."""
    local_hour_expr = f"int(pmod(floor((unix_seconds(observed_at) + round(timezone_hours * {HOUR})) / {HOUR}), 24))"
    readings = (
        values(
            lake,
            OBSERVATION_KEY,
            "timezone_hours",
            "temperature_celsius",
            "humidity_percent",
            "rain_1h_mm",
        )
        .filter("abs(timezone_hours) <= 18")
        .select("*", *alias_exprs(own_hour=local_hour_expr))
    )
    agg_exprs = {
        "reports": "count(*)",
        "humidity": "sum(humidity_percent)",
        "wet": "count_if(rain_1h_mm > 0)",
    }
    return (
        rank_values(
            readings, ["city_id", "own_hour"], "temperature_celsius", **agg_exprs
        )
        .groupBy("city_id", "own_hour")
        .agg(
            *alias_exprs(
                lake_rows="sum(reports)",
                median_temperature=median("temperature_celsius"),
                avg_humidity="sum(humidity) / sum(reports)",
                rain_share="sum(wet) / sum(reports)",
            )
        )
    )


def compare_day_night_temperatures(lake: DataFrame) -> DataFrame:
    """Compare mean daytime (sunrise to sunset) and nighttime temperatures per city and day."""
    return (
        values(
            lake,
            (*CITY_DAY, "observed_at"),
            "sunrise_time",
            "sunset_time",
            "temperature_celsius",
        )
        .filter("sunrise_time < sunset_time")
        .select(
            "*",
            *alias_exprs(
                daylight="observed_at >= sunrise_time AND observed_at < sunset_time"
            ),
        )
        .groupBy(*CITY_DAY)
        .agg(
            *alias_exprs(
                daylight_rows="count_if(daylight)",
                night_rows="count_if(NOT daylight)",
                daylight_avg_temperature="avg(temperature_celsius) FILTER (WHERE daylight)",
                night_avg_temperature="avg(temperature_celsius) FILTER (WHERE NOT daylight)",
                daylight_hours=f"avg({micros_between('sunrise_time', 'sunset_time')}) / {HOUR * MICROS_PER_SECOND}",
            )
        )
    )
