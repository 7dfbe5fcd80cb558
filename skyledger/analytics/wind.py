"""Directional wind statistics: mean wind vectors and wind roses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.columns import alias_exprs
from skyledger.functions.geo import bearing
from skyledger.lake.readings import CITY_DAY, values

_HAS_DIRECTION = "wind_direction_deg BETWEEN 0 AND 360"
_NET_WIND_EPSILON = 1e-6
_SECTOR = "array('N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW')[int(wind_direction_deg / 45 + 0.5) % 8]"
# Thresholds are taken from the Beaufort scale, in m/s.
_SPEED_CLASS = """
    CASE
        WHEN wind_speed_mps < 0.5 THEN 'calm'
        WHEN wind_speed_mps < 3.4 THEN 'light'
        WHEN wind_speed_mps < 8 THEN 'moderate'
        WHEN wind_speed_mps < 13.9 THEN 'strong'
        ELSE 'gale'
    END"""


def compute_daily_wind_vector(lake: DataFrame) -> DataFrame:
    """Compute each city's daily mean wind vector. Steadiness ranges from 0 (vectors cancel) to 1 (constant direction)."""
    return (
        values(lake, CITY_DAY, "wind_speed_mps", "wind_direction_deg")
        .filter(f"wind_speed_mps > 0 AND {_HAS_DIRECTION}")
        .groupBy(*CITY_DAY)
        .agg(
            *alias_exprs(
                windy_rows="count(*)",
                speed="avg(wind_speed_mps)",
                east="avg(wind_speed_mps * sin(radians(wind_direction_deg)))",
                north="avg(wind_speed_mps * cos(radians(wind_direction_deg)))",
            )
        )
        .select(
            "*",
            *alias_exprs(
                vector_speed=f"if(hypot(east, north) < {_NET_WIND_EPSILON}, 0, hypot(east, north))"
            ),
        )
        .selectExpr(
            *CITY_DAY,
            "windy_rows",
            "vector_speed",
            "vector_speed / speed AS steadiness",
            f"if(vector_speed > 0, {bearing('east', 'north')}, NULL) AS direction_deg",
        )
    )


def compute_wind_rose(lake: DataFrame) -> DataFrame:
    """Compute each city's wind distribution by compass sector and speed class. Calm readings use the sector 'calm'."""
    return (
        values(lake, ("city_id",), "wind_speed_mps", "wind_direction_deg")
        .filter(f"wind_speed_mps >= 0 AND {_HAS_DIRECTION}")
        .select("*", *alias_exprs(speed_class=_SPEED_CLASS))
        .groupBy(
            "city_id",
            *alias_exprs(sector=f"if(speed_class = 'calm', 'calm', {_SECTOR})"),
            "speed_class",
        )
        .agg(*alias_exprs(lake_rows="count(*)"))
        .select(
            "*",
            *alias_exprs(
                share="lake_rows / sum(lake_rows) OVER (PARTITION BY city_id)"
            ),
        )
    )
