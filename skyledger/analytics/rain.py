"""Daily rainfall totals and rain episode detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import (
    DEFAULT_ZONE,
    HOUR,
    MICROS_PER_SECOND,
    day_start,
    local_date,
    micros_between,
    add_seconds,
)
from skyledger.functions.columns import alias_exprs
from skyledger.lake.readings import CITY_DAY, deduplicate_readings, with_lookback
from skyledger.operators.sequences import find_consecutive_runs


def compute_daily_rainfall(lake: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute rainfall per city and day without double-counting overlapping one-hour readings.

    Each rate applies to the interval since the previous reading, capped at one hour. Intervals are split at midnight.
    """
    start_expr = f"greatest(before_at, {add_seconds('observed_at', -HOUR)})"
    date_expr = local_date("observed_at", zone)
    previous_day_micros = micros_between("start", "split")
    current_day_micros = micros_between("split", "observed_at")
    duration_hours = f"(micros / {HOUR * MICROS_PER_SECOND})"
    return (
        with_lookback(
            deduplicate_readings(lake, "rain_1h_mm"),
            HOUR,
            before_at="lag(observed_at) OVER ({})",
        )
        .select(
            "*",
            *alias_exprs(
                start=start_expr,
                day=date_expr,
                split=f"greatest({start_expr}, {day_start(date_expr, zone)})",
            ),
        )
        .selectExpr(
            "*",
            f"stack(2, date_sub(day, 1), {previous_day_micros}, day, {current_day_micros}) AS (local_date, micros)",
        )
        .filter("micros > 0")
        .groupBy(*CITY_DAY)
        .agg(
            *alias_exprs(
                covered_seconds=f"sum(micros) / {MICROS_PER_SECOND}",
                rainfall_mm=f"sum(rain_1h_mm * {duration_hours})",
            )
        )
    )


def detect_rain_episodes(lake: DataFrame, max_gap_seconds: int = 2 * HOUR) -> DataFrame:
    """Find rain episodes and their earliest peaks. A dry reading or a gap over `max_gap_seconds` ends an episode."""
    readings = deduplicate_readings(lake, "rain_1h_mm").select(
        "*", *alias_exprs(wet="rain_1h_mm > 0")
    )
    peak_expr = (
        "struct(rain_1h_mm, -unix_micros(observed_at) AS earliness, observed_at)"
    )
    return find_consecutive_runs(
        readings,
        ["city_id"],
        "observed_at",
        ["wet"],
        "wet",
        max_gap_seconds,
        peak=peak_expr,
    ).selectExpr(
        "city_id",
        "run_start AS episode_start",
        "run_end AS episode_end",
        "readings",
        "peak.rain_1h_mm AS peak_rain_1h",
        "peak.observed_at AS peak_at",
    )
