"""Time series analytics over irregularly spaced readings. A task holds at most about one day of one city's data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_index,
)
from skyledger.functions.columns import alias_exprs
from skyledger.functions.numbers import finite_or_null
from skyledger.lake.readings import (
    deduplicate_readings,
    with_lookback,
    with_previous_values,
)
from skyledger.operators.sequences import explode_range, with_rolling_aggregates


def resample_hourly_temperatures(
    lake: DataFrame, max_gap_seconds: int = 6 * HOUR
) -> DataFrame:
    """Resample temperatures hourly, linearly interpolating gaps up to `max_gap_seconds` and leaving longer ones null."""
    # Each reading generates a row for every hour boundary in the interval (previous timestamp, current timestamp].
    intervals = (
        with_previous_values(
            deduplicate_readings(lake, "temperature_celsius"),
            before_at="observed_at",
            before="coalesce(temperature_celsius, double('nan'))",
        )
        .select(
            "*",
            *alias_exprs(
                since="coalesce(before_at, timestamp_micros(unix_micros(observed_at) - 1))"
            ),
        )
        .select(
            "*",
            *alias_exprs(
                first=f"{period_index('since', HOUR)} + 1",
                last=period_index("observed_at", HOUR),
            ),
        )
    )
    gap_micros = micros_between("since", "observed_at")
    interpolation_expr = finite_or_null(
        f"before + (temperature_celsius - before) * ({micros_between('since', 'hour_start')} / {gap_micros})"
    )
    origin_expr = f"""
        CASE
            WHEN hour_start = observed_at THEN 'observed'
            WHEN {gap_micros} <= {max_gap_seconds * MICROS_PER_SECOND} THEN 'interpolated'
            ELSE 'gap'
        END"""
    temperature_expr = f"CASE origin WHEN 'observed' THEN temperature_celsius WHEN 'interpolated' THEN {interpolation_expr} END"
    return (
        explode_range(intervals, "hour", "first", "last")
        .select("*", *alias_exprs(hour_start=f"timestamp_seconds(hour * {HOUR})"))
        .select("*", *alias_exprs(origin=origin_expr))
        .select(
            "city_id",
            "hour_start",
            *alias_exprs(temperature_celsius=temperature_expr),
            "origin",
        )
    )


def compute_rolling_statistics(lake: DataFrame, window_seconds: int = DAY) -> DataFrame:
    """Compute per-city temperature statistics and maximum gust over the trailing `window_seconds` at each reading."""
    agg_specs = {
        "readings": ("count", "observed_at"),
        "temperatures": ("count", "temperature_celsius"),
        "temperature_sum": ("sum", "temperature_celsius"),
        "min_temperature": ("min", "temperature_celsius"),
        "max_temperature": ("max", "temperature_celsius"),
        "max_wind_gust": ("max", "wind_gust_mps"),
    }
    readings = deduplicate_readings(lake, "temperature_celsius", "wind_gust_mps")
    return with_rolling_aggregates(
        readings,
        ["city_id"],
        "unix_micros(observed_at)",
        window_seconds * MICROS_PER_SECOND,
        agg_specs,
    ).selectExpr(
        "city_id",
        "observed_at",
        "readings",
        "try_divide(temperature_sum, temperatures) AS avg_temperature",
        "min_temperature",
        "max_temperature",
        "max_wind_gust",
    )


def compute_pressure_tendency(
    lake: DataFrame, min_lag_seconds: int = 3 * HOUR, max_lag_seconds: int = 4 * HOUR
) -> DataFrame:
    """Compute each reading's pressure change since the latest reading `min_lag_seconds` to `max_lag_seconds` earlier."""
    window_frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {min_lag_seconds * MICROS_PER_SECOND} PRECEDING"
    lagged_reading_expr = (
        f"last(struct(observed_at, pressure_hpa)) OVER ({{}} {window_frame})"
    )
    is_within_max_lag = f"{micros_between('latest.observed_at', 'observed_at')} <= {max_lag_seconds * MICROS_PER_SECOND}"
    readings = deduplicate_readings(lake, "pressure_hpa").filter(
        "pressure_hpa IS NOT NULL"
    )
    return (
        with_lookback(readings, max_lag_seconds, latest=lagged_reading_expr)
        .select("*", *alias_exprs(partner=f"if({is_within_max_lag}, latest, NULL)"))
        .selectExpr(
            "city_id",
            "observed_at",
            "pressure_hpa",
            "partner.observed_at AS earlier_at",
            "bigint(pressure_hpa) - partner.pressure_hpa AS change_hpa",
        )
    )
