"""Detect reporting gaps, stuck sensors, outliers and zero-filled values in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE, micros_between
from skyledger.functions.columns import alias_exprs, quoted
from skyledger.lake.readings import (
    CITY_DAY,
    deduplicate_readings,
    values,
    with_previous_values,
)
from skyledger.operators.ranks import median, percentile, rank_values
from skyledger.operators.sequences import find_consecutive_runs
from skyledger.operators.sizing import in_small_tasks
from skyledger.operators.skew import join_dimension
from skyledger.schemas import MEASURES
from skyledger.scratch import materialize


def profile_columns(lake: DataFrame) -> DataFrame:
    """Compute null and zero counts, range, mean and population standard deviation per day and measure."""
    return (
        values(lake, ("local_date",), *MEASURES)
        .selectExpr(
            "local_date",
            f"posexplode(array({', '.join(MEASURES)})) AS (position, value)",
        )
        .groupBy("local_date", "position")
        .agg(
            *alias_exprs(
                measure=f"array({', '.join(map(quoted, MEASURES))})[position]",
                lake_rows="count(*)",
                null_values="count_if(value IS NULL)",
                zero_values="count_if(value = 0)",
                min_value="min(value)",
                max_value="max(value)",
                mean_value="avg(value)",
                stddev_value="stddev_pop(value)",
            )
        )
        .drop("position")
    )


def find_reporting_gaps(
    lake: DataFrame, interval_multiplier: int = 3, min_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find gaps longer than both `min_seconds` and `interval_multiplier` times the city's median reporting interval."""
    intervals = (
        with_previous_values(deduplicate_readings(lake), gap_start="observed_at")
        .filter("gap_start IS NOT NULL")
        .selectExpr(
            "city_id",
            "gap_start",
            "observed_at AS gap_end",
            f"{micros_between('gap_start', 'observed_at')} DIV {MICROS_PER_SECOND} AS gap_seconds",
        )
    )
    median_intervals = (
        rank_values(intervals, ["city_id"], "gap_seconds")
        .groupBy("city_id")
        .agg(*alias_exprs(usual_step_seconds=percentile("gap_seconds", 50)))
    )
    # The number of long intervals per city is bounded by its time span, not its row count, so this join has no hot key.
    long_intervals = intervals.filter(f"gap_seconds > {min_seconds}")
    return long_intervals.join(median_intervals, "city_id").filter(
        f"gap_seconds > {interval_multiplier} * usual_step_seconds"
    )


def find_stuck_runs(
    lake: DataFrame,
    min_readings: int = 4,
    min_seconds: int = 3 * HOUR,
    thinned: DataFrame | None = None,
) -> DataFrame:
    """Find long runs of consecutive readings in which a city reports identical values with new timestamps.

    Callers that have already run `prefilter_readings` on the lake can pass the result as `thinned` to save a shuffle.
    """
    measures = (
        "temperature_celsius",
        "pressure_hpa",
        "humidity_percent",
        "wind_speed_mps",
    )
    is_long = f"readings >= {min_readings} AND {micros_between('run_start', 'run_end')} >= {min_seconds * MICROS_PER_SECOND}"
    by_day = thinned is not None
    readings = deduplicate_readings(
        thinned if by_day else lake, *measures, by_day=by_day
    )
    stuck_runs = find_consecutive_runs(
        readings,
        ["city_id"],
        "observed_at",
        measures,
        keep=is_long,
        day="utc_day" if by_day else None,
    )
    with in_small_tasks(lake):
        return materialize(
            stuck_runs.selectExpr(
                "city_id", "run_start", "run_end", "readings", *measures
            )
        )


def find_temperature_outliers(
    lake: DataFrame, mad_threshold: float = 5, min_rows: int = 5
) -> DataFrame:
    """Find temperature outliers per city and day using the median absolute deviation (MAD), with a minimum MAD of one degree."""
    temperatures = values(lake, CITY_DAY, "row_id", "temperature_celsius")
    window = "OVER (PARTITION BY city_id, local_date)"
    deviations = (
        rank_values(temperatures, CITY_DAY, "temperature_celsius")
        .filter(f"group_size >= {min_rows}")
        .select("*", *alias_exprs(day_median=median("temperature_celsius", window)))
        .select("*", *alias_exprs(deviation="abs(temperature_celsius - day_median)"))
    )
    daily_mad = (
        rank_values(deviations, CITY_DAY, "deviation", weight="copies")
        .groupBy(*CITY_DAY)
        .agg(*alias_exprs(day_mad=median("deviation")))
    )
    outlier_values = (
        deviations.join(daily_mad, list(CITY_DAY))
        .filter(f"deviation > {mad_threshold} * greatest(day_mad, 1)")
        .select(*CITY_DAY, "temperature_celsius", "day_median", "day_mad")
    )
    outlier_rows = join_dimension(
        temperatures,
        materialize(outlier_values),
        [*CITY_DAY, "temperature_celsius"],
        "row_id",
        "inner",
    )
    return outlier_rows.selectExpr("row_id", *outlier_values.columns)
