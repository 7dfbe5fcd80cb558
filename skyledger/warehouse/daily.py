"""Transform daily lake data into warehouse measurements and per-city aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_exprs
from skyledger.functions.numbers import exact_mean
from skyledger.lake.readings import CITY_DAY, values
from skyledger.operators.numbering import sort_with_row_numbers
from skyledger.warehouse.model import MEASUREMENTS

# Measures with a daily mean, maximum and minimum, mapped to their source columns.
_SUMMARY_MEASURES = {
    "temperature": "temperature_celsius",
    "feels_like": "feels_like_celsius",
    "pressure": "pressure_hpa",
    "humidity": "humidity_percent",
    "wind_speed": "wind_speed_mps",
}


def summarise_lake(lake: DataFrame) -> DataFrame:
    """Aggregate lake rows by city and day, without rounding or deduplication."""
    rows = values(
        lake, CITY_DAY, *_SUMMARY_MEASURES.values(), "wind_gust_mps", "rain_1h_mm"
    )
    return _summarise(rows, "local_date", "avg({})".format)


def summarise_facts(facts: DataFrame, day: str, **extra_aggs: str) -> DataFrame:
    """Aggregate facts by city and `day`, including any `extra_aggs`. Means are rounded only on write."""
    return _summarise(facts, day, exact_mean, **extra_aggs).fillna(
        {"total_rainfall": 0}
    )


def sort_latest_first(lake: DataFrame) -> DataFrame:
    """Select the measurement columns, sort newest first, and add the row number as `sort_position`."""
    rows = lake.selectExpr("row_id", *MEASUREMENTS.columns)
    ordered = sort_with_row_numbers(
        rows, "sort_position", F.desc_nulls_last("observed_at"), F.asc("row_id")
    )
    return ordered.selectExpr("row_id", "sort_position", *MEASUREMENTS.columns)


def _summarise(
    rows: DataFrame, day: str, mean: Callable[[str], str], **extra_aggs: str
) -> DataFrame:
    measure_aggs = {}
    for measure, column in _SUMMARY_MEASURES.items():
        measure_aggs[f"avg_{measure}"] = mean(column)
        measure_aggs[f"max_{measure}"] = f"max({column})"
        measure_aggs[f"min_{measure}"] = f"min({column})"
    return rows.groupBy("city_id", *alias_exprs(aggregate_date=day)).agg(
        *alias_exprs(
            **measure_aggs,
            max_wind_gust="max(wind_gust_mps)",
            # The hourly windows overlap, so this overcounts rainfall. `analytics.rain.compute_daily_rainfall` does not.
            total_rainfall="sum(rain_1h_mm)",
            measurement_count="count(*)",
            **extra_aggs,
        )
    )
