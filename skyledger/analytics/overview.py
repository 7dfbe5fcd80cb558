"""Lake-wide dashboard metrics: an exact rollup and approximate aggregates from fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from skyledger.functions.columns import alias_exprs
from skyledger.lake.readings import CITY_DAY, values

QUANTILE_MEASURES = (
    "temperature_celsius",
    "pressure_hpa",
    "humidity_percent",
    "wind_speed_mps",
    "wind_gust_mps",
)

_PERCENTILES = (5, 50, 95, 99)
# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_country_day_rollup(lake: DataFrame) -> DataFrame:
    """Aggregate metrics by country and date, with subtotals for each dimension and a grand total."""
    level_expr = "array('country_day', 'country', 'day', 'total')[int(grouping_id())]"
    agg_exprs = {
        "lake_rows": "sum(reports)",
        "city_count": "count(DISTINCT city_id)",
        "avg_temperature": "try_divide(sum(temperature_sum), sum(temperatures))",
        "max_wind_gust": "max(gust)",
        "rain_share": "sum(wet) / sum(reports)",
    }
    # Pre-aggregate by city and day, because the cube expands each input row into four.
    return (
        values(
            lake,
            CITY_DAY,
            "country_code",
            "temperature_celsius",
            "wind_gust_mps",
            "rain_1h_mm",
        )
        .groupBy(*CITY_DAY, "country_code")
        .agg(
            *alias_exprs(
                reports="count(*)",
                temperatures="count(temperature_celsius)",
                temperature_sum="sum(temperature_celsius)",
                gust="max(wind_gust_mps)",
                wet="count_if(rain_1h_mm > 0)",
            )
        )
        .select(
            "*",
            *alias_exprs(
                country="coalesce(nullif(upper(trim(country_code)), ''), '??')"
            ),
        )
        .cube("country", "local_date")
        .agg(*alias_exprs(rollup_level=level_expr, **agg_exprs))
        .selectExpr("rollup_level", "country", "local_date", *agg_exprs)
    )


def compute_measure_quantiles(lake: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles per country and measure. Each is an observed value within `rank_error` of the target rank."""
    quantiles_expr = (
        f"array({', '.join(str(percentile / 100) for percentile in _PERCENTILES)})"
    )
    summary_structs = ", ".join(
        f"struct('{measure}' AS measure, count({measure}) AS value_count, "
        f"percentile_approx(double({measure}), {quantiles_expr}, {math.ceil(1 / rank_error)}) AS estimates)"
        for measure in QUANTILE_MEASURES
    )
    percentile_exprs = (
        f"estimates[{index}] AS p{percentile:02d}"
        for index, percentile in enumerate(_PERCENTILES)
    )
    return (
        values(lake, ("country_code",), *QUANTILE_MEASURES)
        .groupBy("country_code")
        .agg(*alias_exprs(summaries=f"array({summary_structs})"))
        .selectExpr("country_code", "inline(summaries)")
        .filter("value_count > 0")
        .selectExpr("country_code", "measure", "value_count", *percentile_exprs)
    )


def build_daily_sketches(lake: DataFrame) -> DataFrame:
    """Build daily row counts and mergeable HyperLogLog sketches of cities and observations."""
    return (
        values(lake, (*CITY_DAY, "observed_at"))
        .groupBy("local_date")
        .agg(
            *alias_exprs(
                lake_rows="count(*)",
                cities=f"hll_sketch_agg(city_id, {_HLL_LG_CONFIG_K})",
                observations=f"hll_sketch_agg(xxhash64(city_id, observed_at), {_HLL_LG_CONFIG_K})",
            )
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct city and observation counts from `build_daily_sketches` output."""
    periods_expr = "stack(3, 'day', local_date, 'week', trunc(local_date, 'week'), 'all', NULL) AS (period_kind, start)"
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy("period_kind", "start")
        .agg(
            *alias_exprs(
                period_start="coalesce(start, min(local_date))",
                lake_rows="sum(lake_rows)",
                city_estimate="hll_sketch_estimate(hll_union_agg(cities))",
                observation_estimate="hll_sketch_estimate(hll_union_agg(observations))",
            )
        )
        .drop("start")
    )


def find_frequent_cities(lake: DataFrame, share: float = 0.005) -> DataFrame:
    """Find heavy hitters: all cities with at least `share` of a day's rows, and none with less than `share / 2`.

    A frequent-items sketch with n counters has a maximum error of 3.5 / n of the row count. The sketch is sized
    to keep that error within `share / 10`, and the filter threshold is the midpoint of the two bounds.
    """
    max_items_tracked = math.ceil(35 / share)
    top_k = math.ceil(2 / share)
    return (
        values(lake, CITY_DAY)
        .groupBy("local_date")
        .agg(
            *alias_exprs(
                day_rows="count(*)",
                busiest=f"approx_top_k(city_id, {top_k}, {max_items_tracked})",
            )
        )
        .selectExpr(
            "local_date", "day_rows", "inline(busiest) AS (city_id, estimated_rows)"
        )
        .filter(f"estimated_rows >= {0.75 * share}D * day_rows")
        .select("local_date", "city_id", "day_rows", "estimated_rows")
    )
