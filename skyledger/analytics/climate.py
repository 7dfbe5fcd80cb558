"""Long-term climate statistics computed from the stored daily aggregates.

That table has one row per city and day, so the size of a per-city window partition is bounded by the number
of days, regardless of observation volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.columns import alias_exprs
from skyledger.functions.numbers import to_tenths


def compute_monthly_summary(aggregates: DataFrame) -> DataFrame:
    """Aggregate by city and month, weighting daily averages by measurement count."""
    weighted_avg_exprs = {
        name: f"double(sum({name} * measurement_count)) / sum(measurement_count)"
        for name in ("avg_temperature", "avg_humidity", "avg_pressure")
    }
    return (
        aggregates.filter("measurement_count > 0")
        .groupBy("city_id", *alias_exprs(month_start="trunc(aggregate_date, 'month')"))
        .agg(
            *alias_exprs(
                day_count="count(*)",
                measurements="sum(measurement_count)",
                **weighted_avg_exprs,
                max_temperature="max(max_temperature)",
                min_temperature="min(min_temperature)",
                hottest_date="min(struct(-max_temperature, aggregate_date)).aggregate_date",
                rainy_days="count_if(total_rainfall > 0)",
            )
        )
    )


def rank_extreme_cities(
    aggregates: DataFrame, cities: DataFrame, places: int = 10
) -> DataFrame:
    """Rank each day's hottest, coldest and gustiest cities. Each task keeps only its local top N before the shuffle."""
    unpivot_expr = """
        stack(3, 'hottest', -1, CAST(max_temperature AS decimal(5, 2)),
                 'coldest', 1, CAST(min_temperature AS decimal(5, 2)),
                 'gustiest', -1, max_wind_gust) AS (category, direction, measure_value)"""
    rank_expr = "row_number() OVER (PARTITION BY aggregate_date, category ORDER BY direction * measure_value, city_id)"
    return (
        aggregates.selectExpr("aggregate_date", "city_id", unpivot_expr)
        .filter("measure_value IS NOT NULL")
        .select("*", *alias_exprs(place=rank_expr))
        .filter(f"place <= {places}")
        .join(cities, "city_id", "left")
        .select(
            "aggregate_date",
            "category",
            "place",
            "city_id",
            "city_name",
            "measure_value",
        )
    )


def detect_heat_waves(
    aggregates: DataFrame, percent: int = 90, least_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days with highs at or above the given percentile of the city's daily highs."""
    city_partition = "PARTITION BY city_id"
    reaches_percentile = f"row_number() OVER ({city_partition} ORDER BY max_temperature) * 100 >= count(*) OVER ({city_partition}) * {percent}"
    return (
        aggregates.select(
            "city_id",
            "aggregate_date",
            "max_temperature",
            *alias_exprs(in_upper_part=reaches_percentile),
        )
        .select(
            "*",
            *alias_exprs(
                threshold=f"min(if(in_upper_part, max_temperature, NULL)) OVER ({city_partition})"
            ),
        )
        .filter("max_temperature >= threshold")
        .select(
            "*",
            *alias_exprs(
                wave=f"unix_date(aggregate_date) - row_number() OVER ({city_partition} ORDER BY aggregate_date)"
            ),
        )
        .groupBy("city_id", "wave")
        .agg(
            *alias_exprs(
                start_date="min(aggregate_date)",
                end_date="max(aggregate_date)",
                day_count="int(count(*))",
                threshold="max(threshold)",
                peak_temperature="max(max_temperature)",
            )
        )
        .filter(f"day_count >= {least_days}")
        .drop("wave")
    )


def find_record_breaking_days(
    aggregates: DataFrame, least_history_days: int = 30
) -> DataFrame:
    """Return days that set a city's high temperature or wind gust record, along with the previous record."""
    unpivot_expr = """
        stack(2, 'heat', CAST(max_temperature AS decimal(5, 2)),
                 'gust', max_wind_gust) AS (record_kind, record_value)"""
    window_spec = "PARTITION BY city_id, record_kind ORDER BY aggregate_date"
    history_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        aggregates.selectExpr("city_id", "aggregate_date", unpivot_expr)
        .filter("record_value IS NOT NULL")
        .select(
            "*",
            *alias_exprs(
                history_days=f"count(*) {history_window}",
                previous_value=f"max(record_value) {history_window}",
            ),
        )
        .filter("history_days = 0 OR record_value > previous_value")
        .select(
            "*", *alias_exprs(previous_date=f"lag(aggregate_date) OVER ({window_spec})")
        )
        .filter(f"history_days >= {least_history_days}")
        .select(
            "city_id",
            "record_kind",
            "aggregate_date",
            "record_value",
            "previous_value",
            "previous_date",
        )
    )


def compute_degree_days(aggregates: DataFrame, base_celsius: float = 18) -> DataFrame:
    """Compute heating and cooling degree days with year-to-date totals."""
    ytd_window = (
        "OVER (PARTITION BY city_id, year(aggregate_date) ORDER BY aggregate_date)"
    )
    return aggregates.selectExpr(
        "city_id",
        "aggregate_date",
        f"CAST(greatest({base_celsius} - avg_temperature, 0) AS decimal(5, 1)) AS heating_degrees",
        f"CAST(greatest(avg_temperature - {base_celsius}, 0) AS decimal(5, 1)) AS cooling_degrees",
    ).selectExpr(
        "*",
        f"CAST(sum(heating_degrees) {ytd_window} AS decimal(15, 1)) AS heating_to_date",
        f"CAST(sum(cooling_degrees) {ytd_window} AS decimal(15, 1)) AS cooling_to_date",
    )


def compute_temperature_anomalies(
    aggregates: DataFrame, baseline_days: int = 30, least_days: int = 15
) -> DataFrame:
    """Compute daily mean temperature anomalies against each city's trailing baseline, in degrees and as z-scores."""
    baseline_window = f"""OVER (
        PARTITION BY city_id ORDER BY unix_date(aggregate_date) RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING
    )"""
    # Summing integer tenths of a degree is exact, so a constant baseline has a standard deviation of exactly 0.
    baseline_aggs = alias_exprs(
        n=f"count(*) {baseline_window}",
        total=f"sum(tenths) {baseline_window}",
        squares=f"sum(tenths * tenths) {baseline_window}",
    )
    anomaly_tenths = f"if(n >= {least_days}, (n * tenths - total) / n, NULL)"
    stddev_tenths = "sqrt(try_divide(n * squares - total * total, n * (n - 1)))"
    return (
        aggregates.select(
            "city_id",
            "aggregate_date",
            *alias_exprs(tenths=to_tenths("avg_temperature")),
        )
        .select("*", *baseline_aggs)
        .select(
            "city_id",
            "aggregate_date",
            *alias_exprs(
                baseline_days="int(n)",
                anomaly=f"{anomaly_tenths} / 10",
                z_score=f"try_divide({anomaly_tenths}, {stddev_tenths})",
            ),
        )
    )


def compute_temperature_trends(aggregates: DataFrame) -> DataFrame:
    """Fit a least-squares linear trend to each city's daily mean temperatures."""
    slope_expr = "regr_slope(temperature, day)"
    return (
        aggregates.select(
            "*",
            *alias_exprs(
                day="unix_date(aggregate_date)", temperature="double(avg_temperature)"
            ),
        )
        .groupBy("city_id")
        .agg(
            *alias_exprs(
                first_date="min(aggregate_date)",
                day_count="count(*)",
                slope_per_day=slope_expr,
                start_temperature=f"avg(temperature) + {slope_expr} * (min(day) - avg(day))",
                r_squared="if(min(temperature) < max(temperature), regr_r2(temperature, day), NULL)",
            )
        )
    )
