"""Plans for weather statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import (
    climate,
    conditions,
    daytime,
    overview,
    rain,
    series,
    wind,
)
from skyledger.plans.workspace import Workspace
from skyledger.sources.tables import DataFolder


def hourly_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperature to an hourly series, interpolating only across short gaps.

    Charts and models need a regular series. Gaps longer than six hours are left unfilled to avoid fabricating
    values, and `origin` distinguishes the cases.
    """
    return series.resample_hourly_temperatures(DataFolder(spark, data_dir).lake())


def rolling_day_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour temperature statistics and the maximum gust at each reading.

    Unlike daily aggregates, these do not reset at midnight. A reading exactly 24 hours old is excluded.
    """
    return series.compute_rolling_statistics(DataFolder(spark, data_dir).lake())


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-hour pressure change at each reading.

    A sharp drop indicates an approaching storm. Readings are irregular, so each is compared with the latest one
    from three to four hours earlier. The change is null if there is none.
    """
    return series.compute_pressure_tendency(DataFolder(spark, data_dir).lake())


def time_weighted_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rainfall without double-counting overlapping one-hour readings.

    Each reading covers the previous hour, so a simple sum is six times too high for a city that reports every ten
    minutes. `covered_seconds` gives the data coverage for the day.
    """
    return rain.compute_daily_rainfall(DataFolder(spark, data_dir).lake())


def rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes of continuous rain, with their duration and peak intensity.

    An episode ends at a dry reading or a reporting gap of more than two hours. Unlike daily totals, episodes
    distinguish a single downpour from scattered showers.
    """
    return rain.detect_rain_episodes(DataFolder(spark, data_dir).lake())


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather condition transitions between consecutive readings for each city.

    The probabilities show how persistent each condition is and what tends to follow it. Readings more than three
    hours apart are not compared.
    """
    return conditions.compute_condition_transitions(DataFolder(spark, data_dir).lake())


def daily_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather conditions per city and day, and identify the dominant one.

    This adds a categorical summary to the numeric daily aggregates. Unknown is never the dominant condition.
    """
    return conditions.count_daily_conditions(DataFolder(spark, data_dir).lake())


def daily_wind_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean wind vector per city and day.

    The arithmetic mean of 350 and 10 degrees is south, although both winds are northerly. Calm readings have no
    direction and are excluded.
    """
    return wind.compute_daily_wind_vector(DataFolder(spark, data_dir).lake())


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's wind distribution by compass sector and speed class.

    Returns the relative frequencies for a wind rose, with eight sectors and speed classes from calm to gale.
    """
    return wind.compute_wind_rose(DataFolder(spark, data_dir).lake())


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's diurnal profile by local hour.

    Applying each row's UTC offset makes hours comparable across time zones.
    """
    return daytime.compute_diurnal_profile(DataFolder(spark, data_dir).lake())


def day_night_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daytime and nighttime temperatures per city and day.

    Rows are classified by their own sunrise and sunset times, so the split is valid for any latitude and season.
    """
    return daytime.compare_day_night_temperatures(DataFolder(spark, data_dir).lake())


def country_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard summary by country and date, with subtotals and a grand total.

    `rollup_level` identifies which of the four aggregation levels a row belongs to. Country codes are compared
    ignoring case and spaces, and missing codes are grouped under `??`.
    """
    return overview.compute_country_day_rollup(DataFolder(spark, data_dir).lake())


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the main measures per country.

    These are used for alert thresholds and chart scales, where a single pass in bounded memory matters more than
    exact values.
    """
    return overview.compute_measure_quantiles(DataFolder(spark, data_dir).lake())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct city and observation counts.

    Distinct counts are not additive, but sketches can be merged, so weekly and overall counts do not need to rescan
    the lake.
    """
    sketches_df = overview.build_daily_sketches(DataFolder(spark, data_dir).lake())
    return overview.estimate_distinct_counts(
        Workspace(spark, "sketches").save(sketches_df)
    )


def approx_busiest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cities that account for a large share of each day's rows (heavy hitters).

    A city with 0.5% of a day's rows suggests runaway polling and produces an oversized partition. Row counts are
    estimated in bounded memory.
    """
    return overview.find_frequent_cities(DataFolder(spark, data_dir).lake())


def monthly_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily aggregates by month.

    Days are weighted by measurement count, so the means match those of the fact table without scanning it.
    """
    return climate.compute_monthly_summary(DataFolder(spark, data_dir).aggregates())


def daily_extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten hottest, coldest and gustiest cities for each day.

    Ranks are unique, with ties broken by ascending city id.
    """
    data = DataFolder(spark, data_dir)
    return climate.rank_extreme_cities(data.aggregates(), data.cities())


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heat waves using a per-city temperature threshold.

    No fixed threshold suits every climate. A heat wave is three or more consecutive days on which a city reaches
    the 90th percentile of its daily maxima.
    """
    return climate.detect_heat_waves(DataFolder(spark, data_dir).aggregates())


def record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a city broke its record for maximum temperature or gust speed.

    Thirty days of history are required, since nearly every early day would otherwise set a record.
    """
    return climate.find_record_breaking_days(DataFolder(spark, data_dir).aggregates())


def cumulative_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days, with year-to-date totals.

    Degree days measure how far the daily mean is below or above 18 degrees, and closely track energy demand.
    """
    return climate.compute_degree_days(DataFolder(spark, data_dir).aggregates())


def daily_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily mean temperature with a baseline of the previous thirty days.

    `z_score` makes stable and variable climates comparable. Days with fewer than fifteen baseline days are not
    scored.
    """
    return climate.compute_temperature_anomalies(
        DataFolder(spark, data_dir).aggregates()
    )


def temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the warming or cooling trend for each city.

    Fits a linear regression to the daily means. `r_squared` gives the proportion of variance explained by the
    trend.
    """
    return climate.compute_temperature_trends(DataFolder(spark, data_dir).aggregates())
