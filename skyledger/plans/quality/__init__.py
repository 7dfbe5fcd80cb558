"""Data quality reports for the feed, lake and warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.workspace import Workspace
from skyledger.quality import control, drift, feed, integrity, sensors
from skyledger.schemas import OBSERVATION_KEY
from skyledger.sources.lake import read_lake
from skyledger.sources.tables import DataFolder


def site_poll_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed polls and successful retries per site.

    Shows which sites are flaky or rate-limited and whether one retry is enough. Also identifies sites that are
    listed but never polled, or polled but not listed.
    """
    data = DataFolder(spark, data_dir)
    return feed.compute_poll_reliability(data.sites(), data.responses())


def site_city_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each polled site to the city returned by the API, and identify redundant sites.

    Sites are queried by coordinates, and several can resolve to the same city. The extra requests count against the
    rate limit and return only duplicates.
    """
    return feed.resolve_site_cities(DataFolder(spark, data_dir).responses())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages from offset gaps in each topic partition.

    The stream is configured to skip missing offsets, so the data loss is only visible here. Each gap includes the
    arrival times of the messages before and after it.
    """
    return feed.find_offset_gaps(DataFolder(spark, data_dir).topic.scan(spark))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types found in messages, including those not in the schema.

    The parser silently drops unknown fields and returns null for type mismatches. This report shows upstream schema
    drift and when it began.
    """
    return drift.detect_schema_drift(DataFolder(spark, data_dir).messages())


def repeated_poll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and revised observations per city.

    A high `repeat_share` means a city is polled too often. `revised_observations` counts cases where keeping the
    first record discards a different temperature.
    """
    return feed.summarise_duplicate_polls(DataFolder(spark, data_dir).messages())


def ingest_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ingestion delay by hour, using each observation's first arrival.

    Exact delay percentiles and the count of observations over ten minutes late show whether the watermark delay is
    sufficient. Negative delays indicate clock skew.
    """
    return feed.summarise_delay_by_hour(DataFolder(spark, data_dir).messages())


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in daily temperature and humidity caused by zero-filling missing values.

    Filled and measured zeros are indistinguishable in the lake, so this aggregates the raw messages per city and
    day, with and without zero-filling.
    """
    return feed.compute_zero_fill_bias(DataFolder(spark, data_dir).messages())


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, zeros, range and spread of each measure per day.

    Comparing days reveals fields that stop being populated or start to contain invalid values.
    """
    return sensors.profile_columns(DataFolder(spark, data_dir).lake())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages from unusually long gaps between a city's readings.

    Reporting rates vary widely, so the threshold is per city: a gap must exceed both ten minutes and three times
    the city's median reporting interval.
    """
    return sensors.find_reporting_gaps(DataFolder(spark, data_dir).lake())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings with identical values for each city.

    Constant temperature, pressure, humidity and wind over at least four readings and three hours is implausible,
    and suggests a stuck sensor or a cached response.
    """
    return sensors.find_stuck_runs(DataFolder(spark, data_dir).lake())


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers, such as spikes and filled zeros, per city and day.

    An outlier differs from the median by more than five median absolute deviations and more than five degrees.
    Unlike the mean and standard deviation, these statistics are robust to outliers.
    """
    return sensors.find_temperature_outliers(DataFolder(spark, data_dir).lake())


def publish_checked_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the lake with suspect values flagged and set to null, and return the checked measures.

    The table can be aggregated without further cleaning. All readings are kept, with flags marking temperature,
    humidity and wind speed as valid, out of range, from a stuck sensor or a daily outlier.
    """
    workspace = Workspace(spark, "checked-lake")
    control.publish_checked(
        DataFolder(spark, data_dir).lake(), workspace.lake, workspace.quarantine
    )
    measure_cols = (
        name
        for measure in control.MONITORED_MEASURES
        for name in (measure.column, measure.flag)
    )
    return read_lake(spark, workspace.lake, shape=control.CHECKED_ROW).select(
        *OBSERVATION_KEY, "row_id", *measure_cols
    )


def city_identity_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct names and coordinates for each city id.

    The dimension holds one row per id. `key_conflict` flags ids for which a load must choose between variants.
    """
    return integrity.find_identity_variants(DataFolder(spark, data_dir).lake())


def orphan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that are in the lake but missing from the city dimension.

    Loading their facts would violate the foreign key. Reports how much data is pending for each city and since when.
    """
    data = DataFolder(spark, data_dir)
    return integrity.find_orphan_cities(data.lake(), data.cities())


def reconcile_lake_and_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations that are missing from the warehouse, exist only there, or are duplicated.

    The counts per city and day show whether a backfill or repair is needed.
    """
    data = DataFolder(spark, data_dir)
    return integrity.reconcile(data.lake(), data.measurements())


def audit_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored aggregates against the underlying facts.

    Each city and day with facts is marked missing, count_differs, temperature_differs or ok, indicating whether a
    rebuild is needed.
    """
    data = DataFolder(spark, data_dir)
    return integrity.audit_aggregates(data.measurements(), data.aggregates())
