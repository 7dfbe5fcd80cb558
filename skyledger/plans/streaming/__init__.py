"""Streaming jobs that run over stored tables until all available input is processed."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import HOUR, local_date
from skyledger.functions.columns import alias_exprs
from skyledger.ingest import collector
from skyledger.lake.readings import CITY_DAY
from skyledger.plans.workspace import Workspace
from skyledger.schemas import HOURLY_LAKE_ROW, LAKE_ROW, OBSERVATION_KEY
from skyledger.sources.channels import LandingFolder
from skyledger.sources.lake import LakeStream, read_lake
from skyledger.sources.tables import DataFolder
from skyledger.streaming import to_warehouse
from skyledger.streaming.deliveries import Deliveries
from skyledger.streaming.delivery_audit import DeliveryAudit
from skyledger.streaming.lateness import replay_with_metrics
from skyledger.streaming.live_tables import (
    CurrentConditions,
    DailyAggregates,
    SlidingStatistics,
)
from skyledger.streaming.partitions import FirstArrivals
from skyledger.streaming.running import await_queries
from skyledger.streaming.sessions import ReportingSessions
from skyledger.streaming.wind_alerts import WindAlerts
from skyledger.warehouse.model import AGGREGATES, CITIES, MEASUREMENTS

BATCHES = 3


def stream_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in six-hour batches and count the late, duplicate and written messages in each.

    This measures the data loss caused by the ten-minute watermark. A message is late if its event time is at least
    ten minutes behind the maximum event time of the previous batches.
    """
    messages = DataFolder(spark, data_dir).messages()
    workspace = Workspace(spark, "late-drop")
    return replay_with_metrics(
        messages, 6 * HOUR, workspace.staging, workspace.lake, workspace.settings
    )


def messages_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a new lake, load a new warehouse from it, and return the daily aggregates.

    This bootstraps a deployment from its retained messages and shows that the stream and the load are consistent.
    Each aggregate includes the first observed name of its city.
    """
    messages = DataFolder(spark, data_dir).message_stream()
    workspace = Workspace(spark, "whole-route")
    to_warehouse.messages_to_warehouse(
        messages,
        workspace.lake,
        workspace.warehouse,
        workspace.quarantine,
        workspace.settings,
    )
    with_city = workspace.warehouse.read(AGGREGATES).join(
        workspace.warehouse.read(CITIES), "city_id"
    )
    return with_city.selectExpr(*AGGREGATES.columns, "city_name")


def stream_lake_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cities and facts from the lake in micro-batches, and summarise the facts per city and day.

    Unlike a nightly load, the stream also picks up late-arriving lake rows. appended_rows counts only the facts
    added by this run.
    """
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "warehouse-stream")
    warehouse = workspace.warehouse
    warehouse.copy_from(data, CITIES, MEASUREMENTS)
    last_id = warehouse.last_id(MEASUREMENTS)
    deliveries = Deliveries.in_id_ranges(
        data.lake(), workspace.staging, "row_id", BATCHES
    )
    lake = LakeStream(deliveries.stream)
    deliveries.feed(
        to_warehouse.start_warehouse_stream(
            lake, warehouse, workspace.quarantine, workspace.continuous
        )
    )

    agg_exprs = {
        "fact_rows": "count(*)",
        "appended_rows": f"count_if(measurement_id > {last_id})",
        "temperature_sum": "CAST(sum(temperature_celsius) AS decimal(18, 1))",
    }
    return (
        warehouse.read(MEASUREMENTS)
        .groupBy("city_id", *alias_exprs(local_date=local_date("observed_at")))
        .agg(*alias_exprs(**agg_exprs))
        .join(warehouse.read(CITIES), "city_id", "left")
        .selectExpr(*CITY_DAY, "city_name", *agg_exprs)
    )


def stream_sliding_hour_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return per-country statistics over sliding one-hour windows.

    The results feed a live dashboard: windows slide every ten minutes and can be read while still open. Observations
    are deduplicated but not rounded or null-filled, and those without a country are excluded.
    """
    workspace = Workspace(spark, "sliding")
    statistics = SlidingStatistics(spark, workspace.output, workspace.settings)
    await_queries(statistics.start(DataFolder(spark, data_dir).message_stream()))
    return statistics.read()


def stream_daily_aggregate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily aggregates for each micro-batch of the topic, and return them.

    This makes the current day's aggregates available before the nightly load. Values are rounded and null-filled as
    in the lake, and late observations still update their day's aggregate.
    """
    workspace = Workspace(spark, "live-aggregates")
    aggregates = DailyAggregates(spark, workspace.output, workspace.continuous)
    deliveries = Deliveries.in_id_ranges(
        DataFolder(spark, data_dir).messages(), workspace.staging, "message_id", BATCHES
    )
    deliveries.feed(aggregates.start(deliveries.stream))
    return aggregates.read()


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return the latest weather per city as the topic is consumed in micro-batches.

    Recency is based on event time, so a late message never overwrites a newer observation. Cities missing from the
    dimension are included with a null stored_name.
    """
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "current-conditions")
    conditions = CurrentConditions(spark, workspace.output, workspace.continuous)
    deliveries = Deliveries.in_id_ranges(
        data.messages(), workspace.staging, "message_id", BATCHES
    )
    deliveries.feed(conditions.start(deliveries.stream, data))
    return conditions.read()


def stream_merge_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's partitions, with every other partition lagging one batch, and return the first arrivals.

    Unkeyed messages are spread across partitions, so only the broker timestamp identifies the earliest copy.
    Each observation includes its number of copies and the number of partitions they appear in.
    """
    messages = DataFolder(spark, data_dir).messages()
    workspace = Workspace(spark, "merge-partitions")
    arrivals = FirstArrivals(spark, workspace.output, workspace.continuous)
    deliveries = Deliveries.in_id_ranges(
        messages, workspace.staging, "topic_offset", BATCHES - 1, "topic_partition % 2"
    )
    deliveries.feed(arrivals.start(deliveries.stream))
    metadata_columns = ("received_at", "topic_partition", "topic_offset")
    return arrivals.read().select(
        *OBSERVATION_KEY,
        *metadata_columns,
        "temperature_celsius",
        "copies",
        "partition_count",
    )


def stream_wind_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and clear wind alerts from the topic, and return all alerts.

    Alerts use hysteresis to avoid flapping in gusty weather: they open at 8 m/s and clear only below 5.5 m/s.
    Physically impossible speeds are ignored.
    """
    workspace = Workspace(spark, "wind-alerts")
    alerts = WindAlerts(spark, workspace.output, workspace.settings)
    await_queries(alerts.start(DataFolder(spark, data_dir).message_stream()))
    return alerts.read()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise messages by city and return all sessions, flagging cities that have stopped reporting.

    A session ends after more than two hours without a message from its city. gone_silent flags the feeds that
    need investigation.
    """
    workspace = Workspace(spark, "sessions")
    sessions = ReportingSessions(spark, workspace.output, workspace.settings)
    await_queries(sessions.start(DataFolder(spark, data_dir).message_stream()))
    return sessions.read()


def stream_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match collector responses to topic messages, and return the number of on-time deliveries per response.

    A delivery is on time if a message with the same observation arrived within ten minutes of the fetch. Responses
    with no match were lost or delayed between the collector and the topic.
    """
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "delivery-audit")
    audit = DeliveryAudit(spark, workspace.output, workspace.settings)
    await_queries(audit.start(data.response_stream(), data.message_stream()))
    return audit.read()
