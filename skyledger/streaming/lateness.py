"""Metrics for late messages dropped by the lake stream's watermark."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming.listener import StreamingQueryProgress

from skyledger.functions.clock import epoch_to_timestamp, local_period_start
from skyledger.functions.columns import alias_exprs
from skyledger.ingest.messages import parse_valid_messages
from skyledger.sources.lake import BY_DATE, read_lake
from skyledger.streaming.deliveries import Deliveries
from skyledger.streaming.running import IMMEDIATE_TRIGGER, StreamSettings
from skyledger.streaming.to_lake import start_lake_stream


def replay_with_metrics(
    messages: DataFrame,
    period_seconds: int,
    staging_path: str,
    lake_path: str,
    settings: StreamSettings,
) -> DataFrame:
    """Replay stored messages through the lake stream, one delivery per received_at period, and report metrics.

    Returns the applied watermark and the counts of valid, late, duplicate and written messages per delivery.
    Counts are derived from the messages and the lake, because the query's own metrics overcount whenever
    a task is rerun.
    """
    delivery_expr = f"unix_seconds({local_period_start('received_at', period_seconds, settings.zone)})"
    deliveries = Deliveries(messages, staging_path, delivery_expr)
    query = start_lake_stream(
        deliveries.stream,
        lake_path,
        replace(settings, trigger=IMMEDIATE_TRIGGER),
        BY_DATE,
    )
    watermark_entries = ", ".join(
        f"{delivery_id}L, {_watermark(progress)}"
        for delivery_id, progress in deliveries.feed(query).items()
    )

    watermark_expr = f"try_element_at(CAST(map({watermark_entries}) AS map<bigint, bigint>), delivery)"
    written_messages = read_lake(messages.sparkSession, lake_path).selectExpr(
        "row_id AS message_id", "true AS written"
    )
    return (
        parse_valid_messages(messages)
        .select(
            "message_id",
            "dt",
            *alias_exprs(delivery=delivery_expr, watermark=watermark_expr),
        )
        .join(written_messages, "message_id", "left")
        .groupBy(
            *alias_exprs(
                delivery_start=epoch_to_timestamp("delivery"),
                watermark=epoch_to_timestamp("watermark"),
            )
        )
        .agg(
            *alias_exprs(
                valid_messages="count(*)",
                late_messages="count_if(dt <= watermark)",
                repeated_messages="count_if(written IS NULL AND (dt <= watermark) IS NOT TRUE)",
                written_rows="count(written)",
            )
        )
    )


def _watermark(progress: StreamingQueryProgress) -> str:
    """Return SQL for a batch's watermark in epoch seconds. Spark reports 0 before any event, which maps to NULL."""
    seconds = int(datetime.fromisoformat(progress.eventTime["watermark"]).timestamp())
    return f"bigint({seconds or 'NULL'})"
