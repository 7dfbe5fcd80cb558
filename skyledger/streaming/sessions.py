"""Sessionise messages by city and detect cities that have stopped reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import HOUR, add_seconds
from skyledger.functions.columns import alias_exprs
from skyledger.ingest.messages import parse_valid_messages
from skyledger.schemas import SchemaSpec, to_ddl
from skyledger.sources.files import Folder
from skyledger.streaming.running import StreamSettings

_SESSION: SchemaSpec = {
    "city_id": "bigint",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "messages": "bigint",
}
# Merge sessions before the shuffle; otherwise every message of a high-volume city would go to one task.
_LOCAL_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


class ReportingSessions:
    """Per-city session windows of valid messages received at most `gap_seconds` apart."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: StreamSettings,
        gap_seconds: int = 2 * HOUR,
    ):
        self._spark = spark
        self._path = path
        self._settings = settings
        self._pause_seconds = gap_seconds

    def start(self, messages: DataFrame) -> StreamingQuery:
        """Start a query that appends each session and evicts its state once the watermark passes its window."""
        sessions = (
            parse_valid_messages(messages)
            .withWatermark("received_at", self._settings.delay)
            .groupBy(
                "city_id",
                F.session_window("received_at", f"{self._pause_seconds} seconds"),
            )
            .agg(
                *alias_exprs(
                    session_start="min(received_at)",
                    session_end="max(received_at)",
                    messages="count(*)",
                )
            )
        )
        writer = (
            sessions.selectExpr(*_SESSION)
            .writeStream.format("parquet")
            .option("path", self._path)
        )
        return self._settings.start(
            self._spark, "sessions", writer, _LOCAL_MERGE_SETTINGS
        )

    def read(self) -> DataFrame:
        """Return the closed sessions, plus the open sessions from the state store.

        `gone_silent` flags a city's last session if it ended more than `gap_seconds` before the latest message
        from any city.
        """
        sessions = self._spark.read.schema(to_ddl(_SESSION)).parquet(self._path)
        checkpoint = self._settings.checkpoint_of("sessions")
        if Folder(self._spark, f"{checkpoint}/commits").holds_any("[0-9]"):
            state = self._spark.read.format("statestore").load(checkpoint)
            sessions = sessions.union(state.select("value.*").drop("session_window"))
        inactivity_cutoff = sessions.selectExpr(
            add_seconds("max(session_end)", -self._pause_seconds)
        ).scalar()
        return (
            sessions.select(
                "*",
                *alias_exprs(
                    is_last="session_end = max(session_end) OVER (PARTITION BY city_id)"
                ),
            )
            .withColumn(
                "gone_silent",
                F.col("is_last") & (F.col("session_end") < inactivity_cutoff),
            )
            .drop("is_last")
        )
