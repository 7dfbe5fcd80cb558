"""Wind alerts with hysteresis: separate open and clear thresholds prevent flapping."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import epoch_to_timestamp
from skyledger.functions.columns import alias_exprs
from skyledger.ingest.messages import (
    get_arrival_columns,
    arrival_order,
    parse_valid_messages,
)
from skyledger.lake.readings import with_previous_values
from skyledger.operators.dedup import first_per_key
from skyledger.operators.extent import aggregate_scalar
from skyledger.schemas import OBSERVATION_KEY, SchemaSpec
from skyledger.scratch import ScratchFolder
from skyledger.session import side_by_side
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.versioned import VersionedTable
from skyledger.streaming.running import StreamSettings

_READING: SchemaSpec = {
    "city_id": "bigint",
    "observed_at": "timestamp",
    "message_id": "bigint",
    "speed": "double",
    "weight": "bigint",
}
_ALERT: SchemaSpec = {
    "city_id": "bigint",
    "opened_at": "timestamp",
    "cleared_at": "timestamp",
    "peak_speed": "double",
    "observations": "bigint",
}


@dataclass(frozen=True)
class Thresholds:
    """Wind speed thresholds in m/s. An alert opens at or above `open_from` and clears below `clear_below`."""

    open_from: float = 8.0
    clear_below: float = 5.5
    plausible_up_to: float = 120.0


class WindAlerts:
    """Per-city wind alerts, evaluated in event-time order rather than arrival order.

    Per-key state would send a high-volume city's whole backlog through one task. Instead, each batch is combined
    with a small state table and processed one day per task. The state table holds the readings after the
    watermark, plus one weighted reading that summarises the finalised part of each open alert.
    Readings that arrive at or before the watermark are late and cannot change an alert. They go to the
    `late_readings` table of `quarantine`, which is stored alongside the alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: StreamSettings,
        thresholds: Thresholds = Thresholds(),
    ):
        self._spark = spark
        self._settings = settings
        self._thresholds = thresholds
        self.quarantine = Quarantine(f"{path}/quarantine")
        self._final = VersionedTable(spark, f"{path}/final", _ALERT)
        self._provisional = VersionedTable(spark, f"{path}/provisional", _ALERT)
        self._carried = VersionedTable(
            spark, settings.checkpoint_of("wind_readings"), _READING
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        """Start a query that writes each alert in the batch where it opens and updates it until it clears."""
        readings = parse_valid_messages(messages, "wind").select(
            "city_id",
            *get_arrival_columns(messages),
            *alias_exprs(
                observed_at=epoch_to_timestamp("dt"), speed="wind_speed", weight="1L"
            ),
        )
        writer = readings.filter("observed_at IS NOT NULL").writeStream.foreachBatch(
            self._advance
        )
        return self._settings.start(self._spark, "wind_alerts", writer)

    def read(self) -> DataFrame:
        """Return all alerts. `cleared_at` is null for open alerts."""
        return self._final.read().union(self._provisional.read())

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self._carried.last_batch():
            return
        state = self._carried.read()
        incoming = batch.select(
            "*", *alias_exprs(late=f"(observed_at <= {self._watermark(state)}) IS TRUE")
        )
        # State rows have a null broker timestamp, so they sort before any incoming duplicate.
        combined = state.select("*", *alias_exprs(late="false")).unionByName(
            incoming, allowMissingColumns=True
        )
        with ScratchFolder(self._spark) as scratch:
            deduplicated = scratch.keep(
                first_per_key(
                    combined, [*OBSERVATION_KEY, "late"], arrival_order(combined)
                )
            )
            readings = deduplicated.filter("NOT late").select(*_READING)
            late_readings = deduplicated.filter("late").selectExpr(
                *OBSERVATION_KEY, "message_id", "speed", "'late' AS reason"
            )
            watermark = self._watermark(readings)
            alerts = scratch.keep(
                self._alerts(readings, settled=f"observed_at <= {watermark}")
            )
            provisional = alerts.filter(f"(cleared_at <= {watermark}) IS NOT TRUE")
            side_by_side(
                self._spark,
                lambda: self._final.append(
                    alerts.filter(f"cleared_at <= {watermark}"), batch_id
                ),
                lambda: self._provisional.replace(provisional, batch_id),
                lambda: self.quarantine.add("late_readings", late_readings),
            )
            compacted_readings = provisional.filter(f"opened_at <= {watermark}").select(
                "city_id",
                *alias_exprs(
                    observed_at="opened_at",
                    message_id="0L",
                    speed="settled_peak",
                    weight="settled_weight",
                ),
            )
            # Write the state last, because it marks the batch as committed.
            self._carried.replace(
                readings.filter(f"observed_at > {watermark}").unionByName(
                    compacted_readings
                ),
                batch_id,
            )
        self._provisional.tidy()
        self._carried.tidy()

    def _watermark(self, readings: DataFrame) -> str:
        latest_epoch = aggregate_scalar(readings, "unix_seconds(max(observed_at))")
        return (
            "timestamp(NULL)"
            if latest_epoch is None
            else f"timestamp_seconds({latest_epoch - self._settings.delay_seconds}L)"
        )

    def _alerts(self, readings: DataFrame, settled: str) -> DataFrame:
        """Aggregate readings into alerts.

        There is at most one alert between consecutive readings below the clear threshold. It starts at the first
        reading that reaches the open threshold.
        """
        is_calm = f"speed < {self._thresholds.clear_below}"
        is_strong = f"speed >= {self._thresholds.open_from}"
        return (
            with_previous_values(
                readings.filter(
                    f"speed >= 0 AND speed <= {self._thresholds.plausible_up_to}"
                ),
                last_calm=f"if({is_calm}, observed_at, NULL)",
                last_strong=f"if({is_strong}, observed_at, NULL)",
            )
            .filter(
                f"{is_strong} OR coalesce(last_strong > last_calm, last_strong IS NOT NULL)"
            )
            .groupBy("city_id", "last_calm")
            .agg(
                *alias_exprs(
                    opened_at="min(observed_at)",
                    cleared_at=f"max(observed_at) FILTER (WHERE {is_calm})",
                    peak_speed="max(speed)",
                    observations=f"sum(weight) FILTER (WHERE NOT {is_calm})",
                    settled_peak=f"max(speed) FILTER (WHERE {settled})",
                    settled_weight=f"sum(weight) FILTER (WHERE {settled})",
                )
            )
        )
