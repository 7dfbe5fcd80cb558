"""Detect observations that the collector fetched but that did not reach the topic in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import MICROS_PER_SECOND, MINUTE, epoch_to_timestamp
from skyledger.functions.columns import alias_exprs, all_not_null
from skyledger.ingest.collector import IS_SUCCESSFUL
from skyledger.ingest.messages import parse_valid_messages
from skyledger.operators.sequences import with_rolling_aggregates
from skyledger.schemas import SchemaSpec
from skyledger.scratch import ScratchFolder
from skyledger.session import side_by_side
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.versioned import VersionedTable
from skyledger.streaming.running import StreamSettings

# An event is either a fetch (response_id is set) or the arrival of messages (response_id is null).
_EVENT: SchemaSpec = {
    "city_id": "bigint",
    "dt": "bigint",
    "time": "timestamp",
    "response_id": "bigint",
    "messages": "bigint",
}
_AUDIT_RESULT: SchemaSpec = {
    "response_id": "bigint",
    "city_id": "bigint",
    "observed_at": "timestamp",
    "matching_messages": "bigint",
    "first_received_at": "timestamp",
}


class DeliveryAudit:
    """Match each successful response to messages for the same observation that arrive within `grace_seconds`.

    A stream-stream join would pair every fetch of a frequently polled observation with each of its messages,
    and would withhold unmatched fetches until later data advanced the watermark. Instead, both streams are
    unioned into one timeline per observation, and matches are counted with running totals. Events are retained
    across batches until the slower stream's watermark shows that they can no longer match. Events arriving
    after that go to the `late_events` table in `quarantine`, stored alongside the audit results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: StreamSettings,
        grace_seconds: int = 10 * MINUTE,
    ):
        self._spark = spark
        self._settings = settings
        self._grace_seconds = grace_seconds
        self.quarantine = Quarantine(f"{path}/quarantine")
        self._final = VersionedTable(spark, f"{path}/final", _AUDIT_RESULT)
        self._provisional = VersionedTable(spark, f"{path}/provisional", _AUDIT_RESULT)
        self._carried = VersionedTable(
            spark, settings.checkpoint_of("delivery_events"), _EVENT
        )

    def start(self, responses: DataFrame, messages: DataFrame) -> StreamingQuery:
        """Start a query that audits each response on arrival and re-evaluates it while matches are still possible."""
        fetches = responses.filter(
            f"{IS_SUCCESSFUL} AND {all_not_null('body.id', 'body.dt')}"
        ).selectExpr("body.id", "body.dt", "fetched_at", "response_id", "0L")
        arrivals = parse_valid_messages(messages).selectExpr(
            "city_id", "dt", "received_at", "bigint(NULL)", "1L"
        )
        events = fetches.union(arrivals).toDF(*_EVENT)
        return self._settings.start(
            self._spark,
            "delivery_audit",
            events.writeStream.foreachBatch(self._advance),
        )

    def read(self) -> DataFrame:
        """Return one row per response. matching_messages is 0 if it was not delivered or is still pending."""
        return self._final.read().union(self._provisional.read())

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self._carried.last_batch():
            return
        retained_events = self._carried.read()
        all_events = retained_events.select("*", *alias_exprs(late="false")).union(
            batch.select("*", *alias_exprs(late=self._is_over(retained_events)))
        )
        grouped_events = all_events.groupBy(
            "city_id", "dt", "time", "response_id", "late"
        )
        with ScratchFolder(self._spark) as scratch:
            merged_events = scratch.keep(
                grouped_events.agg(*alias_exprs(messages="sum(messages)"))
            )
            events = merged_events.filter("NOT late").select(*_EVENT)
            late_events = merged_events.filter("late").selectExpr(
                *_EVENT, "'late' AS reason"
            )
            is_expired, audit_results = side_by_side(
                self._spark,
                lambda: self._is_over(events),
                lambda: scratch.keep(self._verdicts(events)),
            )
            side_by_side(
                self._spark,
                lambda: self._final.append(audit_results.filter(is_expired), batch_id),
                lambda: self._provisional.replace(
                    audit_results.filter(f"NOT {is_expired}"), batch_id
                ),
                lambda: self.quarantine.add("late_events", late_events),
            )
            # Write the retained events last, since this marks the batch as committed.
            self._carried.replace(events.filter(f"NOT {is_expired}"), batch_id)
        self._provisional.tidy()
        self._carried.tidy()

    def _is_over(self, events: DataFrame) -> str:
        """Return a SQL predicate for events too old to match any future event from either stream."""
        max_event_times = events.selectExpr(
            "unix_micros(max(time) FILTER (WHERE response_id IS NULL))",
            "unix_micros(max(time) FILTER (WHERE response_id IS NOT NULL))",
        ).first()
        if any(time is None for time in max_event_times):
            return "false"
        cutoff_micros = (
            min(max_event_times)
            - (self._settings.delay_seconds + self._grace_seconds) * MICROS_PER_SECOND
        )
        return f"(time < timestamp_micros({cutoff_micros}L))"

    def _verdicts(self, events: DataFrame) -> DataFrame:
        aggregations = {
            "matching_messages": ("sum", "messages"),
            "first_received_at": ("min", "if(messages > 0, time, NULL)"),
        }
        # Negating time makes the trailing window look forward. The extra microsecond makes its end inclusive.
        window_micros = self._grace_seconds * MICROS_PER_SECOND + 1
        matched = with_rolling_aggregates(
            events, ["city_id", "dt"], "-unix_micros(time)", window_micros, aggregations
        )
        return matched.filter("response_id IS NOT NULL").select(
            "*", *alias_exprs(observed_at=epoch_to_timestamp("dt"))
        )
