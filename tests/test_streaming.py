"""Tests for behaviour across micro-batches: watermarks, state, restarts and batch replays.

The malformed payloads in this module are synthetic.
"""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from skyledger.functions.clock import DateRange
from skyledger.schemas import LAKE_ROW, RESPONSE
from skyledger.session import configured
from skyledger.sources.lake import LakeStream, read_lake
from skyledger.sources.versioned import VersionedTable
from skyledger.streaming.delivery_audit import DeliveryAudit
from skyledger.streaming.live_tables import (
    CurrentConditions,
    DailyAggregates,
    SlidingStatistics,
)
from skyledger.streaming.partitions import FirstArrivals
from skyledger.streaming.running import StreamSettings, await_queries
from skyledger.streaming.sessions import ReportingSessions
from skyledger.streaming.to_warehouse import start_warehouse_stream
from skyledger.streaming.wind_alerts import WindAlerts
from skyledger.warehouse.load import backfill
from skyledger.warehouse.model import CITIES, MEASUREMENTS
from skyledger.warehouse.store import FolderWarehouse
from tests.builders import (
    FileStreamSource,
    local_timestamp,
    make_document,
    make_lake_row,
    make_message,
    messages,
    table,
)
from tests.support import collect_sorted


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def topic(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "topic")


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "checkpoint"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def crash_once_after(monkeypatch, target: object, name: str) -> None:
    """Patch a function to raise after its next call completes, simulating a crash before the checkpoint commit."""
    original = getattr(target, name)

    def call_then_raise(*args):
        monkeypatch.setattr(target, name, original)
        original(*args)
        raise ConnectionError("crash")

    monkeypatch.setattr(target, name, call_then_raise)


@pytest.fixture
def run_with_replay(monkeypatch):
    """Return a runner that fails a job after its batch is written, then restarts it to replay the batch."""

    def run(start_query) -> None:
        crash_once_after(monkeypatch, VersionedTable, "tidy")
        with pytest.raises(Exception, match="crash"):
            await_queries(start_query())
        await_queries(start_query())

    return run


def make_reading(
    time_str: str, kelvin: float = 300.0, speed: float = 1.0, city_id: int = 1
) -> dict:
    return make_document(
        city_id, local_timestamp(time_str), main={"temp": kelvin}, wind={"speed": speed}
    )


def test_replayed_batch_validates_earlier_rows_of_new_city_consistently(
    spark, tmp_path, output, quarantine, settings, run_with_replay
):
    lake = FileStreamSource(spark, tmp_path / "lake", LAKE_ROW)
    warehouse = FolderWarehouse(spark, output)
    lake.add(
        make_lake_row(1, local_timestamp("10:00"), row_id=1, city_name=None),
        make_lake_row(1, local_timestamp("11:00"), row_id=2),
    )
    run_with_replay(
        lambda: start_warehouse_stream(
            LakeStream(lake.stream), warehouse, quarantine, settings
        )
    )
    assert collect_sorted(warehouse.read(CITIES), "city_id") == [1]
    assert collect_sorted(warehouse.read(MEASUREMENTS), "observed_at") == [
        local_timestamp("11:00")
    ]
    assert collect_sorted(quarantine.read(spark, MEASUREMENTS.name), "row_id") == [1]


def test_older_observation_does_not_overwrite_latest(
    spark, topic, tmp_path, output, settings, run_with_replay
):
    conditions = CurrentConditions(spark, output, settings)
    warehouse = FolderWarehouse(spark, str(tmp_path / "none"))
    topic.send(make_reading("11:00"), make_reading("10:00", city_id=2))
    run_with_replay(lambda: conditions.start(topic.stream, warehouse))
    topic.send(
        make_reading("10:00"), make_reading("11:00"), make_reading("12:00", city_id=2)
    )
    await_queries(conditions.start(topic.stream, warehouse))
    assert collect_sorted(conditions.read(), "city_id", "message_id") == [
        (1, 1),
        (2, 5),
    ]


def test_daily_aggregates_deduplicate_and_include_late_observations(
    spark, topic, output, settings, run_with_replay
):
    aggregates = DailyAggregates(spark, output, settings)
    topic.send(make_reading("23:00", 293.0), make_reading("23:00", city_id=2))
    await_queries(aggregates.start(topic.stream))
    topic.send(make_reading("23:00", 250.0), make_reading("01:00", 283.0))
    run_with_replay(lambda: aggregates.start(topic.stream))
    assert collect_sorted(
        aggregates.read(), "city_id", "avg_temperature", "measurement_count"
    ) == [(1, 15, 2), (2, 27, 1)]


def test_each_observation_counts_in_six_sliding_windows(
    spark, topic, output, settings, run_with_replay
):
    statistics = SlidingStatistics(spark, output, settings)
    topic.send(make_reading("10:59:59"))
    await_queries(statistics.start(topic.stream))
    topic.send(make_reading("10:59:59"), make_reading("11:00"), make_reading("09:00"))
    run_with_replay(lambda: statistics.start(topic.stream))
    window_starts = [
        local_timestamp("10:00") + timedelta(minutes=10 * step) for step in range(7)
    ]
    assert collect_sorted(statistics.read(), "window_start", "observations") == list(
        zip(window_starts, [1, 2, 2, 2, 2, 2, 1])
    )


def test_alert_stays_open_across_restarts_until_wind_drops(
    spark, topic, output, settings, run_with_replay
):
    def send_and_collect_alerts(
        *readings, run=lambda start_query: await_queries(start_query())
    ):
        topic.send(
            *(make_reading(time_str, speed=speed) for time_str, speed in readings)
        )
        alerts = WindAlerts(spark, output, settings)
        run(lambda: alerts.start(topic.stream))
        return collect_sorted(
            alerts.read(), "opened_at", "cleared_at", "peak_speed", "observations"
        )

    assert send_and_collect_alerts(
        ("09:30", 12), ("09:00", 8), ("08:00", 7.9), ("10:00", 5.5)
    ) == [(local_timestamp("09:00"), None, 12, 3)]
    duplicate = ("10:00", 30)
    late = ("09:45", 0)
    out_of_order = ("09:55", 6)
    assert send_and_collect_alerts(
        duplicate, late, out_of_order, ("11:00", 5.4), ("12:00", 9), run=run_with_replay
    ) == [
        (local_timestamp("09:00"), local_timestamp("11:00"), 12, 4),
        (local_timestamp("12:00"), None, 9, 1),
    ]
    quarantined_df = WindAlerts(spark, output, settings).quarantine.read(
        spark, "late_readings"
    )
    assert collect_sorted(quarantined_df, "observed_at", "speed", "reason") == [
        (local_timestamp("09:45"), 0, "late")
    ]


def test_sessions_span_batches_and_are_evicted_from_state_on_expiry(
    spark, topic, output, settings
):
    sessions = ReportingSessions(spark, output, settings)
    for batch in (
        [make_reading("06:00"), make_reading("06:00", city_id=2)],
        [make_reading("08:00"), make_reading("10:00:01")],
    ):
        topic.send(*batch)
        query = sessions.start(topic.stream)
        await_queries(query)
    assert collect_sorted(
        sessions.read(),
        "city_id",
        "session_start",
        "session_end",
        "messages",
        "gone_silent",
    ) == [
        (1, local_timestamp("06:00"), local_timestamp("08:00"), 2, False),
        (1, local_timestamp("10:00:01"), local_timestamp("10:00:01"), 1, False),
        (2, local_timestamp("06:00"), local_timestamp("06:00"), 1, True),
    ]
    # The watermark is at 09:50:01, so of the three sessions only the inactive city's has expired.
    state_metrics = query.lastProgress.stateOperators[0]
    assert (state_metrics.numRowsRemoved, state_metrics.numRowsTotal) == (1, 2)


def test_response_matches_messages_from_later_batches(
    spark, topic, tmp_path, output, settings, run_with_replay
):
    def make_response(response_id: int, time_str: str) -> dict:
        return {
            "response_id": response_id,
            "fetched_at": local_timestamp(time_str),
            "http_status": 200,
            "body": make_reading(time_str),
        }

    responses = FileStreamSource(spark, tmp_path / "responses", RESPONSE)
    audit = DeliveryAudit(spark, output, settings)
    responses.add(make_response(1, "10:00"))
    topic.add(
        make_message(1, make_reading("10:00"), local_timestamp("09:59:59.999999"))
    )
    await_queries(audit.start(responses.stream, topic.stream))
    assert collect_sorted(audit.read(), "response_id", "matching_messages") == [(1, 0)]

    responses.add(make_response(1, "10:00"), make_response(2, "12:00"))
    arrivals = enumerate(["10:00", "10:10", "10:10:00.000001", "12:00"], 2)
    topic.add(
        *(
            make_message(message_id, make_reading("10:00"), local_timestamp(time_str))
            for message_id, time_str in arrivals
        )
    )
    run_with_replay(lambda: audit.start(responses.stream, topic.stream))
    audit_rows = collect_sorted(
        audit.read(), "response_id", "matching_messages", "first_received_at"
    )
    assert audit_rows == [(1, 2, local_timestamp("10:00")), (2, 0, None)]
    state_table = VersionedTable(
        spark, settings.checkpoint_of("delivery_events"), {"time": "timestamp"}
    )
    assert collect_sorted(state_table.read(), "time") == [
        local_timestamp("12:00"),
        local_timestamp("12:00"),
    ]

    topic.add(make_message(9, make_reading("10:00"), local_timestamp("10:05")))
    await_queries(audit.start(responses.stream, topic.stream))
    assert collect_sorted(
        audit.quarantine.read(spark, "late_events"), "time", "messages"
    ) == [(local_timestamp("10:05"), 1)]


def test_earlier_duplicate_from_lagging_partition_replaces_stored_record(
    spark, tmp_path, topic, settings
):
    def make_duplicate(partition, offset, time_str, kelvin):
        message = make_message(
            0,
            make_document(1, local_timestamp("10:00"), main={"temp": kelvin}),
            local_timestamp(time_str),
        )
        return message | {"topic_partition": partition, "topic_offset": offset}

    def run_and_collect():
        await_queries(arrivals.start(topic.stream))
        return collect_sorted(
            arrivals.read(),
            "topic_partition",
            "temperature_celsius",
            "copies",
            "partition_count",
        )

    def fail_append(*_):
        raise OSError("made up for the test")

    arrivals = FirstArrivals(spark, str(tmp_path / "arrivals"), settings)
    topic.add(
        make_duplicate(0, 1, "10:05", 300.0),
        make_duplicate(0, 2, "10:06", 301.0),
        make_message(3, b"{"),
    )
    assert run_and_collect() == [(0, 27, 2, 1)]

    topic.add(
        make_duplicate(1, 9, "10:01", 292.0), make_duplicate(0, 2, "10:06", 301.0)
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made up for the test"
    ):
        patch.setattr(VersionedTable, "append", fail_append)
        run_and_collect()
    assert run_and_collect() == [(1, 19, 3, 2)]

    topic.add(
        make_duplicate(1, 9, "10:01", 290.0), make_duplicate(2, 1, "10:01", 280.0)
    )
    assert run_and_collect() == [(1, 17, 4, 3)]
    assert collect_sorted(
        arrivals.quarantine.read(spark, "messages"), "payload", "reason"
    ) == [(b"{", "malformed")]
