"""Tests that per-task input size and memory use stay bounded as tables grow."""

from datetime import timedelta
from pathlib import Path

import pytest

from skyledger.lake import maintenance
from skyledger.operators.sequences import find_consecutive_runs
from skyledger.operators.skew import get_shuffle_partitions
from skyledger.quality.drift import detect_schema_drift
from skyledger.schemas import LAKE_ROW
from skyledger.session import configured
from skyledger.sources.lake import LakeStream
from skyledger.streaming.deliveries import Deliveries
from skyledger.streaming.running import IMMEDIATE_TRIGGER, StreamSettings, await_queries
from skyledger.streaming.to_warehouse import start_warehouse_stream
from skyledger.warehouse.load import Loader, first_load
from skyledger.warehouse.model import MEASUREMENTS
from skyledger.warehouse.store import FolderWarehouse
from tests.builders import (
    FileStreamSource,
    local_timestamp,
    lake,
    make_lake_row,
    messages,
)
from tests.support import collect_sorted, physical_plan


def test_compaction_writes_one_file_per_task(spark, lake_path, quarantine):
    lake_df = lake(
        spark,
        *(
            make_lake_row(city_id, local_timestamp("12:00") + timedelta(days))
            for days in range(20)
            for city_id in (1, 2)
        )
    )
    maintenance.compact(lake_df, lake_path, quarantine)
    task_ids = [file.name.split("-")[1] for file in Path(lake_path).rglob("*.parquet")]
    assert len(task_ids) == len(set(task_ids)) == 20


def test_consecutive_runs_compute_per_run_peaks_without_hash_aggregation(spark):
    series = [
        (1.0, 9),
        (1.0, None),
        (-0.0, None),
        (0.0, 3),
        (0.0, 2),
        (None, None),
        (None, None),
        (1.0, 1),
    ]
    rows = [
        (1, local_timestamp("03:00") + timedelta(hours=7 * step), *values)
        for step, values in enumerate(series)
    ]
    df = spark.createDataFrame(rows, "key int, time timestamp, value double, gust int")
    runs_df = find_consecutive_runs(df, ["key"], "time", ["value"], peak="gust")
    assert "Aggregate" not in physical_plan(runs_df)
    sorted_runs = [
        run[1:]
        for run in collect_sorted(
            runs_df, "run_start", "string(value)", "readings", "peak"
        )
    ]
    assert sorted_runs == [("1.0", 2, 9), ("0.0", 3, 3), (None, 2, None), ("1.0", 1, 1)]


@pytest.fixture
def six_splits(spark, tmp_path):
    """Yield a lake source with more input splits than the session has shuffle partitions."""
    source = FileStreamSource(spark, tmp_path / "feed", LAKE_ROW)
    for i in range(6):
        source.add(make_lake_row(i, local_timestamp("10:00"), row_id=i))
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.files.maxPartitionBytes": "64k",
        },
    ):
        yield source


@pytest.fixture
def widths(monkeypatch) -> list[int]:
    """Record the number of shuffle partitions available to each fact load."""
    partition_counts = []

    def record_partition_count(loader, batch, original=Loader.add_facts):
        partition_counts.append(get_shuffle_partitions(batch.facts))
        original(loader, batch)

    monkeypatch.setattr(Loader, "add_facts", record_partition_count)
    return partition_counts


def test_streaming_load_parallelism_scales_with_batch_size(
    spark, tmp_path, quarantine, six_splits, widths
):
    warehouse = FolderWarehouse(spark, str(tmp_path / "warehouse"))
    settings = StreamSettings(str(tmp_path / "state"))
    original_conf = spark.conf.getAll
    await_queries(
        start_warehouse_stream(
            LakeStream(six_splits.stream), warehouse, quarantine, settings
        )
    )
    assert widths == [6] and spark.conf.getAll == original_conf
    assert collect_sorted(warehouse.read(MEASUREMENTS), "city_id") == list(range(6))


def test_staged_batch_is_read_in_small_splits(spark, tmp_path):
    input_32mb_df = spark.range(2**22, numPartitions=8).selectExpr(
        "xxhash64(id) AS value"
    )
    split_counts = []
    deliveries = Deliveries(input_32mb_df, str(tmp_path / "staging"), "1")

    def count_splits(batch_df, _):
        split_counts.append(
            batch_df.selectExpr("spark_partition_id()").distinct().count()
        )

    writer = deliveries.stream.writeStream.foreachBatch(count_splits)
    deliveries.feed(
        StreamSettings(str(tmp_path / "state"), IMMEDIATE_TRIGGER).start(
            spark, "splits", writer
        )
    )
    assert len(split_counts) == 1 and split_counts[0] >= 4


def test_initial_load_parallelism_scales_with_lake_size(
    spark, tmp_path, quarantine, six_splits, widths
):
    warehouse = FolderWarehouse(spark, str(tmp_path / "warehouse"))
    original_conf = spark.conf.getAll
    first_load(spark.read.parquet(str(tmp_path / "feed")), warehouse, quarantine)
    assert widths == [6] and spark.conf.getAll == original_conf
    assert len(set(collect_sorted(warehouse.read(MEASUREMENTS), "measurement_id"))) == 6


def test_detects_schema_drift_without_sorting_messages(spark):
    # These edge-case payloads are synthetic.
    payload = rb'{"a1:" :-12, "b\"2": "3\": 4", "c": {"1h": -1.5E+3, "e": 2e-1, "": ":", "n": NaN}, "d": [1, "x", -2]}'
    drift_df = detect_schema_drift(
        messages(
            spark,
            payload,
            payload.replace(b"-12", b"7"),
            b'{"a1:": -Infinity, "d": null}',
        )
    )
    assert "Sort" not in physical_plan(drift_df)
    assert collect_sorted(drift_df, "field_path", "json_type", "messages") == [
        ("a1:", "float", 1),
        ("a1:", "integer", 2),
        ('b"2', "string", 2),
        ("c", "object", 2),
        ("c.", "string", 2),
        ("c.1h", "float", 2),
        ("c.e", "float", 2),
        ("c.n", "float", 2),
        ("d", "array", 2),
        ("d", "null", 1),
    ]
