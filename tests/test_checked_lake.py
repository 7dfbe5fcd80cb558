"""Tests that lake quality checks use few shuffles and produce the same output regardless of duplicates."""

from datetime import timedelta

import pytest

from skyledger.lake.readings import prefilter_readings
from skyledger.operators.skew import get_shuffle_partitions
from skyledger.quality import control
from skyledger.quality.control import checked
from skyledger.schemas import LAKE_ROW
from skyledger.scratch import ScratchFolder
from skyledger.session import configured
from tests.builders import FileStreamSource, local_timestamp, lake, make_lake_row
from tests.support import collect_sorted, physical_plan

# A stuck-sensor run spanning both local and UTC midnight, and a day with an outlier.
STUCK_READINGS = [
    make_lake_row(
        1, local_timestamp("22:00") + timedelta(hours=4 * step), pressure_hpa=None
    )
    for step in range(4)
]
SPIKE_READINGS = [
    make_lake_row(2, local_timestamp(f"10:0{step}"), temperature_celsius=t)
    for step, t in enumerate([20.0] * 4 + [40.0])
]
NORMAL_READINGS = [
    make_lake_row(city_id, local_timestamp("10:00"), city_name=None, local_date=None)
    for city_id in range(3, 40)
]
READINGS = [*STUCK_READINGS, *SPIKE_READINGS, *NORMAL_READINGS]
NULL_KEY_READINGS = [
    make_lake_row(None, local_timestamp("10:00")),
    make_lake_row(1, None),
]
# A synthetic later duplicate with a different value and date. It would break the stuck run if not deduplicated.
DUPLICATE_READING = {
    **STUCK_READINGS[1],
    "temperature_celsius": 5.0,
    "local_date": local_timestamp("10:00", "2020-01-01").date(),
}


def test_readings_are_shuffled_once_for_run_detection_and_once_as_full_rows(
    spark, monkeypatch
):
    plans = []

    def capture_plan(scratch, df, original_keep=ScratchFolder.keep):
        if "run_start" in df.columns:
            plans.append(physical_plan(df))
        return original_keep(scratch, df)

    monkeypatch.setattr(ScratchFolder, "keep", capture_plan)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans.append(physical_plan(checked(lake(spark, *READINGS, DUPLICATE_READING))))
    # The second exchange in each plan shuffles only the runs.
    assert [plan.count("Exchange") for plan in plans] == [2, 2]


def test_shuffle_partitions_scale_with_lake_size(
    spark, tmp_path, lake_path, quarantine, monkeypatch
):
    source = FileStreamSource(spark, tmp_path / "feed", LAKE_ROW)
    partition_counts = []
    for i in range(6):
        source.add(make_lake_row(i, local_timestamp("10:00"), row_id=i))
    monkeypatch.setattr(
        control,
        "write_lake",
        lambda df, target: partition_counts.append(get_shuffle_partitions(df)),
    )
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.files.maxPartitionBytes": "64k",
        },
    ):
        original_conf = spark.conf.getAll
        control.publish_checked(
            spark.read.parquet(str(tmp_path / "feed")), lake_path, quarantine
        )
        assert partition_counts == [12] and spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "copies, left",
    [(1, 1), (20, 0), (200, 0)],
    ids=["few", "most of a day", "most of the lake"],
)
def test_frequent_duplicates_are_dropped_before_shuffle_and_flags_are_unchanged(
    spark, copies, left
):
    df = lake(spark, *READINGS, *NULL_KEY_READINGS, *[DUPLICATE_READING] * copies)
    assert prefilter_readings(df).count() == len(READINGS) + left
    expected_flags = (
        ["stuck"] * 4 + ["ok"] * 4 + ["outlier"] + ["ok"] * len(NORMAL_READINGS)
    )
    assert collect_sorted(checked(df), "row_id", "temperature_flag") == list(
        enumerate(expected_flags, 1)
    )


def test_deduplicates_identical_rows_with_same_row_id(spark):
    df = lake(spark, *READINGS, {**READINGS[0], "row_id": 1})
    assert collect_sorted(checked(df), "row_id") == list(range(1, len(READINGS) + 1))


@pytest.mark.parametrize("rows", [[], NULL_KEY_READINGS], ids=["empty", "keyless"])
def test_output_is_empty_without_valid_readings(spark, rows):
    assert checked(lake(spark, *rows)).isEmpty()
