"""Tests for writing, reading and maintaining the data lake."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from skyledger.functions.clock import DateRange
from skyledger.lake import maintenance
from skyledger.quality import control
from skyledger.sources.lake import (
    BY_DATE,
    BY_DATE_AND_CITY,
    read_lake,
    detect_layout,
    stream_lake,
    write_lake,
)
from skyledger.warehouse.daily import sort_latest_first, summarise_lake
from tests.builders import local_timestamp, make_document, lake, make_lake_row, messages
from tests.support import assert_same_rows, collect_sorted, physical_plan

DAY, EVE = date(2024, 6, 10), "2024-06-09"


def list_parquet_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


@pytest.mark.parametrize("layout", [BY_DATE, BY_DATE_AND_CITY])
def test_round_trip_preserves_special_city_names(spark, lake_path, layout):
    names = [
        "007",
        "1.50",
        "a/b:c=d'e",
        "50%2F",
        " Ås ",
        "*?[x]{y}",
        "a+b",
        "..",
        "",
        None,
        "🌧" * 200,
        "/" * 100,
    ]
    names += ["__HIVE_DEFAULT_PARTITION__", "line\nbreak", "nul\0"]
    df = lake(
        spark,
        make_lake_row(None, None),
        *(make_lake_row(1, local_timestamp("12:00"), city_name=name) for name in names),
    )
    write_lake(df, lake_path, layout)
    assert detect_layout(spark, lake_path) == layout
    assert_same_rows(read_lake(spark, lake_path).toArrow(), df.toArrow())


def test_single_day_read_prunes_partitions_and_sorts_latest_first(spark, lake_path):
    timestamps = [
        local_timestamp("23:59:59", EVE),
        local_timestamp("00:00"),
        local_timestamp("09:00"),
        local_timestamp("09:00"),
        None,
    ]
    write_lake(
        lake(
            spark,
            *(make_lake_row(1, ts) for ts in timestamps),
            make_lake_row(1, None, local_date=DAY),
        ),
        lake_path,
    )
    day_df = read_lake(spark, lake_path, DateRange(DAY, DAY))
    assert all(f"local_date={DAY}" in file for file in day_df.inputFiles())
    assert [row[:2] for row in sort_latest_first(day_df).collect()] == [
        (3, 1),
        (4, 2),
        (2, 3),
        (6, 4),
    ]
    assert sort_latest_first(
        read_lake(spark, lake_path, DateRange(DAY + timedelta(1)))
    ).isEmpty()


def test_daily_summary_prunes_columns_and_shuffles_once(spark, lake_path):
    write_lake(lake(spark, make_lake_row(1, local_timestamp("12:00"))), lake_path)
    plan = physical_plan(summarise_lake(read_lake(spark, lake_path)))
    assert plan.count("Exchange") == 1 and "IsNotNull(city_id)" in plan
    assert "weather_description" not in plan and "Sort" not in plan


def test_read_includes_files_that_predate_commit_log(spark, lake_path):
    lake(spark, make_lake_row(1, local_timestamp("10:00"))).write.partitionBy(
        "local_date"
    ).parquet(lake_path)
    write_lake(lake(spark, make_lake_row(2, local_timestamp("10:00"))), lake_path)
    assert collect_sorted(read_lake(spark, lake_path), "city_id") == [1, 2]


def test_streaming_empty_lake_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no date folder"):
        stream_lake(spark, str(tmp_path))


def test_replay_appends_only_missing_rows_using_existing_partition_layout(
    spark, lake_path, quarantine
):
    write_lake(
        lake(
            spark,
            make_lake_row(1, local_timestamp("12:00", EVE)),
            make_lake_row(1, local_timestamp("12:00")),
        ),
        lake_path,
        BY_DATE_AND_CITY,
    )
    original_files = list_parquet_files(lake_path)
    messages_df = messages(
        spark,
        make_document(1, local_timestamp("12:00")),
        make_document(2, local_timestamp("12:00")),
        make_document(2, local_timestamp("12:00")),
        b"",
    )
    last_row_id = maintenance.replay(messages_df, lake_path, quarantine)
    maintenance.replay(messages_df, lake_path, quarantine)

    replay_flags = collect_sorted(
        read_lake(spark, lake_path), "city_id", f"row_id > {last_row_id}"
    )
    assert replay_flags == [(1, False), (1, False), (2, True)]
    assert [
        file.parent.name for file in list_parquet_files(lake_path) ^ original_files
    ] == ["city_name=Town 2"]
    assert collect_sorted(
        quarantine.read(spark, "replayed_messages"), "message_id", "reason"
    ) == [(4, "empty")]


def test_compaction_limits_rows_per_file_and_preserves_source(
    spark, lake_path, tmp_path, quarantine
):
    readings = [
        make_lake_row(city_id, local_timestamp("12:00")) for city_id in range(50)
    ]
    write_lake(
        lake(
            spark,
            *readings,
            *readings[:10],
            make_lake_row(None, local_timestamp("12:00")),
            make_lake_row(1, None),
        ),
        lake_path,
    )
    original_files = list_parquet_files(lake_path)
    target_path = str(tmp_path / "compact")
    maintenance.compact(
        read_lake(spark, lake_path), target_path, quarantine, rows_per_file=30
    )

    assert collect_sorted(read_lake(spark, target_path), "row_id") == list(range(1, 51))
    file_row_counts = collect_sorted(
        spark.read.parquet(target_path).groupBy("_metadata.file_path").count(), "count"
    )
    assert len(file_row_counts) <= 3 and max(file_row_counts) <= 30
    assert collect_sorted(
        quarantine.read(spark, "keyless_rows"), "row_id", "reason"
    ) == [(61, "no_city_id"), (62, "no_time")]
    with pytest.raises(FileExistsError, match="already exists"):
        maintenance.compact(read_lake(spark, target_path), lake_path, quarantine)
    assert list_parquet_files(lake_path) == original_files


def test_expire_summarises_or_retains_every_reading(
    spark, lake_path, tmp_path, quarantine
):
    timestamps = [
        local_timestamp("23:00", EVE),
        local_timestamp("23:00", EVE),
        local_timestamp("23:59:59", EVE),
        local_timestamp("00:00"),
        local_timestamp("00:00"),
        None,
    ]
    summary_path = str(tmp_path / "hourly")
    maintenance.expire(
        lake(spark, *(make_lake_row(1, ts) for ts in timestamps)),
        DAY,
        summary_path,
        lake_path,
        quarantine,
    )
    assert collect_sorted(
        spark.read.parquet(summary_path), "hour_start", "readings"
    ) == [(local_timestamp("23:00", EVE), 2)]
    assert collect_sorted(read_lake(spark, lake_path), "row_id") == [4, 5, 6]


def test_publish_checked_flags_and_nulls_invalid_values_without_dropping_readings(
    spark, lake_path, quarantine
):
    def make_series(city_id, minutes, temperatures, **columns):
        timestamps = (
            local_timestamp("22:30") + timedelta(minutes=minute) for minute in minutes
        )
        return [
            make_lake_row(city_id, ts, temperature_celsius=temp, **columns)
            for ts, temp in zip(timestamps, temperatures)
        ]

    rows = [
        *make_series(1, (0, 60, 120, 180), [27.0] * 4, humidity_percent=0),
        *make_series(2, (0, 60, 120, 179), [27.0] * 4, wind_speed_mps=float("nan")),
        *make_series(3, range(6), (20.0, 20.0, 20.0, 25.0, 25.5, 60.5)),
        *make_series(4, range(5), (20.0, 20.0, 20.0, 60.0, -90.5)),
    ]
    control.publish_checked(
        lake(spark, *rows, rows[0], make_lake_row(5, None)), lake_path, quarantine
    )

    checked_df = read_lake(spark, lake_path, shape=control.CHECKED_ROW)
    assert collect_sorted(checked_df, "row_id") == list(range(1, len(rows) + 1))
    assert collect_sorted(
        checked_df.filter("temperature_celsius IS NULL"), "row_id", "temperature_flag"
    ) == [
        *((row_id, "stuck") for row_id in (1, 2, 3, 4)),
        (13, "outlier"),
        (14, "impossible"),
        (19, "impossible"),
    ]
    humidity_and_wind = collect_sorted(
        checked_df.filter("city_id < 3"),
        "humidity_flag",
        "humidity_percent",
        "wind_speed_flag",
    )
    assert set(humidity_and_wind) == {
        ("impossible", None, "stuck"),
        ("ok", 80, "impossible"),
    }
    assert collect_sorted(
        quarantine.read(spark, "keyless_rows"), "city_id", "reason"
    ) == [(5, "no_time")]
