"""Tests for a city-partitioned lake, whose many small files are written, listed and read directly by Spark tasks."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from skyledger.sources.lake import BY_DATE_AND_CITY, read_lake, write_lake
from skyledger.streaming.running import StreamSettings
from skyledger.streaming.to_warehouse import messages_to_warehouse
from skyledger.warehouse.model import AGGREGATES
from skyledger.warehouse.store import FolderWarehouse
from tests.builders import (
    FileStreamSource,
    local_timestamp,
    make_document,
    lake,
    make_lake_row,
)
from tests.support import assert_same_rows, collect_sorted


def test_distributed_file_listing_sees_only_commits_before_read(spark, lake_path):
    hot_key_rows = (
        make_lake_row(1, local_timestamp("10:00"), pressure_hpa=i)
        for i in range(12_000)
    )
    df = lake(
        spark,
        *hot_key_rows,
        *(make_lake_row(city_id, local_timestamp("10:00")) for city_id in range(2, 30)),
    )
    write_lake(df, lake_path, BY_DATE_AND_CITY)
    snapshot_df = read_lake(spark, lake_path)
    write_lake(
        lake(spark, make_lake_row(1, local_timestamp("11:00"))),
        lake_path,
        BY_DATE_AND_CITY,
    )
    assert snapshot_df.inputFiles() == []
    assert_same_rows(snapshot_df.toArrow(), df.toArrow())
    assert (
        read_lake(spark, lake_path, shape={"local_date": "date"}).count()
        == df.count() + 1
    )


@pytest.fixture
def through_hadoop(monkeypatch) -> list[str]:
    """Capture the paths passed to Spark's built-in Parquet reader and writer."""
    paths = []
    for cls in (DataFrameReader, DataFrameWriter):

        def capture_paths(self, *args, original=cls.parquet, **options):
            paths.extend(args)
            return original(self, *args, **options)

        monkeypatch.setattr(cls, "parquet", capture_paths)
    return paths


def test_direct_write_matches_spark_partition_layout(
    spark, lake_path, tmp_path, through_hadoop
):
    names = ["a/b:c=d'e", "50%2F", " Ås ", '*?[x]{y}^#"\\', "a+b", "line\nbreak", None]
    df = lake(
        spark,
        make_lake_row(None, None),
        *(make_lake_row(1, local_timestamp("12:00"), city_name=name) for name in names),
    )
    write_lake(df, lake_path, BY_DATE_AND_CITY)
    assert through_hadoop == []
    df.write.partitionBy(*BY_DATE_AND_CITY).parquet(str(tmp_path / "plain"))
    actual_dirs, expected_dirs = (
        {file.parts[-3:-1] for file in (tmp_path / name).rglob("*.parquet")}
        for name in ("lake", "plain")
    )
    assert actual_dirs == expected_dirs
    assert_same_rows(
        spark.read.parquet(lake_path).select(*df.columns).toArrow(), df.toArrow()
    )


def test_end_to_end_pipeline_bypasses_hadoop_for_lake_files(
    spark, lake_path, tmp_path, quarantine, through_hadoop
):
    topic = FileStreamSource(spark, tmp_path / "topic")
    warehouse = FolderWarehouse(spark, str(tmp_path / "warehouse"))
    topic.send(
        *(
            make_document(city_id, local_timestamp(time))
            for city_id in (1, 2)
            for time in ("10:00", "10:00", "11:00")
        )
    )
    messages_to_warehouse(
        topic.stream,
        lake_path,
        warehouse,
        quarantine,
        StreamSettings(str(tmp_path / "checkpoint")),
    )
    assert lake_path not in through_hadoop
    assert len(list(Path(lake_path).glob("local_date=*/city_name=*/*.parquet"))) == 2
    assert collect_sorted(
        warehouse.read(AGGREGATES), "city_id", "measurement_count"
    ) == [(1, 2), (2, 2)]
