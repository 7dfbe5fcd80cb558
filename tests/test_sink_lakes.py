"""Reading a lake that Spark's streaming file sink wrote. The broken files are made up for the tests."""

from datetime import date
from pathlib import Path

import pytest

from skyledger.functions.clock import DateRange
from skyledger.schemas import LAKE_ROW
from skyledger.session import configured
from skyledger.sources import lake
from tests.builders import FileStreamSource, local_timestamp, make_lake_row
from tests.support import assert_same_rows, collect_sorted

NAMES = ["007", "a/b:c=d'e", "50%2F", " Ås ", "a+b", "*?[x]{y}", None]
DAY = date(2024, 6, 10)


@pytest.fixture
def sink_lake(spark, tmp_path) -> Path:
    """Write a lake with one day per micro-batch, with the first two batches compacted in the metadata log."""
    source = FileStreamSource(spark, tmp_path / "feed", LAKE_ROW)
    path = tmp_path / "old, deployed"
    stream_df = source.stream.drop("row_id").withColumnsRenamed(
        {"local_date": "date", "observed_at": "timestamp"}
    )
    writer = stream_df.writeStream.partitionBy("date", "city_name").trigger(
        availableNow=True
    )
    with configured(spark, {"spark.sql.streaming.fileSink.log.compactInterval": "2"}):
        for day in ("2024-06-08", "2024-06-09", "2024-06-10"):
            source.add(
                *(
                    make_lake_row(1, local_timestamp(time_of_day, day), city_name=name)
                    for name in NAMES
                    for time_of_day in ("10:00", "11:00")
                )
            )
            writer.start(
                str(path), "parquet", checkpointLocation=str(tmp_path / "checkpoint")
            ).awaitTermination()
    return path


def test_distributed_read_from_metadata_log_matches_native_scan(
    spark, sink_lake, monkeypatch
):
    next(sink_lake.rglob("*.parquet")).with_name("part-unlisted.parquet").write_bytes(
        b"PAR1"
    )
    df = lake.read_lake(spark, str(sink_lake))
    assert df.inputFiles() == []
    assert df.count() == 6 * len(NAMES)
    monkeypatch.setattr(lake, "_has_small_files", lambda *_: False)
    assert_same_rows(df.toArrow(), lake.read_lake(spark, str(sink_lake)).toArrow())


def test_read_prunes_date_partitions_and_rejects_log_with_missing_batch(
    spark, sink_lake
):
    next(sink_lake.glob("date=2024-06-09/*/*.parquet")).write_bytes(b"PAR1")
    assert collect_sorted(
        lake.read_lake(spark, str(sink_lake), DateRange(DAY, DAY)), "local_date"
    ) == [DAY] * 2 * len(NAMES)
    (sink_lake / "_spark_metadata" / "4").write_text("v1")
    with pytest.raises(FileNotFoundError, match="lacks batch 3"):
        lake.read_lake(spark, str(sink_lake))
