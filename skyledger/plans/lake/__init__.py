"""Plans for reading and maintaining the lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import DateRange
from skyledger.lake import maintenance
from skyledger.plans.workspace import Workspace
from skyledger.sources.lake import read_lake, write_lake
from skyledger.sources.tables import DataFolder
from skyledger.warehouse.daily import sort_latest_first


def lake_day_latest_first(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 6, 9)
) -> DataFrame:
    """Partition the lake by date and return the measurements for `run_date`, newest first.

    This matches the input to the daily load, including duplicates. Rows with equal timestamps keep their append order.
    """
    workspace = Workspace(spark, "lake-day")
    write_lake(DataFolder(spark, data_dir).lake(), workspace.lake)
    return sort_latest_first(
        read_lake(spark, workspace.lake, DateRange(run_date, run_date))
    )


def replay_messages_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic's retained messages into a copy of the lake and return the recovered observations.

    Backfills data that the stream dropped as late or missed by starting at the latest offset. Existing rows are
    unchanged, so the replay is idempotent.
    """
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "replay")
    write_lake(data.lake(), workspace.lake)
    last_row_id = maintenance.replay(
        data.messages(), workspace.lake, workspace.quarantine
    )
    return (
        read_lake(spark, workspace.lake)
        .filter(f"row_id > {last_row_id}")
        .drop("row_id")
    )


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake, dropping duplicates and null-key rows, and report rows kept and dropped per city and day.

    Streaming writes one small file per city and batch, which slows down reads. The compacted lake has a few large
    files per date.
    """
    lake_df = DataFolder(spark, data_dir).lake()
    workspace = Workspace(spark, "compact")
    maintenance.compact(lake_df, workspace.lake, workspace.quarantine)
    return maintenance.build_compaction_report(
        lake_df, read_lake(spark, workspace.lake)
    )


def expire_lake_to_hourly(
    spark: SparkSession, data_dir: str, keep_from: date = date(2024, 6, 3)
) -> DataFrame:
    """Downsample readings before `keep_from` to hourly summaries and return the summaries.

    Historical data is rarely needed at full resolution, so this limits storage growth. Rows on or after
    `keep_from` are unchanged.
    """
    workspace = Workspace(spark, "expire")
    maintenance.expire(
        DataFolder(spark, data_dir).lake(),
        keep_from,
        workspace.output,
        workspace.lake,
        workspace.quarantine,
    )
    return read_lake(
        spark, workspace.output, shape=maintenance.HOURLY_SUMMARY_SCHEMA
    ).drop("local_date")
