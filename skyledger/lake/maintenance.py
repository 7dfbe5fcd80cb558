"""Import, backfill, compaction and retention jobs for the lake. None of them deletes files."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    DEFAULT_ZONE,
    date_literal,
    day_start,
    hour_start,
    local_date,
)
from skyledger.functions.columns import alias_exprs
from skyledger.functions.numbers import finite_or_null
from skyledger.ingest import observations
from skyledger.ingest.messages import get_rejected_messages
from skyledger.lake.readings import (
    CITY_DAY,
    HAS_KEY,
    get_missing_key_rows,
    deduplicate_readings,
    values,
)
from skyledger.operators.dedup import first_per_key
from skyledger.operators.extent import days_of, aggregate_scalar
from skyledger.operators.numbering import with_serial_ids
from skyledger.operators.sizing import in_small_tasks
from skyledger.schemas import LAKE_ROW, OBSERVATION, OBSERVATION_KEY, SchemaSpec
from skyledger.scratch import ScratchFolder
from skyledger.session import side_by_side
from skyledger.sources.lake import (
    BY_DATE,
    read_lake,
    require_unused_paths,
    detect_layout,
    write_prepartitioned,
    write_lake,
)
from skyledger.sources.quarantine import Quarantine

ROWS_PER_FILE = 10_000_000

# The streaming job uses message ids as row ids, so replayed ids are offset to avoid colliding with future messages.
_IMPORTED_ROW_ID_OFFSET = 2**62

HOURLY_SUMMARY_SCHEMA: SchemaSpec = {
    "city_id": "bigint",
    "hour_start": "timestamp",
    "readings": "bigint",
    "avg_temperature": "double",
    "min_temperature": "double",
    "max_temperature": "double",
    "avg_pressure": "double",
    "avg_humidity": "double",
    "max_wind_gust": "double",
    "max_rain_1h": "double",
    "local_date": "date",
}


def import_observations(
    df: DataFrame, target_path: str, column_mapping: Mapping[str, str] | None = None
) -> None:
    """Create a new lake from flat external observations, casting them to the lake schema and assigning row ids.

    `column_mapping` maps source column names to observation column names where they differ.
    """
    require_unused_paths(df.sparkSession, target_path)
    renamed_df = df.withColumnsRenamed(dict(column_mapping or {}))
    typed_df = renamed_df.selectExpr(
        *(f"CAST({name} AS {type_}) AS {name}" for name, type_ in OBSERVATION.items())
    )
    write_lake(
        with_serial_ids(typed_df, "row_id", typed_df.columns, after=0).selectExpr(
            *LAKE_ROW
        ),
        target_path,
    )


def replay(
    messages: DataFrame,
    lake_path: str,
    quarantine: Quarantine,
    zone: str = DEFAULT_ZONE,
) -> int:
    """Backfill the lake from messages, appending only the missing observations.

    Returns a row_id high-water mark: existing rows are at or below it, and appended rows are above it.
    """
    spark = messages.sparkSession
    lake_df = read_lake(spark, lake_path)
    # This filter and the time filter below both skip most of the lake using Parquet statistics.
    replayed_df = lake_df.filter(f"row_id > {_IMPORTED_ROW_ID_OFFSET}")
    with ScratchFolder(spark) as scratch:
        cleaned_df, last_row_id, _ = side_by_side(
            spark,
            lambda: scratch.keep(observations.clean(messages, zone)),
            lambda: aggregate_scalar(
                replayed_df, f"greatest(max(row_id), {_IMPORTED_ROW_ID_OFFSET})"
            ),
            lambda: quarantine.add(
                "replayed_messages", get_rejected_messages(messages)
            ),
        )
        existing_df = lake_df.filter(
            days_of(cleaned_df, "local_date").hold_instant("observed_at", zone)
        )
        new_df = cleaned_df.join(
            existing_df.select(*OBSERVATION_KEY).distinct(),
            list(OBSERVATION_KEY),
            "left_anti",
        )
        numbered_df = with_serial_ids(new_df, "row_id", OBSERVATION_KEY, last_row_id)
        write_lake(
            numbered_df.selectExpr(*LAKE_ROW),
            lake_path,
            detect_layout(spark, lake_path) or BY_DATE,
        )
    return last_row_id


def compact(
    lake_df: DataFrame,
    target_path: str,
    quarantine: Quarantine,
    rows_per_file: int = ROWS_PER_FILE,
    zone: str = DEFAULT_ZONE,
) -> None:
    """Write a new lake without duplicates or null keys, in about as few files as `rows_per_file` allows.

    Rows are partitioned by the local date of observed_at. `target_path` must not exist. The source lake is not
    modified, so readers can keep using it until the new one is complete.
    """
    require_unused_paths(lake_df.sparkSession, target_path)
    valid_df = lake_df.filter(HAS_KEY).withColumn(
        "local_date", F.expr(local_date("observed_at", zone))
    )
    with in_small_tasks(lake_df), ScratchFolder(lake_df.sparkSession) as scratch:
        # One row per date, so this is small enough for an unpartitioned window and a broadcast join.
        file_counts_df = scratch.keep(
            valid_df.groupBy("local_date")
            .agg(*alias_exprs(files=f"ceil(count(*) / {rows_per_file})"))
            .select(
                "*",
                *alias_exprs(
                    files_before="sum(files) OVER (ORDER BY local_date) - files"
                ),
            )
        )
        # Give each output file its own partition. Hash partitioning could assign several large files to one task.
        partition_id = F.expr("int(files_before + pmod(xxhash64(row_id), files))")
        compacted_df = (
            first_per_key(valid_df, OBSERVATION_KEY, "row_id")
            .join(F.broadcast(file_counts_df), "local_date")
            .repartitionById(
                aggregate_scalar(file_counts_df, "coalesce(sum(files), 1)"),
                partition_id,
            )
            .sortWithinPartitions("local_date", *OBSERVATION_KEY)
            .selectExpr(*lake_df.columns)
        )
        side_by_side(
            lake_df.sparkSession,
            lambda: write_prepartitioned(
                compacted_df, target_path, BY_DATE, rows_per_file
            ),
            lambda: quarantine.add("keyless_rows", get_missing_key_rows(lake_df)),
        )


def build_compaction_report(
    source_df: DataFrame, compacted_df: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Report statistics for the compacted lake and the number of duplicates removed, per city and day."""
    source_counts_df = (
        source_df.filter(HAS_KEY)
        .groupBy("city_id", *alias_exprs(local_date=local_date("observed_at", zone)))
        .agg(*alias_exprs(found_rows="count(*)"))
    )
    compacted_stats_df = (
        values(compacted_df, CITY_DAY, "row_id", "temperature_celsius")
        .groupBy(*CITY_DAY)
        .agg(
            *alias_exprs(
                kept_rows="count(*)",
                least_row_id="min(row_id)",
                greatest_row_id="max(row_id)",
                avg_temperature="avg(temperature_celsius)",
            )
        )
    )
    return compacted_stats_df.join(source_counts_df, list(CITY_DAY)).selectExpr(
        *CITY_DAY,
        "kept_rows",
        "found_rows - kept_rows AS removed_rows",
        "least_row_id",
        "greatest_row_id",
        "avg_temperature",
    )


def build_inventory(lake_df: DataFrame) -> DataFrame:
    """Aggregate lake statistics by date, city name and city id, including duplicates and rows with nulls."""
    return lake_df.groupBy("local_date", "city_name", "city_id").agg(
        *alias_exprs(
            lake_rows="count(*)",
            first_observed_at="min(observed_at)",
            last_observed_at="max(observed_at)",
            avg_temperature=f"avg({finite_or_null('temperature_celsius')})",
        )
    )


def expire(
    lake_df: DataFrame,
    cutoff_date: date,
    summary_path: str,
    target_path: str,
    quarantine: Quarantine,
    zone: str = DEFAULT_ZONE,
) -> None:
    """Write an hourly summary of the readings before `cutoff_date`, and only then write a new lake without them.

    Neither `summary_path` nor `target_path` may exist. Expired rows with a null key are quarantined.
    """
    require_unused_paths(lake_df.sparkSession, summary_path, target_path)
    cutoff = date_literal(cutoff_date)
    is_expired = f"observed_at < {day_start(cutoff, zone)} OR (observed_at IS NULL AND local_date < {cutoff})"
    expired_df = lake_df.filter(is_expired)
    side_by_side(
        lake_df.sparkSession,
        lambda: write_lake(compute_hourly_summary(expired_df, zone), summary_path),
        lambda: quarantine.add("keyless_rows", get_missing_key_rows(expired_df)),
    )
    write_lake(lake_df.filter(f"({is_expired}) IS NOT TRUE"), target_path)


def compute_hourly_summary(lake_df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Aggregate deduplicated readings by city and hour. The result follows `HOURLY_SUMMARY_SCHEMA`."""
    return (
        deduplicate_readings(
            lake_df,
            "temperature_celsius",
            "pressure_hpa",
            "humidity_percent",
            "wind_gust_mps",
            "rain_1h_mm",
        )
        .groupBy("city_id", *alias_exprs(hour_start=hour_start("observed_at")))
        .agg(
            *alias_exprs(
                readings="count(*)",
                avg_temperature="avg(temperature_celsius)",
                min_temperature="min(temperature_celsius)",
                max_temperature="max(temperature_celsius)",
                avg_pressure="avg(pressure_hpa)",
                avg_humidity="avg(humidity_percent)",
                max_wind_gust="max(wind_gust_mps)",
                max_rain_1h="max(rain_1h_mm)",
            )
        )
        .select("*", *alias_exprs(local_date=local_date("hour_start", zone)))
    )
