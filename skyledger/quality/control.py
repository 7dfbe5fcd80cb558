"""Build a quality-controlled copy of the lake, with suspect values flagged and set to null."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import DEFAULT_ZONE, HOUR, local_date
from skyledger.functions.columns import alias_exprs
from skyledger.lake.readings import (
    CITY_DAY,
    get_missing_key_rows,
    prefilter_readings,
    deduplicate_full_rows,
)
from skyledger.operators.sequences import explode_range
from skyledger.operators.sizing import in_small_tasks
from skyledger.operators.skew import get_shuffle_partitions
from skyledger.quality.sensors import find_stuck_runs
from skyledger.schemas import LAKE_ROW, SchemaSpec
from skyledger.session import configured, side_by_side
from skyledger.sources.lake import require_unused_paths, write_lake
from skyledger.sources.quarantine import Quarantine


class MonitoredMeasure(NamedTuple):
    """A measure column, its quality flag column, and the inclusive bounds of its physically valid range."""

    column: str
    flag: str
    least: float
    greatest: float


MONITORED_MEASURES = (
    MonitoredMeasure("temperature_celsius", "temperature_flag", -90, 60),
    MonitoredMeasure("humidity_percent", "humidity_flag", 1, 100),
    MonitoredMeasure("wind_speed_mps", "wind_speed_flag", 0, 120),
)
CHECKED_ROW: SchemaSpec = {
    **LAKE_ROW,
    **{measure.flag: "string" for measure in MONITORED_MEASURES},
}


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting stuck sensors and temperature outliers.

    An outlier is more than `deviations` times the median absolute deviation (at least one degree) from its city's
    daily median. The day needs at least `least_temperatures` readings that are neither impossible nor stuck.
    """

    stuck_readings: int = 4
    stuck_seconds: int = 3 * HOUR
    deviations: float = 5
    least_temperatures: int = 5


def publish_checked(
    lake: DataFrame,
    target: str,
    quarantine: Quarantine,
    zone: str = DEFAULT_ZONE,
    thresholds: QualityThresholds = QualityThresholds(),
) -> None:
    """Write the output of `checked` to a new lake with the `CHECKED_ROW` schema, and quarantine rows with missing keys."""
    spark = lake.sparkSession
    require_unused_paths(spark, target)
    # Double the shuffle partitions, since up to half of the shuffled rows may be duplicates.
    with in_small_tasks(lake), configured(
        spark, {"spark.sql.shuffle.partitions": str(2 * get_shuffle_partitions(lake))}
    ):
        side_by_side(
            spark,
            lambda: write_lake(checked(lake, zone, thresholds), target),
            lambda: quarantine.add("keyless_rows", get_missing_key_rows(lake)),
        )


def checked(
    lake: DataFrame,
    zone: str = DEFAULT_ZONE,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return full deduplicated readings, with local_date derived from observed_at and a flag per monitored measure.

    Flags in order of precedence are impossible, stuck, outlier and ok. Values not flagged ok are set to null.
    Deduplication, the stuck-span join and both medians share a single shuffle by city and day.
    """
    prefiltered = prefilter_readings(lake)
    with_date = prefiltered.withColumn(
        "local_date", F.expr(local_date("observed_at", zone))
    )
    flag_exprs = {
        flag: f"if({column} BETWEEN {min_value} AND {max_value}, if(is_stuck, 'stuck', 'ok'), 'impossible')"
        for column, flag, min_value, max_value in MONITORED_MEASURES
    }
    valid_temp = "if(temperature_flag = 'ok', temperature_celsius, NULL)"
    window = "OVER (PARTITION BY city_id, local_date)"
    is_outlier = f"peers >= {thresholds.least_temperatures} AND deviation > {thresholds.deviations} * greatest(typical, 1)"
    return (
        deduplicate_full_rows(with_date, "local_date")
        .join(
            _find_stuck_spans(lake, prefiltered, zone, thresholds),
            list(CITY_DAY),
            "left",
        )
        .select(
            "*",
            *alias_exprs(
                is_stuck="exists(spans, span -> observed_at BETWEEN span.run_start AND span.run_end)"
            ),
        )
        .select("*", *alias_exprs(**flag_exprs))
        .select(
            "*",
            *alias_exprs(
                peers=f"count({valid_temp}) {window}",
                deviation=f"abs({valid_temp} - median({valid_temp}) {window})",
            ),
        )
        .select("*", *alias_exprs(typical=f"median(deviation) {window}"))
        .withColumn(
            "temperature_flag", F.expr(f"if({is_outlier}, 'outlier', temperature_flag)")
        )
        .withColumns(
            {
                column: F.expr(f"if({flag} = 'ok', {column}, NULL)")
                for column, flag, *_ in MONITORED_MEASURES
            }
        )
        .select(*CHECKED_ROW)
    )


def _find_stuck_spans(
    lake: DataFrame, rows: DataFrame, zone: str, thresholds: QualityThresholds
) -> DataFrame:
    """Collect the stuck runs that overlap each day, per city. Runs are long and disjoint, so each list stays small."""
    runs = find_stuck_runs(
        lake, thresholds.stuck_readings, thresholds.stuck_seconds, thinned=rows
    )
    first_day, last_day = (
        f"unix_date({local_date(column, zone)})" for column in ("run_start", "run_end")
    )
    return (
        explode_range(runs, "day", first_day, last_day)
        .groupBy("city_id", *alias_exprs(local_date="date_from_unix_date(day)"))
        .agg(*alias_exprs(spans="collect_list(struct(run_start, run_end))"))
    )
