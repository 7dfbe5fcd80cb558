"""Views of the lake for reports, with and without duplicates, and lookback windows over each city's readings.

Observation timestamps have one-second precision, so a city has at most 86,400 readings per day regardless of
polling frequency. This bounds the size of each partition that is sorted here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, period_index
from skyledger.functions.columns import alias_exprs, all_not_null
from skyledger.functions.numbers import finite_or_null
from skyledger.operators import sequences
from skyledger.operators.dedup import first_per_key
from skyledger.operators.extent import aggregate_scalar
from skyledger.operators.skew import get_shuffle_partitions
from skyledger.schemas import LAKE_ROW, OBSERVATION_KEY
from skyledger.scratch import materialize

HAS_KEY = all_not_null(*OBSERVATION_KEY)
CITY_DAY = ("city_id", "local_date")
_UTC_DAY = period_index("observed_at", DAY)


def values(
    lake_df: DataFrame, required_columns: tuple[str, ...], *columns: str
) -> DataFrame:
    """Select rows with non-null `required_columns`, keeping duplicates. NaN and infinity in `columns` become null."""
    exprs = (
        f"{finite_or_null(name)} AS {name}" if LAKE_ROW.get(name) == "double" else name
        for name in columns
    )
    return lake_df.filter(all_not_null(*required_columns)).selectExpr(
        *required_columns, *exprs
    )


def deduplicate_readings(
    lake_df: DataFrame, *columns: str, by_day: bool = False
) -> DataFrame:
    """Keep the first appended row per city and timestamp, replacing NaN and infinity with null.

    Input from `prefilter_readings` can use `by_day`, which adds a utc_day column and partitions the rows
    as in `deduplicate_full_rows`.
    """
    if by_day:
        deduplicated_df = deduplicate_full_rows(
            lake_df.select("*", *alias_exprs(utc_day=_UTC_DAY)), "utc_day"
        )
        return values(deduplicated_df, OBSERVATION_KEY, "utc_day", *columns)
    valid_df = values(lake_df, OBSERVATION_KEY, "row_id", *columns)
    return first_per_key(valid_df, OBSERVATION_KEY, "row_id").drop("row_id")


def deduplicate_full_rows(lake_df: DataFrame, day_column: str) -> DataFrame:
    """Keep the first row per city and timestamp from the output of `prefilter_readings`.

    `day_column` must be derived from observed_at. The result is partitioned by city and day and sorted by time,
    so downstream operations per city and day need no further shuffle.
    """
    return first_per_key(
        lake_df.repartition("city_id", day_column),
        ["city_id", day_column, "observed_at"],
        "row_id",
    )


def prefilter_readings(lake_df: DataFrame) -> DataFrame:
    """Drop rows with null keys, and duplicates that would inflate or skew a shuffle by city and day.

    Keeping a few duplicates is cheaper than an extra shuffle. They are removed only when they make up most of the
    lake, or most of a city-day group larger than a tenth of an average shuffle partition. The decision uses
    approximate counts, but the first row per key is never dropped.
    """
    valid_df = lake_df.filter(HAS_KEY)
    group_keys = ["city_id", "utc_day"]
    dated_df = valid_df.select("*", *alias_exprs(utc_day=_UTC_DAY))
    count_exprs = alias_exprs(
        lake_rows="count(*)", times="approx_count_distinct(observed_at, 0.2)"
    )
    counts_df = materialize(dated_df.groupBy(*group_keys).agg(*count_exprs))
    row_count, key_count = aggregate_scalar(
        counts_df, "struct(coalesce(sum(lake_rows), 0), coalesce(sum(times), 0))"
    )
    if row_count > 2 * key_count:
        return first_per_key(valid_df, OBSERVATION_KEY, "row_id")

    hot_keys_df = counts_df.filter(
        f"lake_rows > greatest(2 * times, {row_count // (10 * get_shuffle_partitions(lake_df))})"
    )
    if hot_keys_df.isEmpty():
        return valid_df
    # There are fewer than ten hot keys per shuffle partition, so they are safe to broadcast.
    skewed_df, other_df = (
        dated_df.join(F.broadcast(hot_keys_df), group_keys, how)
        for how in ("left_semi", "left_anti")
    )
    return (
        first_per_key(skewed_df, OBSERVATION_KEY, "row_id")
        .union(other_df)
        .select(*lake_df.columns)
    )


def get_missing_key_rows(lake_df: DataFrame) -> DataFrame:
    """Return rows with a null key, keeping all columns and adding a reason: no_city_id or no_time."""
    return lake_df.filter(f"NOT {HAS_KEY}").select(
        "*", *alias_exprs(reason="if(city_id IS NULL, 'no_city_id', 'no_time')")
    )


def with_previous_values(readings_df: DataFrame, **expressions: str) -> DataFrame:
    """Add each expression's latest non-null value among the city's earlier readings, partitioning the work by day."""
    day = period_index("observed_at", DAY)
    return sequences.with_previous(
        readings_df, ["city_id"], "observed_at", day, **expressions
    )


def with_lookback(
    readings_df: DataFrame, seconds: int, **window_exprs: str
) -> DataFrame:
    """Add window expressions over each city's readings. They must depend only on the preceding `seconds`."""
    return sequences.with_lookback(
        readings_df, ["city_id"], "observed_at", seconds, **window_exprs
    )
