"""Duplicate detection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from skyledger.functions.columns import alias_exprs

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def has_duplicates(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key occurs more than once. Only the key columns are read and shuffled."""
    return not df.groupBy(*keys).count().filter("count > 1").isEmpty()


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the smallest `order_by` for each key. `order_by` must be non-null and unique within a key.

    Each task deduplicates locally before the shuffle, however many duplicates a key has. The result is
    partitioned by the keys, so a join on them needs no further shuffle.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    if all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields):
        first_value_aggs = {
            field.name: f"min_by({field.name}, {order_by})" for field in value_fields
        }
        return (
            df.groupBy(*keys)
            .agg(*alias_exprs(**first_value_aggs))
            .selectExpr(*df.columns)
        )
    # Spark cannot hash-aggregate string values, and a row_number filter is faster than a sort aggregate.
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    return df.select("*", *alias_exprs(_rank=rank)).filter("_rank = 1").drop("_rank")
