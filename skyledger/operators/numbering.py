"""Distributed row numbering that is deterministic across task retries."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from skyledger.functions.columns import alias_exprs
from skyledger.operators.skew import get_shuffle_partitions
from skyledger.scratch import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def with_serial_ids(
    df: DataFrame, output_col: str, keys: Sequence[str], after: int
) -> DataFrame:
    """Add unique IDs greater than `after`. Rows must be unique on `keys`.

    Each of up to n partitions takes every n-th ID. This leaves gaps, like a database sequence, but requires
    no count or shuffle.
    """
    num_partitions = get_shuffle_partitions(df)
    id_expr = f"{after + 1}L + spark_partition_id() + {_ROW_INDEX_IN_PARTITION} * {num_partitions}"
    return (
        df.coalesce(num_partitions)
        .sortWithinPartitions(*keys)
        .select("*", *alias_exprs(**{output_col: id_expr}))
    )


def sort_with_row_numbers(
    df: DataFrame, output_col: str, *order_by: Column
) -> DataFrame:
    """Sort the rows and number them consecutively from 1. Collects only one count per partition to the driver."""
    sorted_df = checkpoint(df.orderBy(*order_by))
    row_counts = dict(
        sorted_df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    )
    offsets = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=1,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[spark_partition_id()]"
    )
    return sorted_df.select(
        "*", *alias_exprs(**{output_col: f"{offset_expr} + {_ROW_INDEX_IN_PARTITION}"})
    )
