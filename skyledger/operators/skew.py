"""Join and repartitioning helpers for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_exprs
from skyledger.scratch import materialize

# Config key and default for the maximum number of rows that `join_dimension` broadcasts.
BROADCAST_ROWS_SETTING = "spark.skyledger.broadcastRows"
BROADCAST_ROWS = 500_000

# With fewer hash buckets, even a few dates would collide and could not be coalesced into balanced partitions.
_MIN_BUCKETS = 64


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(dimension_df: DataFrame) -> bool:
    """Return whether the row count is within the broadcast threshold. Assumes bounded row size."""
    return dimension_df.count() <= int(
        dimension_df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS))
    )


def join_dimension(
    df: DataFrame,
    dimension_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join skewed data to a dimension, using a broadcast join if it is small enough and a salted join otherwise.

    The dimension is read twice, so it should be materialized. Its row size must be bounded.
    """
    if is_broadcastable(dimension_df):
        return df.join(F.broadcast(dimension_df), list(join_keys), how)
    return salted_join(df, dimension_df, join_keys, salt_by, how)


def salted_join(
    df: DataFrame,
    dimension_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `df` to spread them across tasks.

    `salt_by` is an expression that varies within a key. Dimension rows are replicated only for hot keys.
    """
    # Joining on a hash also matches null keys. A collision only causes a key to be salted unnecessarily.
    key_hash = alias_exprs(_key=f"xxhash64({', '.join(join_keys)})")
    key_counts_df = df.groupBy(*key_hash).count()
    rows_per_partition = key_counts_df.selectExpr(
        f"sum(count) / {get_shuffle_partitions(df)}"
    ).scalar()
    salt_counts_df = key_counts_df.select(
        "_key", F.ceil(F.col("count") / rows_per_partition).alias("_splits")
    )
    # Hot keys exceed the average partition size, so there are fewer of them than partitions and broadcasting is safe.
    hot_keys_df = F.broadcast(materialize(salt_counts_df.filter("_splits > 1")))

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            input_df.select("*", *key_hash)
            .join(hot_keys_df, "_key", "left")
            .selectExpr(*input_df.columns, f"{salt_expr} AS _salt")
        )

    salted_df = add_salt(df, f"pmod(xxhash64({salt_by}), coalesce(_splits, 1))")
    replicated_df = add_salt(
        dimension_df, "explode(sequence(0L, coalesce(_splits, 1) - 1))"
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def rebalance(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance by `keys` before writing. Adaptive execution coalesces small partitions and splits skewed ones."""
    return df.hint("rebalance", max(get_shuffle_partitions(df), _MIN_BUCKETS), *keys)


def repartition_small_input(
    df: DataFrame, source_df: DataFrame, *keys: str
) -> DataFrame:
    """Repartition by `keys` before expensive per-row work if the file scan `source_df` would leave cores idle.

    Inputs with at least one split per core are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if source_df.rdd.getNumPartitions() < num_cores
        else df
    )
