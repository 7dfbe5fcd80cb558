"""Scale the partition count with table size to keep tasks small.

Weather rows take over ten times more space in a sort or hash table than in Parquet. With Spark's defaults, a task
that buffers its rows would need gigabytes of memory, and shuffle partitions would grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.skew import get_shuffle_partitions
from skyledger.session import configured

_SPLIT_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.files.openCostInBytes": 2**18,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}


def get_small_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return config overrides that cap task input size, omitting settings already within the limits."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return {
        key: str(max_bytes)
        for key, max_bytes in _SPLIT_SIZE_LIMITS.items()
        if parse_bytes(spark.conf.get(key)) > max_bytes
    }


@contextmanager
def in_small_tasks(table: DataFrame) -> Iterator[None]:
    """Temporarily use small input splits and at least one shuffle partition per split of the stored `table`.

    Has no effect if the table has at most one such split per core, since its tasks are already small.
    """
    spark = table.sparkSession
    shuffle_partitions = get_shuffle_partitions(table)
    settings = get_small_split_settings(spark)
    with configured(spark, settings):
        num_splits = table.select("*").rdd.getNumPartitions()
    if num_splits > shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(num_splits)
    with configured(
        spark,
        (
            settings
            if num_splits
            > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
            else {}
        ),
    ):
        yield
