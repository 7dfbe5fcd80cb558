"""Deduplicate a stream of observations, always keeping the first arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from skyledger.functions.columns import alias_exprs
from skyledger.ingest.messages import arrival_order
from skyledger.schemas import OBSERVATION_KEY

# By default, Spark filters late events using the previous batch's watermark to support chained stateful
# operators, and runs empty batches to catch up. Neither is needed with a single stateful operator.
EAGER_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for off-heap RocksDB state. A provider set by the session or a checkpoint takes precedence.

    The watermark only advances between batches, so the state holds every observation in a backlog at once.
    """
    return {
        _STATE_STORE_SETTING: spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    }


def deduplicate_stream(observations: DataFrame, watermark_delay: str) -> DataFrame:
    """Emit only the first arrival of each observation, in the batch where it first appears.

    Observations at or below the watermark, which trails observed_at by `watermark_delay`, are dropped as late,
    and their state is evicted. Run the query in update mode with `EAGER_WATERMARK_SETTINGS`.

    `dropDuplicates` would keep whichever duplicate a task sees first, and would shuffle every duplicate.
    An aggregation is deterministic and combines duplicates before the shuffle.
    """
    value_columns = ", ".join(
        name for name in observations.columns if name not in OBSERVATION_KEY
    )
    first_arrival = f"min_by(struct({value_columns}), {arrival_order(observations)})"
    # Spark's watermark starts at the epoch, which would make pre-epoch timestamps late even in the first batch.
    event_time = "greatest(observed_at, timestamp_seconds(1))"
    return (
        observations.select(
            "*",
            *alias_exprs(event_time=event_time),
            _random_batch_token(observations.sparkSession).alias("batch"),
        )
        .withWatermark("event_time", watermark_delay)
        .groupBy(*OBSERVATION_KEY, "event_time")
        .agg(*alias_exprs(first=first_arrival, is_new="min(batch) = max(batch)"))
        .filter("is_new")
        .selectExpr(*OBSERVATION_KEY, "first.*")
    )


def _random_batch_token(spark: SparkSession) -> Column:
    """Return a random 64-bit token shared by all rows in a batch, using a subquery evaluated once per batch.

    Unlike the batch timestamp, the token changes even if the clock stalls or is set back. `uuid()` is unsuitable
    because a subquery reuses its seed across batches. Checkpointed state stores the token as a timestamp.
    """
    token_expr = "timestamp_micros(xxhash64(reflect('java.util.UUID', 'randomUUID')))"
    return spark.range(1, numPartitions=1).selectExpr(token_expr).scalar()
