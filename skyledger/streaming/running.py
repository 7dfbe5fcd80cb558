"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.functions.clock import DEFAULT_ZONE, MINUTE
from skyledger.session import configured, is_local
from skyledger.sources.files import Folder

WATERMARK_SECONDS = 10 * MINUTE
# Trigger interval that starts a micro-batch as soon as new data is available.
IMMEDIATE_TRIGGER = "0 seconds"

# Mounted file systems already have atomic renames and Hadoop checksums. On them, Spark's portable
# implementations of both features spawn a dozen shell commands per checkpoint file.
_MOUNTED_FS_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Configuration shared by all streaming jobs.

    `trigger` is an interval such as "30 seconds". If unset, the job processes all available data and stops.
    `delay_seconds` is how far the watermark lags behind the latest event time.
    """

    checkpoint: str
    trigger: str | None = None
    zone: str = DEFAULT_ZONE
    delay_seconds: int = WATERMARK_SECONDS

    @property
    def delay(self) -> str:
        """The watermark delay as a Spark interval string."""
        return f"{self.delay_seconds} seconds"

    def checkpoint_of(self, name: str) -> str:
        """Return the checkpoint location of the named query."""
        return f"{self.checkpoint}/{name}"

    def start(
        self,
        spark: SparkSession,
        name: str,
        writer: DataStreamWriter,
        extra_conf: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start the named query. `extra_conf` applies to this query only; the session config is restored."""
        trigger = (
            {"processingTime": self.trigger} if self.trigger else {"availableNow": True}
        )
        with configured(spark, {**self._tuning(spark), **(extra_conf or {})}):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint_of(name))
                .start()
            )

    def _tuning(self, spark: SparkSession) -> dict[str, str]:
        """Return performance-tuning defaults. Values already set on the session take precedence."""
        defaults = (
            dict(_MOUNTED_FS_SETTINGS)
            if Folder(spark, self.checkpoint).is_mounted()
            else {}
        )
        if is_local(spark):
            # Every state partition writes a file per batch, and Spark never coalesces state partitions.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        return {key: spark.conf.get(key, default) for key, default in defaults.items()}


def discard_batch(batch: DataFrame) -> None:
    """Write a replayed batch to the noop sink. Skipping the batch would leave its state uncommitted."""
    batch.write.format("noop").mode("append").save()


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and propagate its exception."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
