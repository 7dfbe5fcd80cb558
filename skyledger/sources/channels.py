"""Message channels between the collector and the jobs.

Every channel is read with the `schemas.MESSAGE` schema, in batch or streaming mode. Writes block until the brokers
acknowledge them or the files are committed, and raise on failure.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.columns import alias_exprs
from skyledger.operators.skew import repartition_small_input
from skyledger.schemas import BROKER_TIME, MESSAGE, SchemaSpec, to_ddl
from skyledger.sources.files import Folder, with_isolated_append

_MAX_TOPIC_PARTITIONS = 2**16


class Channel(Protocol):
    """A message source and sink."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read messages as a stream."""

    def send(self, messages: DataFrame) -> None:
        """Publish messages with the columns response_id, fetched_at, key and payload."""


@dataclass(frozen=True)
class KafkaTopic:
    """A channel backed by a Kafka topic. Requires Spark's Kafka connector on the classpath.

    `start` applies only to streams without a checkpoint; "latest" skips existing messages. Expired
    offsets do not fail a stream unless `options` enables failOnDataLoss.
    """

    servers: str
    topic: str
    start: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(
            **self.read_options(spark, "earliest")
        )
        return from_kafka_records(reader.load())

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.read_options(spark, self.start)
        )
        return from_kafka_records(reader.load())

    def send(self, messages: DataFrame) -> None:
        messages.selectExpr("key", "payload AS value").write.format("kafka").options(
            **self.write_options()
        ).save()

    def read_options(
        self, spark: SparkSession, starting_offsets: str
    ) -> dict[str, str]:
        """Return the Kafka source options. Large partitions are split into offset ranges."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options. All in-sync replicas must acknowledge each message."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.retries": "3",
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    message_id is unique but monotonic only within a partition, and duplicates sent without a key can land in
    different partitions. The broker timestamp is included to determine which duplicate arrived first.
    """
    return records.select(
        *alias_exprs(
            message_id=f"`offset` * {_MAX_TOPIC_PARTITIONS} + `partition`",
            topic_partition="`partition`",
            topic_offset="`offset`",
            received_at="`timestamp`",
            payload="value",
            **{BROKER_TIME: "unix_micros(`timestamp`)"},
        )
    )


@dataclass(frozen=True)
class MessageFolder:
    """A channel backed by Parquet files, such as a topic archive. `options` are passed to the file stream source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        messages = self.scan(spark)
        return repartition_small_input(messages, messages, "message_id")

    def stream(self, spark: SparkSession) -> DataFrame:
        return repartition_small_input(
            stream_parquet(spark, self.path, MESSAGE, self.options),
            self.scan(spark),
            "message_id",
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read messages without repartitioning, for queries too cheap to justify a shuffle."""
        return spark.read.schema(to_ddl(MESSAGE)).parquet(self.path)

    def send(self, messages: DataFrame) -> None:
        with_isolated_append(
            _to_file_messages(messages, "response_id", "fetched_at", "payload").write
        ).parquet(self.path)


@dataclass(frozen=True)
class LandingFolder:
    """A channel backed by JSON Lines files. `options` are passed to the file stream source.

    Lines have no arrival order, so message_id is a hash of the line. This makes deduplication independent
    of how the lines are distributed across files.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(spark.read.text(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(
            spark.readStream.options(**self.options).text(self.path)
        )

    def send(self, messages: DataFrame) -> None:
        with_isolated_append(messages.selectExpr("string(payload)").write).text(
            self.path
        )

    @staticmethod
    def _as_messages(lines: DataFrame) -> DataFrame:
        line_hash = "shiftrightunsigned(xxhash64(value), 2)"
        return _to_file_messages(
            lines, line_hash, "_metadata.file_modification_time", "binary(value)"
        )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: SchemaSpec,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    if Folder(spark, path).is_file():
        # The file stream source rejects a plain file path, but accepts a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(to_ddl(schema)).options(**(options or {})).parquet(path)
    )


def _to_file_messages(
    df: DataFrame, message_id_expr: str, received_at_expr: str, payload_expr: str
) -> DataFrame:
    return df.select(
        *alias_exprs(
            message_id=message_id_expr,
            topic_partition="int(NULL)",
            topic_offset="bigint(NULL)",
            received_at=received_at_expr,
            payload=payload_expr,
        )
    )
