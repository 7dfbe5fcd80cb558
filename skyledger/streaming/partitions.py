"""Deduplicate observations across the partitions of a topic with unkeyed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.columns import alias_exprs
from skyledger.ingest.observations import beside_messages, fill_missing
from skyledger.operators.extent import days_of
from skyledger.schemas import MESSAGE, OBSERVATION, OBSERVATION_KEY
from skyledger.scratch import ScratchFolder
from skyledger.session import side_by_side
from skyledger.sources.quarantine import Quarantine
from skyledger.sources.versioned import VersionedTable
from skyledger.streaming.running import StreamSettings

_KEY = list(OBSERVATION_KEY)
_OFFSET_COLUMNS = ["topic_partition", "topic_offset"]
_COLUMN_TYPES = MESSAGE | OBSERVATION
# Duplicates are compared by these columns in this order, so the minimum is the earliest arrival.
_ARRIVAL_COLUMNS = [
    "received_at",
    *_OFFSET_COLUMNS,
    "payload",
    *(name for name in OBSERVATION if name not in _KEY),
]


class FirstArrivals:
    """Keep the earliest record of each observation by broker timestamp, regardless of partition lag.

    Messages are unkeyed, so duplicates are spread across topic partitions and a later batch can contain an earlier
    record, which then replaces the stored row. There is no watermark: processed offsets are partitioned by date,
    and each batch reads only the dates it contains. Invalid messages go to the `messages` table of `quarantine`.
    """

    def __init__(self, spark: SparkSession, path: str, settings: StreamSettings):
        offset_schema = {
            name: _COLUMN_TYPES[name]
            for name in (*_KEY, *_OFFSET_COLUMNS, "local_date")
        }
        observation_schema = {
            name: _COLUMN_TYPES[name] for name in (*_KEY, *_ARRIVAL_COLUMNS)
        } | {"copies": "bigint", "partitions": "array<int>"}
        self._spark = spark
        self._settings = settings
        self._counted = VersionedTable(
            spark, f"{path}/counted", offset_schema, period="local_date"
        )
        self._table = VersionedTable(
            spark,
            f"{path}/observations",
            observation_schema,
            OBSERVATION_KEY,
            "local_date",
        )
        self.quarantine = Quarantine(f"{path}/quarantine")

    def start(self, messages: DataFrame) -> StreamingQuery:
        """Start a query that upserts the observations in each micro-batch."""
        writer = messages.writeStream.foreachBatch(self._advance)
        return self._settings.start(self._spark, "first_arrivals", writer)

    def read(self) -> DataFrame:
        """Return one cleaned row per observation, with its topic partition, offset, `copies` and `partition_count`."""
        return self._table.read().selectExpr(
            "* EXCEPT (payload, partitions)", "size(partitions) AS partition_count"
        )

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self._counted.last_batch():
            return
        with ScratchFolder(self._spark) as scratch:
            parsed = scratch.keep(
                fill_missing(beside_messages(batch, self._settings.zone))
            )
            valid = parsed.filter("reason IS NULL")
            invalid = parsed.filter("reason IS NOT NULL").select(
                *batch.columns, "reason"
            )
            days = days_of(valid, "local_date")
            offsets = valid.select(*_KEY, *_OFFSET_COLUMNS, "local_date").distinct()
            new_offsets, _ = side_by_side(
                self._spark,
                lambda: scratch.keep(
                    offsets.join(
                        self._counted.read(days), [*_KEY, *_OFFSET_COLUMNS], "left_anti"
                    )
                ),
                lambda: self.quarantine.add("messages", invalid),
            )
            self._table.upsert(
                _merge_arrivals(self._table.read(days), valid, new_offsets), batch_id
            )
            # Write the offsets last, so that a retried batch identifies the same offsets as new.
            self._counted.append(new_offsets, batch_id)
        self._table.tidy()
        self._counted.tidy()


def _merge_arrivals(
    existing: DataFrame, incoming: DataFrame, new_offsets: DataFrame
) -> DataFrame:
    """Build the upsert rows for incoming observations. All three join inputs have one row per observation."""
    arrival_struct = f"struct({', '.join(_ARRIVAL_COLUMNS)})"
    increments = new_offsets.groupBy(*_KEY).agg(
        *alias_exprs(added="count(*)", added_in="collect_set(topic_partition)")
    )
    merged_columns = alias_exprs(
        first="least(held, offered)",
        copies="coalesce(copies, 0) + coalesce(added, 0)",
        partitions="array_union(coalesce(partitions, array()), coalesce(added_in, array()))",
    )
    return (
        incoming.groupBy(*_KEY)
        .agg(*alias_exprs(offered=f"min({arrival_struct})"))
        .join(increments, _KEY, "left")
        .join(
            existing.select(
                *_KEY, "copies", "partitions", *alias_exprs(held=arrival_struct)
            ),
            _KEY,
            "left",
        )
        .select(*_KEY, *merged_columns)
        .select(*_KEY, "first.*", "copies", "partitions")
    )
