"""Replay a stored table to a streaming job in increments that simulate its original arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from skyledger.functions.columns import alias_exprs
from skyledger.operators.sizing import get_small_split_settings
from skyledger.session import configured
from skyledger.sources.files import Folder


class Deliveries:
    """A table staged at a new `path`, partitioned into deliveries by the integer expression `delivery_expr`.

    `stream` reads the released deliveries. Each is released atomically, so it is never split across batches.
    """

    def __init__(self, rows: DataFrame, path: str, delivery_expr: str):
        spark = rows.sparkSession
        # The writer sorts each task's rows by delivery.
        with configured(spark, get_small_split_settings(spark)):
            rows.select("*", *alias_exprs(delivery=delivery_expr)).write.partitionBy(
                "delivery"
            ).parquet(f"{path}/waiting")
        partition_names = Folder(spark, f"{path}/waiting").names("delivery=")
        self._waiting = sorted(
            int(name.removeprefix("delivery=")) for name in partition_names
        )
        self._folder = Folder(spark, path)
        Folder(spark, f"{path}/arrived").create()
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(f"{path}/arrived")

    @classmethod
    def in_id_ranges(
        cls,
        rows: DataFrame,
        path: str,
        id_column: str,
        max_ranges: int,
        lag_expr: str = "0",
    ) -> Deliveries:
        """Split rows into up to `max_ranges` ascending ID ranges, one per delivery, delaying each row by `lag_expr` deliveries."""
        min_id, max_id = rows.selectExpr(
            f"coalesce(min({id_column}), 0)", f"coalesce(max({id_column}), 0)"
        ).first()
        range_size = (max_id - min_id) // max_ranges + 1
        boundary_indicators = (
            f"int({id_column} >= {start})"
            for start in range(min_id, max_id + 1, range_size)
        )
        return cls(rows, path, " + ".join([*boundary_indicators, lag_expr]))

    def deliver_through(self, delivery_id: int) -> None:
        """Release all pending deliveries up to and including `delivery_id`."""
        while self._waiting and self._waiting[0] <= delivery_id:
            next_id = self._waiting.pop(0)
            self._folder.move(f"waiting/delivery={next_id}", f"arrived/{next_id}")

    def feed(self, query: StreamingQuery) -> dict[int, StreamingQueryProgress]:
        """Process pending deliveries one at a time with a running query on `stream`, then stop the query.

        Returns a mapping from each delivery ID to the progress of the batch that processed it.
        """
        progress_by_delivery = {}
        spark = self.stream.sparkSession
        try:
            # File splits follow the settings of the source stream's session, not those of the query.
            with configured(spark, get_small_split_settings(spark)):
                for delivery_id in list(self._waiting):
                    self.deliver_through(delivery_id)
                    query.processAllAvailable()
                    progress_by_delivery[delivery_id] = _get_last_batch_progress(query)
        finally:
            query.stop()
        return progress_by_delivery


def _get_last_batch_progress(query: StreamingQuery) -> StreamingQueryProgress:
    """Return the latest progress update with input rows. Idle queries also report progress periodically."""
    last_progress = query.lastProgress
    return (
        last_progress
        if last_progress.numInputRows
        else [progress for progress in query.recentProgress if progress.numInputRows][
            -1
        ]
    )
