"""Output locations for a single job run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skyledger.scratch import new_scratch_path
from skyledger.sources.quarantine import Quarantine
from skyledger.streaming.running import IMMEDIATE_TRIGGER, StreamSettings
from skyledger.warehouse.store import FolderWarehouse

log = logging.getLogger(__name__)


class Workspace:
    """A per-run lake, warehouse, quarantine and checkpoint under the shared scratch directory."""

    def __init__(self, spark: SparkSession, label: str):
        self.path = new_scratch_path(spark, label)
        self.lake = f"{self.path}/lake"
        self.output = f"{self.path}/output"
        self.staging = f"{self.path}/staging"
        self.quarantine = Quarantine(f"{self.path}/quarantine")
        self.settings = StreamSettings(f"{self.path}/checkpoint")
        self.continuous = StreamSettings(
            self.settings.checkpoint, trigger=IMMEDIATE_TRIGGER
        )
        self.warehouse = FolderWarehouse(spark, f"{self.path}/warehouse")
        log.info("writing to %s", self.path)

    def save(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame to the run's output path as Parquet and read it back."""
        df.write.parquet(self.output)
        return df.sparkSession.read.schema(df.schema).parquet(self.output)
