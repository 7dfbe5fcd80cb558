"""Quarantine storage for rejected rows, so that jobs never drop data silently."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import with_isolated_append


@dataclass(frozen=True)
class Quarantine:
    """A folder with one Parquet table of rejected rows per record type. Every row includes its rejection reason."""

    path: str

    def folder(self, record_type: str) -> str:
        """Return the table path for a record type."""
        return f"{self.path}/{record_type}"

    def add(self, record_type: str, rejected_df: DataFrame) -> None:
        """Append rejected rows."""
        with_isolated_append(rejected_df.write).parquet(self.folder(record_type))

    def read(self, spark: SparkSession, record_type: str) -> DataFrame:
        """Read the rejected rows, dropping duplicates such as those written by reruns."""
        return spark.read.parquet(self.folder(record_type)).distinct()
