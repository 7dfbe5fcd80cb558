"""Readers for a data folder, which holds one Parquet table, `<name>.parquet`, per pipeline stage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.sources.channels import MessageFolder, stream_parquet
from skyledger.warehouse.model import AGGREGATES, CITIES, MEASUREMENTS, Table


@dataclass(frozen=True)
class DataFolder:
    """Read-only access to the tables in a data folder, using their declared schemas."""

    spark: SparkSession
    path: str

    @property
    def lake_path(self) -> str:
        """The path of the lake table."""
        return self._path("lake_observations")

    @property
    def topic(self) -> MessageFolder:
        """The Parquet archive of the topic."""
        return MessageFolder(self._path("weather_messages"))

    def sites(self) -> DataFrame:
        """Read the manually maintained list of sites to poll."""
        return self._read("sites", schemas.SITE)

    def responses(self) -> DataFrame:
        """Read the collector's API responses, one row per request."""
        return self._read("api_responses", schemas.RESPONSE)

    def response_stream(self) -> DataFrame:
        """Read the collector's API responses as a stream."""
        return stream_parquet(self.spark, self._path("api_responses"), schemas.RESPONSE)

    def messages(self) -> DataFrame:
        """Read the archived topic messages."""
        return self.topic.read(self.spark)

    def message_stream(self) -> DataFrame:
        """Read the archived topic messages as a stream."""
        return self.topic.stream(self.spark)

    def lake(self) -> DataFrame:
        """Read the lake observations."""
        return self._read("lake_observations", schemas.LAKE_ROW)

    def cities(self) -> DataFrame:
        """Read the city dimension table."""
        return self.read(CITIES)

    def measurements(self) -> DataFrame:
        """Read the measurement fact table."""
        return self.read(MEASUREMENTS)

    def aggregates(self) -> DataFrame:
        """Read the daily aggregates table."""
        return self.read(AGGREGATES)

    def read(self, table: Table) -> DataFrame:
        """Read a warehouse table. This lets a data folder act as a read-only warehouse."""
        return self._read(table.name, table.shape)

    def _read(self, table_name: str, schema: schemas.SchemaSpec) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(
            self._path(table_name)
        )

    def _path(self, table_name: str) -> str:
        return f"{self.path}/{table_name}.parquet"
