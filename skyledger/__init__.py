"""Spark pipelines that ingest JSON weather observations into a Parquet data lake and load them into a star schema."""

__version__ = "0.1.0"
