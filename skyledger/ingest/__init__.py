"""Ingest data from polled sites into clean observations. The same functions support batch and streaming DataFrames."""
