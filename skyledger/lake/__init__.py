"""Consistent reads of the data lake, plus backfill, compaction and retention jobs."""
