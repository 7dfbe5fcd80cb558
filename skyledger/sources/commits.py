"""A commit log that makes multi-file writes atomic."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from skyledger.session import is_local
from skyledger.sources.files import Folder, with_isolated_append

# Commit records are grouped into subfolders so that the latest can be found without a full listing.
_GROUP_SIZE = 1000
_CLUSTER_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
# Local mode gains nothing from task-side renames. Skip checksum files, since Parquet has its own checksums.
_LOCAL_WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class CommitSnapshot:
    """The writes committed at a point in time: all up to and including `last`, except those in `unfinished`."""

    last: int
    unfinished: frozenset[int]

    def __contains__(self, commit_number: int) -> bool:
        return commit_number <= self.last and commit_number not in self.unfinished

    def hold(self, expr: str) -> str:
        """Return a SQL predicate that is true when `expr` is a commit number in this snapshot."""
        is_finished = (
            f"{expr} NOT IN ({', '.join(map(str, sorted(self.unfinished)))})"
            if self.unfinished
            else "true"
        )
        return f"({expr} <= {self.last} AND {is_finished})"


class CommitLog:
    """A log of the writes to a folder, numbered from 1 and tracked in its `_commits` subfolder.

    Each write tags its files with its commit number and commits by renaming a single record. A failed write's
    number is never reused, so its orphaned files stay invisible. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, f"{path.rstrip('/')}/_commits")

    def exists(self) -> bool:
        """Return whether any write has been started."""
        return self._folder.exists()

    def committed(self) -> CommitSnapshot:
        """Return a snapshot of the currently committed writes."""
        last_commit = 0
        for group in reversed(self._folder.names("done/")):
            if records := self._folder.names(f"{group}/"):
                last_commit = _parse_commit_number(records[-1])
                break
        return CommitSnapshot(
            last_commit,
            frozenset(map(_parse_commit_number, self._folder.names("open/"))),
        )

    def begin(self) -> int:
        """Reserve and return the next commit number."""
        snapshot = self.committed()
        commit_number = max([snapshot.last, *snapshot.unfinished]) + 1
        self._folder.write_text(f"open/{commit_number}", "{}")
        return commit_number

    def commit(self, commit_number: int, **metadata: Any) -> None:
        """Commit a write, storing `metadata` in its commit record."""
        if metadata:
            self._folder.write_text(
                f"open/{commit_number}", json.dumps(metadata), overwrite=True
            )
        self._folder.move(f"open/{commit_number}", _commit_record_path(commit_number))

    def notes(self, commit_number: int) -> dict[str, Any]:
        """Return the metadata stored with a commit."""
        return json.loads(self._folder.read_text(_commit_record_path(commit_number)))

    def stream(self) -> DataFrame:
        """Return a stream with the `number` of each write as it is committed."""
        records = self._spark.readStream.option("recursiveFileLookup", True).text(
            f"{self._folder.path}/done"
        )
        return records.selectExpr("bigint(_metadata.file_name) AS number")


def create_commit_log_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer for Parquet files tracked by a commit log, so tasks can safely move their output into place."""
    return with_isolated_append(df.write).options(
        **(
            _LOCAL_WRITE_OPTIONS
            if is_local(df.sparkSession)
            else _CLUSTER_WRITE_OPTIONS
        )
    )


def _commit_record_path(commit_number: int) -> str:
    return f"done/{commit_number // _GROUP_SIZE:07d}/{commit_number:010d}"


def _parse_commit_number(record: str) -> int:
    return int(record.rpartition("/")[2])
