"""Folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import glob
import secrets
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrameWriter, SparkSession


class Folder:
    """A Hadoop path wrapper with the file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._to_path = self._java("org.apache.hadoop.fs.Path")
        self._path = self._to_path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path is on a locally mounted file system, rather than HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def local_path(self) -> str:
        """Return the absolute local path of a mounted folder."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def holds(self, relative_path: str) -> bool:
        """Return whether `relative_path` exists in this folder."""
        return self._files.exists(self._below(relative_path))

    def holds_any(self, prefix: str) -> bool:
        """Return whether any relative path matches the glob `<prefix>*`."""
        if self.is_mounted() and self.exists():
            # Use a local glob, since Hadoop would first fetch the status of every entry.
            return any(glob.iglob(f"{prefix}*", root_dir=self.local_path()))
        return bool(self._files.globStatus(self._below(f"{prefix}*")))

    def names(self, prefix: str) -> list[str]:
        """Return the sorted relative paths that match the glob `<prefix>*`, without recursing into them."""
        statuses = self._files.globStatus(self._below(f"{prefix}*"))
        if not statuses:
            return []
        # Fetch the paths from the JVM as a single string to avoid one Py4J call per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        depth = prefix.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        if not self.exists():
            self._made_here = self._files.mkdirs(self._path)

    def read_text(self, relative_path: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._below(relative_path))) as stream:
            return bytes(
                self._java("org.apache.commons.io.IOUtils").toByteArray(stream)
            ).decode()

    def write_text(
        self, relative_path: str, text: str, overwrite: bool = False
    ) -> None:
        """Write a small text file. Fails if the file exists, unless `overwrite` is set."""
        with closing(
            self._files.create(self._below(relative_path), overwrite)
        ) as stream:
            stream.write(text.encode())

    def move(self, source: str, target: str) -> None:
        """Rename a file or subfolder within this folder."""
        self._rename(self._below(source), self._below(target))

    def hand_over(self, relative_path: str, target_path: str) -> Folder:
        """Move a subfolder to `target_path` and return it. This folder must have been created by this instance."""
        self._require_own()
        target = Folder(self._spark, target_path)
        self._rename(self._below(relative_path), target._path)
        target._made_here = True
        return target

    def remove(self) -> None:
        """Delete the folder recursively. It must have been created by this instance."""
        self._require_own()
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits. It must have been created by this instance."""
        self._require_own()
        self._files.deleteOnExit(self._path)

    def _java(self, class_name: str) -> Any:
        return getattr(self._spark._jvm, class_name)

    def _below(self, relative_path: str) -> Any:
        return self._to_path(f"{self.path}/{relative_path}")

    def _rename(self, source: Any, target: Any) -> None:
        self._files.mkdirs(target.getParent())
        if not self._files.rename(source, target):
            raise OSError(f"could not move {source} to {target}")

    def _require_own(self) -> None:
        if not self._made_here:
            raise PermissionError(f"{self.path} was not created by this run")


def with_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure an append with its own staging folder, so it cannot commit files left behind by a failed job."""
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
