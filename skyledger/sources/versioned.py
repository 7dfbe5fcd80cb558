"""Versioned Parquet tables with atomic append, upsert and replace."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import chain
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import DateRange
from skyledger.functions.columns import alias_exprs
from skyledger.operators.dedup import first_per_key
from skyledger.operators.extent import aggregate_scalar
from skyledger.operators.skew import rebalance
from skyledger.schemas import SchemaSpec, to_ddl
from skyledger.sources.commits import CommitLog, create_commit_log_writer
from skyledger.sources.files import Folder

WriteMode = Literal["append", "upsert", "replace"]

# Readers list and merge a partition's versions, so a partition is compacted once it has this many.
MOST_VERSIONS = 100
_NULL_PERIOD_PARTITION = "period=__HIVE_DEFAULT_PARTITION__"


class Version(NamedTuple):
    """One write to one partition. `kind` is a `WriteMode`, or "merge" for a compaction of all earlier versions."""

    period: str
    number: int
    kind: str

    @property
    def folder(self) -> str:
        """The version's path relative to the table root."""
        return f"{self.period}/version={self.number:010d}-{self.kind}"


class _CommitMetadata(NamedTuple):
    """Table state carried forward by each commit, so readers and writers only need the latest commit record."""

    batch: int = -1
    replaced_by: int = 0
    # The maximum serial before the latest batch, and the versions written by that batch.
    earlier_serial: int = 0
    newest: Sequence[Sequence] = ()


class VersionedTable:
    """A table where each write adds a folder, `period=<date>/version=<number>-<kind>`, per affected partition.

    Spark's built-in overwrite deletes before writing, so a failure in between loses data. Here a write becomes visible
    only once its commit record exists: failed writes are ignored, a table can be rewritten from its own rows, and
    concurrent readers are unaffected. Reads and writes list, scan and merge only the partitions they need, so their
    cost does not grow with the table's history. Concurrent writers are not supported.

    `period` is the date expression to partition by, derived from the key. A write is skipped unless its `batch` id
    exceeds the last one, which makes micro-batch replays idempotent. `serial` names the column for `greatest_serial`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shape: SchemaSpec,
        key: tuple[str, ...] = (),
        period: str | None = None,
        serial: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._log = CommitLog(spark, path)
        self._shape = shape
        self._key = key
        self._period = period
        self._serial = serial
        self._own: dict[str, list[Folder]] = defaultdict(list)
        self._outdated: list[list[Folder]] = []
        self._serial_after_batch = {-1: 0}

    def versions(self, periods: DateRange | None = None) -> list[Version]:
        """List the active versions of the given periods (all by default)."""
        if periods is None:
            return self._versions_in(["period=*"])
        if periods.only or periods.first == periods.last:
            return self._versions_in(
                f"period={day}" for day in periods.only or [periods.first]
            )
        partitions = (
            name
            for name in self._folder.names("period=")
            if name != _NULL_PERIOD_PARTITION
        )
        return self._versions_in(
            name
            for name in partitions
            if date.fromisoformat(name.removeprefix("period=")) in periods
        )

    def last_batch(self) -> int:
        """Return the last committed batch id, or -1 if there is none."""
        return self._notes(self._log.committed().last).batch

    def greatest_serial(self) -> int:
        """Return the maximum value ever written to the serial column, or 0 if there is none."""
        return self._greatest_serial(self._notes(self._log.committed().last))

    def read(self, periods: DateRange | None = None) -> DataFrame:
        """Read the current rows of the given periods (all by default)."""
        return self._current(self.versions(periods))

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows to the table."""
        self.write(rows, "append", batch)

    def upsert(self, rows: DataFrame, batch: int | None = None) -> None:
        """Insert rows, replacing existing rows with the same key. The input must have one row per key."""
        self.write(rows, "upsert", batch)

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        """Overwrite the entire table with `rows`."""
        self.write(rows, "replace", batch)

    def write(self, rows: DataFrame, kind: WriteMode, batch: int | None = None) -> None:
        """Cast rows to the table schema, write them and compact affected partitions that have too many versions."""
        metadata = self._notes(self._log.committed().last)
        if batch is not None and batch <= metadata.batch:
            return
        typed_df = rows.selectExpr(
            *(
                f"CAST({name} AS {type_}) AS {name}"
                for name, type_ in self._shape.items()
            )
        )
        if self._serial:
            metadata = metadata._replace(earlier_serial=self._greatest_serial(metadata))
        partitions, metadata = self._commit(
            typed_df,
            kind,
            metadata._replace(batch=metadata.batch + 1 if batch is None else batch),
        )

        if kind != "replace" and metadata.batch + 1 >= MOST_VERSIONS:
            version_groups = (
                self._versions_in([partition]) for partition in partitions
            )
            if to_compact := [
                version
                for group in version_groups
                if len(group) >= MOST_VERSIONS
                for version in group
            ]:
                self._commit(self._current(to_compact), "merge", metadata)

    def tidy(self) -> None:
        """Delete superseded versions written by this instance, except the latest set, which may still be in use."""
        while len(self._outdated) > 1:
            for folder in self._outdated.pop(0):
                folder.remove()

    def _notes(self, commit_number: int) -> _CommitMetadata:
        if commit_number:
            return _CommitMetadata(**self._log.notes(commit_number))
        if self._folder.holds_any("version="):
            raise ValueError(
                f"{self._folder.path} is laid out by version, not by period, and would read as empty"
            )
        return _CommitMetadata()

    def _greatest_serial(self, metadata: _CommitMetadata) -> int:
        if metadata.batch not in self._serial_after_batch:
            latest_batch_df = self._scan(
                [Version(*version) for version in metadata.newest]
            )
            max_serial = aggregate_scalar(
                latest_batch_df,
                f"greatest(max({self._serial}), {metadata.earlier_serial})",
            )
            self._serial_after_batch = {metadata.batch: max_serial}
        return self._serial_after_batch[metadata.batch]

    def _versions_in(self, partitions: Iterable[str]) -> list[Version]:
        snapshot = self._log.committed()
        last_replace_commit = self._notes(snapshot.last).replaced_by
        versions_by_partition: dict[str, list[Version]] = defaultdict(list)
        for path in chain.from_iterable(
            self._folder.names(f"{partition}/version=") for partition in partitions
        ):
            partition, _, version_name = path.partition("/version=")
            commit_number, kind = version_name.split("-")
            if (
                int(commit_number) >= last_replace_commit
                and int(commit_number) in snapshot
            ):
                if kind == "merge":
                    versions_by_partition[partition].clear()
                versions_by_partition[partition].append(
                    Version(partition, int(commit_number), kind)
                )
        return list(chain.from_iterable(versions_by_partition.values()))

    def _scan(self, versions: list[Version]) -> DataFrame:
        reader = self._spark.read.schema(
            to_ddl({**self._shape, "period": "date", "version": "string"})
        )
        if not versions:
            return reader.parquet().limit(0)
        paths = (f"{self._folder.path}/{version.folder}" for version in versions)
        return reader.option("basePath", self._folder.path).parquet(*paths)

    def _current(self, versions: list[Version]) -> DataFrame:
        """Merge on read, shuffling for the latest row per key only where an upsert follows another version."""
        oldest = {version.period: version for version in reversed(versions)}
        to_merge = {
            v.period for v in versions if v.kind == "upsert" and v != oldest[v.period]
        }
        df = self._scan(
            [version for version in versions if version.period not in to_merge]
        ).selectExpr(*self._shape)
        if not to_merge:
            return df
        versioned_df = self._scan(
            [version for version in versions if version.period in to_merge]
        ).selectExpr(*self._shape, "-bigint(substring_index(version, '-', 1)) AS _age")
        return df.union(first_per_key(versioned_df, self._key, "_age").drop("_age"))

    def _commit(
        self, rows: DataFrame, kind: str, metadata: _CommitMetadata
    ) -> tuple[list[str], _CommitMetadata]:
        """Commit a new version of each affected partition. Return those partitions and the updated metadata."""
        commit_number = self._log.begin()
        staging = Folder(self._spark, f"{self._folder.path}/_stage-{commit_number}")
        staging.create()
        if self._period:
            rebalanced_df = rebalance(
                rows.select("*", *alias_exprs(period=self._period)), "period"
            )
            create_commit_log_writer(rebalanced_df).partitionBy("period").parquet(
                staging.path
            )
        else:
            create_commit_log_writer(rows).parquet(
                f"{staging.path}/{_NULL_PERIOD_PARTITION}"
            )
        versions = [
            Version(partition, commit_number, kind)
            for partition in staging.names("period=")
        ]
        folders = {
            v.period: staging.hand_over(v.period, f"{self._folder.path}/{v.folder}")
            for v in versions
        }
        staging.remove()

        if kind == "replace":
            metadata = metadata._replace(replaced_by=commit_number)
        if kind != "merge":
            metadata = metadata._replace(newest=versions)
        self._log.commit(commit_number, **metadata._asdict())

        if kind in ("replace", "merge"):
            superseded = list(self._own if kind == "replace" else folders)
            self._outdated.append(
                [
                    folder
                    for partition in superseded
                    for folder in self._own.pop(partition, [])
                ]
            )
        for partition, folder in folders.items():
            self._own[partition].append(folder)
        return list(folders), metadata
