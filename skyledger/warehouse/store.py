"""The warehouse interface used by loads, and an implementation backed by Parquet folders."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    DEFAULT_ZONE,
    DateRange,
    to_local_time,
    from_local_time,
    local_date,
)
from skyledger.operators.numbering import with_serial_ids
from skyledger.session import side_by_side
from skyledger.sources.versioned import WriteMode, VersionedTable
from skyledger.warehouse.model import AGGREGATES, CITIES, MEASUREMENTS, TABLES, Table
from skyledger.warehouse.rules import conform_to_table


class TableSource(Protocol):
    """A source from which the three warehouse tables can be read."""

    def read(self, table: Table) -> DataFrame:
        """Read all rows of the table."""


class Warehouse(ABC):
    """Storage for the three tables. Each write is atomic, expects valid rows, and adds serial ids and load times.

    Assumes a single writer at a time. `zone` is the time zone that determines a fact's local date.
    """

    def __init__(
        self,
        spark: SparkSession,
        zone: str,
        column_names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.zone = zone
        self._column_names = dict(column_names or {})

    @abstractmethod
    def create(self) -> None:
        """Create any missing tables as empty tables with their declared schemas."""

    @abstractmethod
    def read(self, table: Table, days: DateRange | None = None) -> DataFrame:
        """Read the table. Facts and aggregates are filtered to `days`, if given."""

    @abstractmethod
    def last_id(self, table: Table) -> int:
        """Return the highest serial id in use, or 0 if there is none."""

    @abstractmethod
    def store(self, table: Table, df: DataFrame, mode: WriteMode) -> None:
        """Write rows that already have all stored columns."""

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to the table."""
        self.store(table, self._completed(table, conform_to_table(df, table)), "append")

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self.store(
            table, self._completed(table, conform_to_table(df, table)), "replace"
        )

    def upsert(
        self, table: Table, df: DataFrame, days: DateRange | None = None
    ) -> None:
        """Upsert rows by key, preserving the serial ids of updated rows. All rows must fall within `days`."""
        existing_ids = self.read(table, days).selectExpr(
            *table.key, f"{table.serial} AS former_id"
        )
        updates = self._completed(
            table,
            conform_to_table(df, table).join(existing_ids, list(table.key), "left"),
        )
        self.store(
            table,
            updates.withColumn(table.serial, F.coalesce("former_id", table.serial)),
            "upsert",
        )

    def copy_from(self, source: TableSource, *tables: Table) -> None:
        """Populate empty tables (by default all three) from another warehouse, preserving ids and load times."""
        for table in tables or TABLES:
            self.store(table, source.read(table), "append")

    def remove_cities(self, cities: DataFrame) -> None:
        """Delete the given cities. They must no longer be referenced by any fact or aggregate."""
        self.store(
            CITIES,
            self.read(CITIES).join(cities.select("city_id"), "city_id", "left_anti"),
            "replace",
        )

    def tidy(self) -> None:
        """Reclaim storage that this instance's writes no longer need. Databases do this automatically."""

    def _completed(self, table: Table, df: DataFrame) -> DataFrame:
        if table.serial:
            df = self._with_ids(table, df)
        return (
            df.withColumn(table.load_time, F.current_timestamp())
            if table.load_time
            else df
        )

    def _with_ids(self, table: Table, df: DataFrame) -> DataFrame:
        return with_serial_ids(df, table.serial, table.key, self.last_id(table))

    def _stored_name(self, column: str) -> str:
        return self._column_names.get(column, column)


class FolderWarehouse(Warehouse):
    """Versioned Parquet tables under one path. Facts are partitioned by day, aggregates by month.

    For existing tables, `column_names` maps this library's column names to the stored ones, and
    `clock_columns` lists, by library name, the timestamps stored as timestamp_ntz in the local time of `zone`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zone: str = DEFAULT_ZONE,
        column_names: Mapping[str, str] | None = None,
        clock_columns: Collection[str] = (),
    ):
        super().__init__(spark, zone, column_names)
        self._clock_columns = frozenset(clock_columns)
        self._tables = {
            table: self._open(table, f"{path}/{table.name}") for table in TABLES
        }

    def create(self) -> None:
        missing = [
            versioned
            for versioned in self._tables.values()
            if versioned.last_batch() < 0
        ]
        side_by_side(
            self.spark,
            *(partial(versioned.replace, versioned.read()) for versioned in missing),
        )

    def read(self, table: Table, days: DateRange | None = None) -> DataFrame:
        versioned = self._tables[table]
        if days is None or table is MEASUREMENTS:
            return self._as_declared(table, versioned.read(days))
        months = DateRange(
            days.first.replace(day=1),
            days.last,
            tuple(sorted({day.replace(day=1) for day in days.only})),
        )
        return self._as_declared(table, versioned.read(months)).filter(
            days.hold("aggregate_date")
        )

    def last_id(self, table: Table) -> int:
        return self._tables[table].greatest_serial()

    def store(self, table: Table, df: DataFrame, mode: WriteMode) -> None:
        self._tables[table].write(self._as_stored(table, df), mode)

    def copy_from(self, source: TableSource, *tables: Table) -> None:
        copy_tasks = (
            partial(self.store, table, source.read(table), "append")
            for table in tables or TABLES
        )
        side_by_side(self.spark, *copy_tasks)

    def tidy(self) -> None:
        for versioned in self._tables.values():
            versioned.tidy()

    def consolidate(self) -> None:
        """Compact each table into a single version with large files. Older versions are no longer read afterwards."""
        side_by_side(
            self.spark,
            *(
                partial(versioned.replace, versioned.read())
                for versioned in self._tables.values()
            ),
        )

    def _open(self, table: Table, path: str) -> VersionedTable:
        stored_name = self._stored_name
        time_col = stored_name("observed_at")
        partition_exprs = {
            MEASUREMENTS: (
                f"date({time_col})"
                if "observed_at" in self._clock_columns
                else local_date(time_col, self.zone)
            ),
            AGGREGATES: f"trunc({stored_name('aggregate_date')}, 'month')",
        }
        dtypes = table.shape | dict.fromkeys(
            self._clock_columns & table.shape.keys(), "timestamp_ntz"
        )
        schema = {stored_name(name): data_type for name, data_type in dtypes.items()}
        key = tuple(map(stored_name, table.key))
        serial = table.serial and stored_name(table.serial)
        return VersionedTable(
            self.spark, path, schema, key, partition_exprs.get(table), serial
        )

    def _as_declared(self, table: Table, df: DataFrame) -> DataFrame:
        def column_expr(name: str) -> str:
            stored_name = self._stored_name(name)
            return f"{from_local_time(stored_name, self.zone) if name in self._clock_columns else stored_name} AS {name}"

        return df.selectExpr(*map(column_expr, table.shape))

    def _as_stored(self, table: Table, df: DataFrame) -> DataFrame:
        def column_expr(name: str) -> str:
            value = (
                to_local_time(name, self.zone) if name in self._clock_columns else name
            )
            return f"{value} AS {self._stored_name(name)}"

        return df.selectExpr(*map(column_expr, table.shape))
