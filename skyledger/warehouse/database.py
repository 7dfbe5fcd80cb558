"""Warehouse backend for relational databases, using JDBC and standard SQL."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from itertools import chain
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from skyledger.functions.clock import (
    DEFAULT_ZONE,
    DateRange,
    to_local_time,
    from_local_time,
)
from skyledger.sources.versioned import WriteMode
from skyledger.warehouse.model import (
    AGGREGATES,
    CITIES,
    MEASUREMENTS,
    TABLES,
    Field,
    Table,
)
from skyledger.warehouse.store import Warehouse


def create_statement(table: Table) -> str:
    """Build the CREATE TABLE statement, including column types, defaults and key constraints."""
    lines = [
        _column_ddl(field) + _constraints_ddl(table, field)
        for field in table.stored_fields
    ]
    lines.append(f"PRIMARY KEY ({table.serial or ', '.join(table.key)})")
    if table is not CITIES:
        lines.append(f"FOREIGN KEY (city_id) REFERENCES {CITIES.name} (city_id)")
    if table is AGGREGATES:
        lines.append(f"UNIQUE ({', '.join(table.key)})")
    return f"CREATE TABLE {table.name} (\n    " + ",\n    ".join(lines) + "\n)"


def index_statements(table: Table) -> list[str]:
    """Build the DDL for the index that loads use to filter by date range."""
    if table is CITIES:
        return []
    return [f"CREATE INDEX {table.name}_by_time ON {table.name} ({table.key[1]})"]


class DatabaseWarehouse(Warehouse):
    """Warehouse stored in the database at a JDBC `url`. `properties` are Spark JDBC options, such as user and password.

    Reads and writes use up to `connections` tasks. Executors write to a staging table, and a single transaction
    copies its distinct rows to the target table, so task retries and failed jobs leave no duplicates or partial
    writes. Target tables are never dropped. Timestamps are stored as local time in `zone`.

    For an existing database, `column_names` maps this library's column names to the database's, quoted as its SQL
    dialect requires. With `assigns_ids`, the database generates the surrogate keys and load timestamps of new rows,
    so that its sequences advance and remain usable by other writers.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        zone: str = DEFAULT_ZONE,
        connections: int = 8,
        column_names: Mapping[str, str] | None = None,
        assigns_ids: bool = False,
    ):
        super().__init__(spark, zone, column_names)
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections
        self._assigns_ids = assigns_ids

    def create(self) -> None:
        with self._connection() as connection:
            missing = [
                table for table in TABLES if not _table_exists(connection, table.name)
            ]
        if missing and (self._column_names or self._assigns_ids):
            raise ValueError(
                f"the table {missing[0].name} must exist, since its columns are the database's own"
            )
        self._transact(
            *map(create_statement, missing),
            *chain.from_iterable(map(index_statements, missing)),
        )

    def read(self, table: Table, days: DateRange | None = None) -> DataFrame:
        source_sql = self._view(table) + (
            f" WHERE {_date_range_predicate(table, days)}" if days else ""
        )
        partition_column = table.serial or table.key[0]
        lower_bound, upper_bound = self._id_range(partition_column, source_sql)
        rows = self._reader(
            dbtable=f"(SELECT * FROM {source_sql}) selected",
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self._connections,
        ).load()
        return rows.selectExpr(
            *(
                f"CAST({from_local_time(name, self.zone) if type_ == 'timestamp' else name} AS {type_}) AS {name}"
                for name, type_ in table.shape.items()
            )
        )

    def last_id(self, table: Table) -> int:
        return self._id_range(table.serial, self._view(table))[1]

    def store(self, table: Table, rows: DataFrame, mode: WriteMode) -> None:
        with self._staged(table, rows) as staging_table:
            self._transact(*self.move_statements(table, staging_table, mode))

    def remove_cities(self, cities: DataFrame) -> None:
        # Delete by key: foreign key constraints prevent emptying the table, even within a transaction.
        with self._staged(CITIES, cities) as staging_table:
            delete_predicate = f"{self._stored_name('city_id')} IN (SELECT city_id FROM {staging_table})"
            self._transact(f"DELETE FROM {CITIES.name} WHERE {delete_predicate}")

    def move_statements(
        self, table: Table, staging_table: str, mode: WriteMode
    ) -> list[str]:
        """Build the SQL statements that load a staging table into the target table."""

        def build_insert(columns: list[str], where: str = "") -> str:
            target_columns = ", ".join(map(self._stored_name, columns))
            return f"INSERT INTO {table.name} ({target_columns}) SELECT DISTINCT {', '.join(columns)} FROM {staging_table}{where}"

        delete_predicate = f"{self._stored_name(table.serial)} IN (SELECT {table.serial} FROM {staging_table})"
        deletes_by_mode = {
            "append": [],
            "upsert": [f"DELETE FROM {table.name} WHERE {delete_predicate}"],
            "replace": [f"DELETE FROM {table.name}"],
        }
        if not (self._assigns_ids and table.serial):
            return [*deletes_by_mode[mode], build_insert(list(table.shape))]
        insert_with_ids = build_insert(
            list(table.shape), f" WHERE {table.serial} IS NOT NULL"
        )
        return [
            *deletes_by_mode[mode],
            insert_with_ids,
            build_insert(table.columns, f" WHERE {table.serial} IS NULL"),
        ]

    def _with_ids(self, table: Table, rows: DataFrame) -> DataFrame:
        if self._assigns_ids:
            return rows.selectExpr("*", f"bigint(NULL) AS {table.serial}")
        return super()._with_ids(table, rows)

    @contextmanager
    def _staged(self, table: Table, rows: DataFrame) -> Iterator[str]:
        """Write the rows to a new staging table, yield its name, and drop it on exit."""
        staging_table = f"stage_{uuid4().hex[:16]}"
        local_time_rows = rows.selectExpr(
            *(
                (
                    f"{to_local_time(name, self.zone)} AS {name}"
                    if type_ == "timestamp"
                    else name
                )
                for name, type_ in table.shape.items()
            )
        )
        self._transact(
            f"CREATE TABLE {staging_table} ({', '.join(map(_column_ddl, table.stored_fields))})"
        )
        try:
            options = {
                "numPartitions": str(self._connections),
                "batchsize": "10000",
                **self._properties,
            }
            local_time_rows.write.jdbc(self._url, staging_table, "append", options)
            yield staging_table
        finally:
            self._transact(f"DROP TABLE {staging_table}")

    def _view(self, table: Table) -> str:
        """Build a FROM-clause subquery that aliases the table's columns to this library's names."""
        columns = ", ".join(
            f"{self._stored_name(name)} AS {name}" for name in table.shape
        )
        return f"(SELECT {columns} FROM {table.name}) renamed"

    def _reader(self, **options: Any) -> DataFrameReader:
        base_options = {
            "url": self._url,
            "fetchsize": 10000,
            "preferTimestampNTZ": True,
            **self._properties,
        }
        return self.spark.read.format("jdbc").options(**base_options).options(**options)

    def _id_range(self, column: str, source_sql: str) -> tuple[int, int]:
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT min({column}), max({column}) FROM {source_sql}"
            )
            result.next()
            return result.getLong(1), result.getLong(2)

    def _transact(self, *statements: str) -> None:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        if "driver" in self._properties:
            # JARs added with --jars are visible to Spark's class loader, but not to DriverManager.
            driver_class = (
                java.lang.Thread.currentThread()
                .getContextClassLoader()
                .loadClass(self._properties["driver"])
            )
            connection = driver_class.newInstance().connect(self._url, properties)
        else:
            connection = java.sql.DriverManager.getConnection(self._url, properties)
        with closing(connection):
            yield connection


def _column_ddl(field: Field) -> str:
    return f"{field.name} {f'VARCHAR({field.max_length})' if field.max_length else field.type.upper()}"


def _constraints_ddl(table: Table, field: Field) -> str:
    default = "CURRENT_TIMESTAMP" if field.name == table.load_time else field.default
    return ("" if default is None else f" DEFAULT {default}") + (
        " NOT NULL" if field.required else ""
    )


def _date_range_predicate(table: Table, days: DateRange) -> str:
    """Build a date range predicate, using JDBC escape syntax so the literals are portable across databases."""
    if table is MEASUREMENTS:
        return f"observed_at BETWEEN {{ts '{days.first} 00:00:00'}} AND {{ts '{days.last} 23:59:59.999999'}}"
    return f"aggregate_date BETWEEN {{d '{days.first}'}} AND {{d '{days.last}'}}"


def _table_exists(connection: Any, name: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    return metadata.getTables(
        connection.getCatalog(), connection.getSchema(), stored_name, None
    ).next()
