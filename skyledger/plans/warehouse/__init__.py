"""Jobs that load, repair and export the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from skyledger.functions.clock import DateRange, date_literal
from skyledger.functions.columns import alias_exprs
from skyledger.operators.sizing import in_small_tasks
from skyledger.plans.workspace import Workspace
from skyledger.session import side_by_side
from skyledger.sources.tables import DataFolder
from skyledger.warehouse import daily, export, load, repair, rules, salvage, twin_cities
from skyledger.warehouse.model import AGGREGATES, CITIES, MEASUREMENTS, Table
from skyledger.warehouse.store import FolderWarehouse

RUN_DATE = date(2024, 5, 23)


def daily_city_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature, pressure, humidity, wind and rain per city and day, directly from the lake.

    These are the warehouse's daily metrics without validation or rounding: every row with a city and a date is
    included, even duplicates and out-of-range values.
    """
    return daily.summarise_lake(DataFolder(spark, data_dir).lake())


def daily_warehouse_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily load, and return that date's aggregates with each city's name and fact count.

    The date's new cities and facts are appended and its aggregates replaced. stored_facts includes duplicates from
    earlier loads, so it can exceed measurement_count.
    """
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "daily-load")
    warehouse = workspace.warehouse
    warehouse.copy_from(data)
    load.load_day(data.lake_path, warehouse, workspace.quarantine, run_date)

    date_range = DateRange(run_date, run_date)
    fact_counts = (
        warehouse.read(MEASUREMENTS, date_range)
        .groupBy("city_id")
        .agg(*alias_exprs(facts="count(*)"))
    )
    return (
        warehouse.read(AGGREGATES, date_range)
        .join(warehouse.read(CITIES), "city_id", "left")
        .join(fact_counts, "city_id", "left")
        .selectExpr(
            *AGGREGATES.columns, "city_name", "coalesce(facts, 0) AS stored_facts"
        )
    )


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the star schema, run a full load from the lake, and return a summary per city.

    Use this to bootstrap a deployment or restore a lost warehouse. Rows that violate table constraints are quarantined.
    """
    workspace = Workspace(spark, "first-load")
    load.first_load(
        DataFolder(spark, data_dir).lake(), workspace.warehouse, workspace.quarantine
    )

    fact_exprs = alias_exprs(
        facts="count(*)",
        first_observed_at="min(observed_at)",
        last_observed_at="max(observed_at)",
    )
    aggregate_exprs = alias_exprs(
        aggregates="count(*)", total_rainfall="sum(total_rainfall)"
    )
    return _summarise_per_city(
        workspace.warehouse, fact_exprs, aggregate_exprs
    ).selectExpr(
        *CITIES.columns,
        "coalesce(facts, 0) AS fact_rows",
        "coalesce(aggregates, 0) AS aggregate_rows",
        "first_observed_at",
        "last_observed_at",
        "total_rainfall",
    )


def warehouse_backfill(
    spark: SparkSession, data_dir: str, days: DateRange = DateRange()
) -> DataFrame:
    """Backfill the warehouse from the lake, and return a per-date reconciliation of all lake rows.

    Daily runs miss the last hour of their day and any late-arriving data. A backfill appends only the missing facts
    and recomputes the aggregates for every day in the range.
    """
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "backfill")
    workspace.warehouse.copy_from(data)
    return load.backfill(
        data.lake_path, workspace.warehouse, workspace.quarantine, days
    ).by_date()


def load_new_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new cities from the lake into the dimension, and return it with the new rows flagged.

    Cities must be loaded before their facts. Each city is inserted from its first valid row and never updated;
    `city_history` tracks later names and coordinates.
    """
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "new-cities")
    workspace.warehouse.copy_from(data, CITIES)
    loader = load.Loader(workspace.warehouse, workspace.quarantine)
    unknown_cities = loader.unknown_cities(data.lake())
    loader.add_cities(unknown_cities)
    new_city_flags = unknown_cities.selectExpr("city_id", "true AS is_new")
    return (
        workspace.warehouse.read(CITIES)
        .join(new_city_flags, "city_id", "left")
        .fillna(False)
    )


def append_new_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new facts for known cities, and return the appended rows.

    The fact table has only a surrogate key, so no constraint prevents duplicates. Incoming rows are instead
    deduplicated against it by city and observation time before the append.
    """
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "new-facts")
    lake = data.lake()
    loader = load.Loader(workspace.warehouse, workspace.quarantine)
    with in_small_tasks(lake):
        last_id, (unknown_cities, days, _) = _run_during_copy(
            data, workspace.warehouse, MEASUREMENTS, lambda: loader.inspect(lake)
        )
        loader.add_facts(
            loader.accept(loader.screen(lake, missing_cities=unknown_cities), days)
        )
    return (
        workspace.warehouse.read(MEASUREMENTS)
        .filter(f"measurement_id > {last_id}")
        .drop("created_at")
    )


def upsert_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert aggregates recomputed from the lake, and return each row with its merge action.

    Unlike an overwrite, this preserves days that are no longer in the lake, and ids that may be referenced elsewhere.
    merge_action is replaced, added or kept.
    """
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "upsert")
    lake = data.lake()
    loader = load.Loader(workspace.warehouse, workspace.quarantine)

    def recompute_aggregates() -> DataFrame:
        return loader.summarise(
            loader.screen(lake, missing_cities=loader.unknown_cities(lake)).facts()
        ).aggregates

    with in_small_tasks(lake):
        last_id, updates = _run_during_copy(
            data, workspace.warehouse, AGGREGATES, recompute_aggregates
        )
        loader.merge_aggregates(updates)
    is_existing = f"aggregate_id <= {last_id}"
    return (
        workspace.warehouse.read(AGGREGATES)
        .join(
            updates.selectExpr(*AGGREGATES.key, "true AS merged"),
            list(AGGREGATES.key),
            "left",
        )
        .selectExpr(
            *AGGREGATES.columns,
            f"if(merged, if({is_existing}, 'replaced', 'added'), 'kept') AS merge_action",
            f"if({is_existing}, aggregate_id, NULL) AS kept_id",
        )
    )


def rebuild_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the aggregate table from the stored facts, and return it.

    Use this full refresh when the stored aggregates cannot be trusted. Duplicate facts are counted once, and
    aggregates for days without facts are removed.
    """
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "rebuild")
    workspace.warehouse.copy_from(data, AGGREGATES)
    repair.rebuild_aggregates(
        data.measurements(), workspace.warehouse, workspace.quarantine
    )
    return workspace.warehouse.read(AGGREGATES).selectExpr(*AGGREGATES.columns)


def remove_repeated_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table, and return the removed rows.

    Duplicates come from non-idempotent load retries. The first stored row is kept, and values_differ flags the
    removed rows that were not exact copies.
    """
    warehouse = Workspace(spark, "repair").warehouse
    warehouse.copy_from(DataFolder(spark, data_dir), MEASUREMENTS)
    return repair.remove_duplicate_facts(warehouse)


def warehouse_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the lake into valid and rejected rows, and return every warehouse constraint violation.

    A database fails the whole append on one invalid value and reports only that one. This job reports every
    offending row and column as null, too_long or overflow.
    """
    workspace = Workspace(spark, "screen")
    return rules.validate_lake(
        DataFolder(spark, data_dir).lake(), workspace.output, workspace.quarantine
    )


def reload_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and load observations that failed validation, and return the status of each.

    This avoids losing a whole reading to one invalid value. Long strings are truncated, and invalid required values
    are imputed from the city's nearest valid reading within three hours. Rows with no such donor stay rejected.
    """
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "reload")
    workspace.warehouse.copy_from(data, CITIES, MEASUREMENTS)
    return salvage.reload_rejected(
        data.lake(), workspace.warehouse, workspace.quarantine
    ).select(
        *MEASUREMENTS.key,
        *("row_id", "status", "donor_row_id"),
        *(
            "temperature_celsius",
            "feels_like_celsius",
            "temp_min_celsius",
            "temp_max_celsius",
            "pressure_hpa",
        ),
        *(
            "wind_speed_mps",
            "wind_gust_mps",
            "rain_1h_mm",
            "weather_condition",
            "weather_description",
        ),
    )


def consolidate_duplicate_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cities stored under multiple ids, along with their history, and return the aggregates.

    Cities transitively connected by distances of at most 3 km are merged under their lowest id. Means are weighted
    by measurement count. source_rows counts the aggregates merged into a row, and fact_rows the facts for its day.
    """
    workspace = Workspace(spark, "twin-cities")
    workspace.warehouse.copy_from(DataFolder(spark, data_dir))
    return twin_cities.consolidate_cities(
        workspace.warehouse, workspace.output, workspace.quarantine
    ).select(
        *AGGREGATES.key,
        *(
            "aggregate_id",
            "avg_temperature",
            "max_temperature",
            "min_temperature",
            "avg_feels_like",
            "avg_pressure",
        ),
        *(
            "avg_humidity",
            "avg_wind_speed",
            "max_wind_gust",
            "total_rainfall",
            "measurement_count",
        ),
        *("source_rows", "fact_rows"),
    )


def export_warehouse_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each fact with its city and daily aggregate as one denormalised table.

    Analysts can query it without joins or a warehouse connection. temperature_deviation is the reading minus
    the stored daily mean.
    """
    return export.export_star(
        DataFolder(spark, data_dir), Workspace(spark, "export").output
    )


def city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of each city's name and coordinates as a table of effective-dated versions.

    The dimension stores only the first version of a city, so use this table to look up name and location changes.
    """
    return Workspace(spark, "city-history").save(
        export.build_city_history(DataFolder(spark, data_dir).lake())
    )


def _run_during_copy(
    data: DataFolder, warehouse: FolderWarehouse, table: Table, step: Callable[[], Any]
) -> list[Any]:
    """Copy `table` while concurrently copying the cities and running `step`, which must need no other table.

    Returns the table's last id and the step's result.
    """

    def copy_table() -> int:
        warehouse.copy_from(data, table)
        return warehouse.last_id(table)

    def run_step() -> Any:
        warehouse.copy_from(data, CITIES)
        return step()

    return side_by_side(data.spark, copy_table, run_step)


def _summarise_per_city(
    warehouse: FolderWarehouse, facts: list[Column], aggregates: list[Column]
) -> DataFrame:
    """Join the city dimension to per-city summaries of the fact and aggregate tables."""
    return (
        warehouse.read(CITIES)
        .join(
            warehouse.read(MEASUREMENTS).groupBy("city_id").agg(*facts),
            "city_id",
            "left",
        )
        .join(
            warehouse.read(AGGREGATES).groupBy("city_id").agg(*aggregates),
            "city_id",
            "left",
        )
    )


class _FailOnceWarehouse(FolderWarehouse):
    """A warehouse that simulates a connection failure on its first upsert."""

    interrupted = False

    def upsert(
        self, table: Table, rows: DataFrame, days: DateRange | None = None
    ) -> None:
        if not self.interrupted:
            self.interrupted = True
            raise ConnectionError("drill: the warehouse is out of reach")
        super().upsert(table, rows, days)
