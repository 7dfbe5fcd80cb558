"""Load lake rows into the warehouse: cities first, then facts, then daily aggregates.

Every step either inserts only missing rows or upserts by key. Loads are therefore idempotent: they can be rerun,
or resumed after a failure at any point, without creating duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.functions.clock import DateRange, to_local_time, local_date, today
from skyledger.functions.columns import alias_exprs
from skyledger.operators.dedup import first_per_key, has_duplicates
from skyledger.operators.extent import days_of
from skyledger.operators.sizing import in_small_tasks
from skyledger.operators.skew import join_dimension
from skyledger.retry import Retry
from skyledger.scratch import ScratchFolder
from skyledger.session import side_by_side
from skyledger.sources.lake import read_lake
from skyledger.sources.quarantine import Quarantine
from skyledger.warehouse.daily import summarise_facts
from skyledger.warehouse.model import AGGREGATES, CITIES, MEASUREMENTS
from skyledger.warehouse.rules import (
    Rule,
    conform_to_table,
    build_rules,
    filter_invalid,
    is_valid_expr,
    filter_valid,
    violations_expr,
)
from skyledger.warehouse.store import Warehouse

_FACT_COUNTS = {
    "present_rows": "count_if(already_stored)",
    "appended_rows": "count(*) - count_if(already_stored)",
}


class InputProfile(NamedTuple):
    """Input statistics collected before a load. `tallies` holds the lake_rows counts by local_date."""

    unknown_cities: DataFrame
    days_observed: DateRange
    tallies: DataFrame


@dataclass(frozen=True)
class ValidationInput:
    """Lake rows with the helper columns that the fact table's `rules` need. `columns` lists the original columns."""

    checked: DataFrame
    rules: list[Rule]
    columns: list[str]

    def facts(self) -> DataFrame:
        """Return the first valid row of each observation, cast to the fact table's schema, with its local_date."""
        deduplicated = first_per_key(
            filter_valid(self.checked, self.rules), MEASUREMENTS.key, "row_id"
        )
        return conform_to_table(deduplicated, MEASUREMENTS, "local_date")


class ValidationResult(NamedTuple):
    """The valid `facts` with an already_stored flag, and the `rejected` rows with their rejection reasons."""

    facts: DataFrame
    rejected: DataFrame


class AggregationResult(NamedTuple):
    """Facts aggregated by city and day. `city_days` holds every group, and `aggregates` only the valid ones."""

    city_days: DataFrame
    aggregates: DataFrame


@dataclass(frozen=True)
class LoadResult:
    """The input profile and validation result of a load. `city_days` holds fact counts by city and local_date."""

    inspection: InputProfile
    intake: ValidationResult
    city_days: DataFrame

    def by_date(self) -> DataFrame:
        """Count the rejected, duplicate, already stored and appended lake rows for each local_date."""
        count_dfs = (
            self.inspection.tallies,
            self.intake.rejected.selectExpr("local_date", "1 AS rejected_rows"),
            self.inspection.unknown_cities.filter("fits").selectExpr(
                "local_date", "1 AS new_cities"
            ),
            self.city_days.selectExpr("local_date", *_FACT_COUNTS, "1 AS city_days"),
        )
        counts = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
        )
        sum_exprs = {
            name: f"coalesce(sum({name}), 0)"
            for name in counts.columns
            if name != "local_date"
        }
        return (
            counts.groupBy("local_date")
            .agg(*alias_exprs(**sum_exprs))
            .selectExpr(
                "local_date",
                "lake_rows",
                "rejected_rows",
                "lake_rows - rejected_rows - present_rows - appended_rows AS repeated_rows",
                "present_rows",
                "appended_rows",
                "new_cities",
                "city_days",
            )
        )


class Loader:
    """Runs the steps of a load. Results are staged in `scratch`, by default until the application ends."""

    def __init__(
        self,
        warehouse: Warehouse,
        quarantine: Quarantine,
        scratch: ScratchFolder | None = None,
    ):
        self._warehouse = warehouse
        self._quarantine = quarantine
        self._scratch = scratch or ScratchFolder(warehouse.spark)
        self._together = partial(side_by_side, warehouse.spark)
        self._day_observed = local_date("observed_at", warehouse.zone)

    def load(
        self, rows: DataFrame, day: str | None = None, city_order: str = "row_id"
    ) -> LoadResult:
        """Run all steps, aggregating by the date expression `day` (by default the local date of observed_at)."""
        # The result's counts are grouped by local_date. If the aggregates are too, one pass computes both.
        count_exprs = _FACT_COUNTS if day == "local_date" else {}
        with in_small_tasks(rows):
            profile, deduplicate = self._together(
                lambda: self.inspect(rows, city_order),
                lambda: has_duplicates(rows, MEASUREMENTS.key),
            )
            new_cities, days, _ = profile
            prepared = self.screen(rows, missing_cities=new_cities.filter("NOT fits"))
            validated, _ = self._together(
                lambda: self.accept(prepared, days, deduplicate),
                lambda: self.add_cities(new_cities),
            )
            summary, _ = self._together(
                lambda: self.summarise(validated.facts, day, **count_exprs),
                lambda: self.add_facts(validated),
            )
            self.merge_aggregates(
                summary.aggregates, days_of(summary.city_days, "aggregate_date")
            )
        if count_exprs:
            city_days = summary.city_days.selectExpr(
                "aggregate_date AS local_date", "city_id", *count_exprs
            )
        else:
            city_days = validated.facts.groupBy("local_date", "city_id").agg(
                *alias_exprs(**_FACT_COUNTS)
            )
        return LoadResult(profile, validated, city_days)

    def inspect(self, rows: DataFrame, city_order: str = "row_id") -> InputProfile:
        """Profile the input's new cities, date range and row counts using one aggregation over a few columns."""
        stats = self._scratch.keep(
            rows.groupBy(
                *CITIES.columns,
                "local_date",
                *alias_exprs(day_observed=self._day_observed),
            ).agg(*alias_exprs(first_seen=f"min({city_order})", lake_rows="count(*)"))
        )
        new_cities, days = self._together(
            lambda: self.unknown_cities(stats, "first_seen"),
            lambda: days_of(stats, "day_observed"),
        )
        return InputProfile(new_cities, days, stats.select("local_date", "lake_rows"))

    def unknown_cities(self, rows: DataFrame, order_by: str = "row_id") -> DataFrame:
        """Return one row per city not yet stored: its first valid row by `order_by`, or else its first row.

        The fits column flags whether that row is valid, and first_seen is its value of `order_by`.
        """
        candidates = (
            rows.filter("city_id IS NOT NULL")
            .groupBy(*CITIES.columns)
            .agg(
                *alias_exprs(
                    first_seen=f"min({order_by})",
                    local_date=f"min_by(local_date, {order_by})",
                )
            )
        )
        # Avoid an anti join: Spark would push it below the aggregation, where it processes every row of a skewed city.
        new_cities = (
            candidates.join(
                self._warehouse.read(CITIES).selectExpr("city_id", "true AS stored"),
                "city_id",
                "left",
            )
            .filter("stored IS NULL")
            .select(
                *candidates.columns,
                *alias_exprs(fits=is_valid_expr(build_rules(candidates, CITIES))),
            )
        )
        return self._scratch.keep(
            first_per_key(new_cities, CITIES.key, "struct(NOT fits, first_seen)")
        )

    def add_cities(self, new_cities: DataFrame) -> None:
        """Append the valid new cities and quarantine the invalid ones."""
        invalid = filter_invalid(
            new_cities.drop("first_seen", "fits"), build_rules(new_cities, CITIES)
        )
        self._together(
            lambda: self._warehouse.append(CITIES, new_cities.filter("fits")),
            lambda: self._quarantine.add(CITIES.name, invalid),
        )

    def screen(
        self, rows: DataFrame, missing_cities: DataFrame, until: str = "NULL"
    ) -> ValidationInput:
        """Prepare rows for validation against the fact table's rules and a foreign key check on city_id.

        The check joins on `missing_cities`, which is far smaller than the cities table, so it rarely needs a shuffle.
        `until`, an expression over `missing_cities`, may give the row_id from which a city is no longer missing.
        """
        missing_keys = missing_cities.select(
            "city_id", *alias_exprs(_missing="true", _until=f"bigint({until})")
        )
        foreign_key_rule = Rule(
            "city_id", "unknown_city", "_missing AND (row_id >= _until) IS NOT TRUE"
        )
        rules = [*build_rules(rows, MEASUREMENTS), foreign_key_rule]
        return ValidationInput(
            join_dimension(rows, missing_keys, CITIES.key, "row_id"),
            rules,
            rows.columns,
        )

    def accept(
        self, prepared: ValidationInput, days: DateRange, deduplicate: bool = True
    ) -> ValidationResult:
        """Validate and deduplicate rows observed on `days`, and flag those already stored, in a single pass.

        If the input is known to have unique keys, set `deduplicate` to False to skip the sort.
        """
        flagged = prepared.checked.select(
            "*", *alias_exprs(fits=is_valid_expr(prepared.rules))
        )
        join_key = ["_city", "_time"]
        # Each rejected row gets a unique join key, so it is never deduplicated or matched to a stored fact. These keys
        # have a null city and sort together, so reading the rejected rows skips the Parquet pages that hold facts.
        micros_expr = "unix_micros(timestamp(observed_at))"
        keyed = flagged.select(
            "*",
            *alias_exprs(
                _city="if(fits, city_id, NULL)",
                _time=f"if(fits, {micros_expr}, row_id)",
            ),
        )
        stored_keys = (
            self._warehouse.read(MEASUREMENTS, days)
            .selectExpr("city_id", micros_expr)
            .toDF(*join_key)
        )
        joined = (
            (first_per_key(keyed, join_key, "row_id") if deduplicate else keyed)
            .join(
                stored_keys.groupBy(*join_key).agg(*alias_exprs(already_stored="true")),
                join_key,
                "left",
            )
            .fillna({"already_stored": False})
            .select(
                "*",
                *alias_exprs(
                    rejected=f"if(fits, NULL, struct({', '.join(prepared.checked.columns)}))"
                ),
            )
        )
        extra_columns = "local_date", "already_stored", "fits", "rejected"
        staged = self._scratch.keep(
            conform_to_table(joined, MEASUREMENTS, *extra_columns)
        )
        rejected = staged.filter("NOT fits").select("rejected.*")
        return ValidationResult(
            staged.filter("fits").drop("fits", "rejected"),
            rejected.select(
                *prepared.columns, *alias_exprs(reasons=violations_expr(prepared.rules))
            ),
        )

    def add_facts(self, validated: ValidationResult) -> None:
        """Append the observations that are not stored yet, and quarantine the rejected rows."""
        self._together(
            lambda: self._warehouse.append(
                MEASUREMENTS, validated.facts.filter("NOT already_stored")
            ),
            lambda: self._quarantine.add(MEASUREMENTS.name, validated.rejected),
        )

    def summarise(
        self, facts: DataFrame, day: str | None = None, **extra_aggs: str
    ) -> AggregationResult:
        """Aggregate deduplicated facts by city and day, adding `extra_aggs`. Quarantine aggregates that overflow."""
        city_days = self._scratch.keep(
            summarise_facts(facts, day or self._day_observed, **extra_aggs)
        )
        aggregates = city_days.drop(*extra_aggs)
        rules = build_rules(aggregates, AGGREGATES)
        self._quarantine.add(AGGREGATES.name, filter_invalid(aggregates, rules))
        return AggregationResult(city_days, filter_valid(aggregates, rules))

    def merge_aggregates(
        self, aggregates: DataFrame, days: DateRange | None = None
    ) -> None:
        """Upsert aggregates by city and day, leaving other rows unchanged. `days` is their date range, if known."""
        self._warehouse.upsert(
            AGGREGATES, aggregates, days or days_of(aggregates, "aggregate_date")
        )


def load_day(
    lake_path: str,
    warehouse: Warehouse,
    quarantine: Quarantine,
    run_date: date | None = None,
    retry: Retry = Retry(),
) -> LoadResult:
    """Run the daily load for one lake date, by default today. No other date is read."""
    run_date = run_date or today(warehouse.zone)
    return backfill(
        lake_path, warehouse, quarantine, DateRange(run_date, run_date), retry
    )


def backfill(
    lake_path: str,
    warehouse: Warehouse,
    quarantine: Quarantine,
    days: DateRange = DateRange(),
    retry: Retry = Retry(),
) -> LoadResult:
    """Load a date range in one pass, picking up late-arriving data that the daily runs missed."""

    def run_load() -> LoadResult:
        return Loader(warehouse, quarantine).load(
            read_lake(warehouse.spark, lake_path, days), "local_date"
        )

    return retry.run(f"the load of {days.first} to {days.last}", run_load)


def first_load(
    lake: DataFrame,
    warehouse: Warehouse,
    quarantine: Quarantine,
    city_order: str = "row_id",
) -> LoadResult:
    """Create the tables and run an initial full load from the lake."""
    warehouse.create()
    return Loader(warehouse, quarantine).load(lake, city_order=city_order)


def backfill_warehouse(
    lake: DataFrame, warehouse: Warehouse, quarantine: Quarantine
) -> DataFrame:
    """Load the full lake into existing tables and return a summary of each city and day that has facts.

    appended_rows counts the new facts among fact_rows, and last_clock_time is the latest observation time in the
    warehouse's time zone. kept_id is the id of the day's aggregate if it existed before the load.
    """
    max_fact_id = warehouse.last_id(MEASUREMENTS)
    max_aggregate_id = warehouse.last_id(AGGREGATES)
    with ScratchFolder(warehouse.spark) as scratch:
        Loader(warehouse, quarantine, scratch).load(lake)

    agg_exprs = alias_exprs(
        fact_rows="count(*)",
        appended_rows=f"count_if(measurement_id > {max_fact_id})",
        last_clock_time=f"substring_index(string({to_local_time('max(observed_at)', warehouse.zone)}), '.', 1)",
    )
    aggregates = warehouse.read(AGGREGATES).selectExpr(
        "city_id",
        "aggregate_date AS local_date",
        "measurement_count",
        f"if(aggregate_id <= {max_aggregate_id}, aggregate_id, NULL) AS kept_id",
    )
    return (
        warehouse.read(MEASUREMENTS)
        .groupBy(
            "city_id",
            *alias_exprs(local_date=local_date("observed_at", warehouse.zone)),
        )
        .agg(*agg_exprs)
        .join(aggregates, ["city_id", "local_date"], "left")
    )
