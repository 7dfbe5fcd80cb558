"""Merge duplicate cities, where the warehouse stores the same place under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import local_date
from skyledger.functions.columns import alias_exprs
from skyledger.functions.numbers import rounded_weighted_mean
from skyledger.operators.skew import join_dimension
from skyledger.scratch import ScratchFolder, materialize
from skyledger.sources.files import with_isolated_append
from skyledger.sources.quarantine import Quarantine
from skyledger.spatial.places import merge_cities
from skyledger.warehouse.model import AGGREGATES, CITIES, MEASUREMENTS, Field, Table
from skyledger.warehouse.rules import build_rules, filter_invalid, filter_valid
from skyledger.warehouse.store import Warehouse

# Quarantine table for stored aggregates whose merged totals would overflow.
UNMERGED_AGGREGATES = "unmerged_aggregates"


def consolidate_cities(
    warehouse: Warehouse,
    mapping_path: str,
    quarantine: Quarantine,
    radius_km: float = 3,
) -> DataFrame:
    """Merge each connected component of nearby cities into its lowest id, remapping its facts and aggregates.

    Facts keep their ids and values, even if two end up with the same key. Aggregates that share a city and date are
    merged under their lowest id. The (removed_id, surviving_id) pairs are appended to `mapping_path`.

    The mapping is written first and the duplicate cities are deleted last, so an interrupted run leaves no orphaned
    rows and a rerun completes it. Returns the aggregates, each with the number of rows merged into it (source_rows)
    and the number of facts for its day (fact_rows).
    """
    cities = warehouse.read(CITIES)
    with ScratchFolder(warehouse.spark) as scratch:
        duplicates = merge_cities(cities, radius_km).filter("city_id <> canonical_id")
        id_mapping = scratch.keep(
            duplicates.selectExpr("city_id", "canonical_id AS surviving_id")
        )
        with_isolated_append(
            id_mapping.toDF("removed_id", "surviving_id").write
        ).parquet(mapping_path)

        def read_with_surviving_id(table: Table) -> DataFrame:
            df = join_dimension(
                warehouse.read(table), id_mapping, CITIES.key, table.serial
            )
            return df.withColumn("surviving_id", F.coalesce("surviving_id", "city_id"))

        if not id_mapping.isEmpty():
            warehouse.store(
                MEASUREMENTS,
                read_with_surviving_id(MEASUREMENTS).withColumn(
                    "city_id", F.col("surviving_id")
                ),
                "replace",
            )
        merged = _merge_aggregates(read_with_surviving_id(AGGREGATES), quarantine)
        warehouse.store(AGGREGATES, merged, "replace")
        warehouse.remove_cities(cities.join(id_mapping, "city_id", "left_semi"))

    date_columns = alias_exprs(aggregate_date=local_date("observed_at", warehouse.zone))
    key = list(AGGREGATES.key)
    fact_counts = (
        warehouse.read(MEASUREMENTS)
        .groupBy("city_id", *date_columns)
        .agg(*alias_exprs(fact_rows="count(*)"))
    )
    aggregates = warehouse.read(AGGREGATES).join(
        merged.select(*key, "source_rows"), key
    )
    return aggregates.join(fact_counts, key, "left").fillna({"fact_rows": 0})


def _merge_aggregates(aggregates: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Merge aggregates by surviving_id and date. If a merged row would overflow, quarantine its source rows instead."""
    agg_exprs = alias_exprs(
        aggregate_id="min(aggregate_id)",
        **{
            field.name: _merge_field_expr(field)
            for field in AGGREGATES.fields
            if field.name not in AGGREGATES.key
        },
        updated_at="if(count(*) > 1, current_timestamp(), max(updated_at))",
        source_rows="count(*)",
    )
    key = ["surviving_id", "aggregate_date"]
    merged = materialize(
        aggregates.groupBy(*key)
        .agg(*agg_exprs)
        .withColumn("city_id", F.col("surviving_id"))
    )
    rules = [
        rule for rule in build_rules(merged, AGGREGATES) if rule.violation == "overflow"
    ]
    overflowing = filter_invalid(merged, rules).select(*key, "reasons")
    quarantine.add(
        UNMERGED_AGGREGATES,
        join_dimension(aggregates, overflowing, key, AGGREGATES.serial, "inner"),
    )
    return filter_valid(merged, rules)


def _merge_field_expr(field: Field) -> str:
    statistic = field.name.partition("_")[0]
    if statistic == "avg":
        return rounded_weighted_mean(
            field.name, "greatest(measurement_count, 1)", field.digits[1]
        )
    return f"{statistic if statistic in ('max', 'min') else 'sum'}({field.name})"
