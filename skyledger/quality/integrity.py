"""Key integrity checks and reconciliation between the lake and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import DEFAULT_ZONE, local_date, local_hour
from skyledger.functions.columns import alias_exprs
from skyledger.functions.numbers import exact_mean
from skyledger.lake.readings import HAS_KEY
from skyledger.operators.skew import join_dimension
from skyledger.schemas import OBSERVATION_KEY
from skyledger.scratch import materialize
from skyledger.warehouse.model import AGGREGATES, CITIES

DAILY_RUN_HOUR = 23


def find_identity_variants(lake: DataFrame) -> DataFrame:
    """Return the distinct names and coordinates per city id. Multiple variants would violate the dimension's primary key."""
    variants = materialize(
        lake.filter("city_id IS NOT NULL")
        .groupBy(*CITIES.columns)
        .agg(
            *alias_exprs(
                lake_rows="count(*)",
                first_observed_at="min(observed_at)",
                last_observed_at="max(observed_at)",
            )
        )
    )
    variant_counts = variants.groupBy("city_id").agg(
        *alias_exprs(variants="count(*)", key_conflict="count(*) > 1")
    )
    return join_dimension(
        variants, variant_counts, CITIES.key, "city_name, latitude, longitude", "inner"
    )


def find_orphan_cities(lake: DataFrame, cities: DataFrame) -> DataFrame:
    """Find cities in the lake that are missing from the dimension, and summarise their orphaned rows."""
    return (
        join_dimension(
            lake.filter("city_id IS NOT NULL"),
            cities.select("city_id"),
            CITIES.key,
            "row_id",
            "left_anti",
        )
        .groupBy("city_id")
        .agg(
            *alias_exprs(
                lake_rows="count(*)",
                observations="count(DISTINCT observed_at)",
                day_count="count(DISTINCT local_date)",
                first_observed_at="min(observed_at)",
                last_observed_at="max(observed_at)",
            )
        )
    )


def reconcile(
    lake: DataFrame,
    facts: DataFrame,
    zone: str = DEFAULT_ZONE,
    run_hour: int = DAILY_RUN_HOUR,
) -> DataFrame:
    """Count matched, lake-only and warehouse-only observations, and duplicate facts, per city and day.

    missed_last_hour counts the lake-only observations made after the daily run at `run_hour`.
    """
    lake_keys = lake.filter(HAS_KEY).selectExpr(
        *OBSERVATION_KEY, "true AS in_lake", "0 AS facts"
    )
    return (
        lake_keys.union(facts.selectExpr(*OBSERVATION_KEY, "false", "1"))
        .groupBy(*OBSERVATION_KEY)
        .agg(*alias_exprs(in_lake="any(in_lake)", facts="sum(facts)"))
        .groupBy("city_id", *alias_exprs(local_date=local_date("observed_at", zone)))
        .agg(
            *alias_exprs(
                in_both="count_if(in_lake AND facts > 0)",
                only_in_lake="count_if(facts = 0)",
                only_in_warehouse="count_if(NOT in_lake)",
                missed_last_hour=f"count_if(facts = 0 AND {local_hour('observed_at', zone)} >= {run_hour})",
                surplus_facts="sum(greatest(facts - 1, 0))",
            )
        )
    )


def audit_aggregates(
    facts: DataFrame, aggregates: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Check whether the stored aggregate is missing, stale or correct for each city and day with facts."""
    mean_expr = f"CAST({exact_mean('temperature_celsius')} AS decimal(4, 1))"
    recomputed = facts.groupBy(
        "city_id", *alias_exprs(aggregate_date=local_date("observed_at", zone))
    ).agg(*alias_exprs(fact_count="count(*)", fact_avg_temperature=mean_expr))
    stored = aggregates.select(
        *AGGREGATES.key,
        *alias_exprs(
            stored_count="measurement_count", stored_avg_temperature="avg_temperature"
        ),
    )
    status_expr = """
        CASE
            WHEN stored_count IS NULL THEN 'missing'
            WHEN stored_count <> fact_count THEN 'count_differs'
            WHEN stored_avg_temperature <> fact_avg_temperature THEN 'temperature_differs'
            ELSE 'ok'
        END"""
    return recomputed.join(stored, list(AGGREGATES.key), "left").select(
        "*", *alias_exprs(status=status_expr)
    )
