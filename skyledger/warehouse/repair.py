"""Repair the warehouse after faulty loads by rebuilding aggregates and deduplicating facts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.columns import alias_exprs
from skyledger.operators.dedup import first_per_key
from skyledger.operators.skew import join_dimension
from skyledger.scratch import ScratchFolder, materialize
from skyledger.sources.quarantine import Quarantine
from skyledger.warehouse.load import Loader
from skyledger.warehouse.model import AGGREGATES, MEASUREMENTS
from skyledger.warehouse.store import Warehouse


def rebuild_aggregates(
    facts: DataFrame, warehouse: Warehouse, quarantine: Quarantine
) -> None:
    """Recompute the aggregates from deduplicated facts and overwrite the aggregate table."""
    deduplicated = first_per_key(facts, MEASUREMENTS.key, MEASUREMENTS.serial)
    with ScratchFolder(warehouse.spark) as scratch:
        warehouse.replace(
            AGGREGATES,
            Loader(warehouse, quarantine, scratch).summarise(deduplicated).aggregates,
        )


def remove_duplicate_facts(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the fact table, keeping the first stored fact of each observation.

    Returns the removed facts, each with the id of the retained fact (kept_id) and a values_differ flag.
    Duplicates are detected from keys and ids alone, so a table without any is neither shuffled nor rewritten.
    """
    facts = warehouse.read(MEASUREMENTS)
    key = MEASUREMENTS.key
    values_expr = f"struct({', '.join(MEASUREMENTS.columns)})"
    with ScratchFolder(warehouse.spark) as scratch:
        key_counts = facts.groupBy(*key).agg(
            *alias_exprs(kept_id="min(measurement_id)", copies="count(*)")
        )
        flagged = join_dimension(
            facts, scratch.keep(key_counts.filter("copies > 1")), key, "measurement_id"
        )
        originals = scratch.keep(
            flagged.filter("measurement_id = kept_id").select(
                "kept_id", *alias_exprs(original=values_expr)
            )
        )
        duplicates = join_dimension(
            flagged.filter("measurement_id <> kept_id"),
            originals,
            ["kept_id"],
            "measurement_id",
        )
        removed = materialize(
            duplicates.select(
                "measurement_id",
                *key,
                "kept_id",
                *alias_exprs(values_differ=f"{values_expr} <> original"),
            )
        )
        if not removed.isEmpty():
            warehouse.store(
                MEASUREMENTS,
                flagged.filter("kept_id IS NULL OR measurement_id = kept_id"),
                "replace",
            )
    return removed
