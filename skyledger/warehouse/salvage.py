"""Repair and reload observations that fail the fact table's validation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import HOUR, local_date
from skyledger.functions.columns import alias_exprs
from skyledger.lake.readings import HAS_KEY
from skyledger.operators.dedup import first_per_key
from skyledger.operators.extent import days_of
from skyledger.operators.sequences import with_nearest
from skyledger.operators.skew import join_dimension
from skyledger.scratch import ScratchFolder, materialize
from skyledger.session import side_by_side
from skyledger.sources.quarantine import Quarantine
from skyledger.warehouse.model import CITIES, MEASUREMENTS, Field
from skyledger.warehouse.rules import Rule, build_rules, is_valid_expr, violations_expr
from skyledger.warehouse.store import Warehouse

# Quarantine tables written by a reload.
CHANGED_VALUES = "changed_values"
UNREPAIRABLE_ROWS = "rows_beyond_repair"

_KEY = list(MEASUREMENTS.key)
_FIELDS = {field.name: field for field in MEASUREMENTS.fields if field.name not in _KEY}
_IMPUTABLE_COLUMNS = [name for name, field in _FIELDS.items() if field.required]


def reload_rejected(
    lake: DataFrame,
    warehouse: Warehouse,
    quarantine: Quarantine,
    tolerance_seconds: int = 3 * HOUR,
) -> DataFrame:
    """Repair and append observations of known cities that are not yet stored and have no valid lake row.

    The first row of each observation is repaired: long strings are truncated and optional numbers that overflow
    become null. Required values that are missing or overflow are imputed from a donor, the same city's valid row
    nearest in time within `tolerance_seconds`. Each change is logged before the append. Rows that need imputation
    but have no donor are quarantined.

    Returns one row per candidate observation: row_id, status (loaded or rejected), donor_row_id if a donor was used,
    and the stored fact. A rerun appends nothing. Daily aggregates are not updated.
    """
    rules = [rule for rule in build_rules(lake, MEASUREMENTS) if rule.column in _FIELDS]
    needs_donor = (
        f"NOT {is_valid_expr([rule for rule in rules if _needs_imputation(rule)])}"
    )
    status_columns = alias_exprs(
        status=f"if({needs_donor} AND isnull(donor.row_id), 'rejected', 'loaded')",
        donor_row_id=f"if({needs_donor}, donor.row_id, NULL)",
    )
    with ScratchFolder(warehouse.spark) as scratch:
        invalid = scratch.keep(
            _find_invalid_with_donors(lake, rules, tolerance_seconds)
        )
        days = days_of(invalid, local_date("observed_at", warehouse.zone))
        known_city_rows = join_dimension(
            invalid,
            warehouse.read(CITIES).select("city_id"),
            CITIES.key,
            "row_id",
            "left_semi",
        )
        stored_keys = warehouse.read(MEASUREMENTS, days).select(*_KEY).distinct()
        candidates = materialize(
            known_city_rows.join(stored_keys, _KEY, "left_anti").select(
                "*", *status_columns
            )
        )

    repairable = candidates.filter("status = 'loaded'")
    rejected = candidates.filter("status = 'rejected'").select(
        *lake.columns, *alias_exprs(reason="'no_donor'", reasons=violations_expr(rules))
    )
    max_fact_id, *_ = side_by_side(
        warehouse.spark,
        lambda: warehouse.last_id(MEASUREMENTS),
        lambda: quarantine.add(CHANGED_VALUES, _build_change_log(repairable, rules)),
        lambda: quarantine.add(UNREPAIRABLE_ROWS, rejected),
    )
    repaired_columns = alias_exprs(
        **{name: _repair_expr(field, rules) for name, field in _FIELDS.items()}
    )
    warehouse.append(MEASUREMENTS, repairable.select(*_KEY, *repaired_columns))

    appended = warehouse.read(MEASUREMENTS, days).filter(
        f"measurement_id > {max_fact_id}"
    )
    return candidates.select(*_KEY, "row_id", "status", "donor_row_id").join(
        appended, _KEY, "left"
    )


def _find_invalid_with_donors(
    lake: DataFrame, rules: list[Rule], tolerance_seconds: int
) -> DataFrame:
    """Return the first row of each observation that has no valid row, with its `donor` for imputation, if any."""
    flagged = lake.filter(HAS_KEY).select("*", *alias_exprs(fits=is_valid_expr(rules)))
    observations = first_per_key(flagged, _KEY, "struct(NOT fits, row_id)").select(
        *_KEY,
        *alias_exprs(
            unfit=f"if(fits, NULL, struct({', '.join(lake.columns)}))",
            offer=f"if(fits, struct(row_id, {', '.join(_IMPUTABLE_COLUMNS)}), NULL)",
        ),
    )
    matched = with_nearest(
        observations, ["city_id"], "observed_at", tolerance_seconds, "donor", "offer"
    )
    return matched.filter("isnotnull(unfit)").select("unfit.*", "donor")


def _needs_imputation(rule: Rule) -> bool:
    return rule.column in _IMPUTABLE_COLUMNS and rule.violation != "too_long"


def _replacement_expr(rule: Rule) -> str:
    if rule.violation == "too_long":
        return f"left({rule.column}, {_FIELDS[rule.column].max_length})"
    return f"donor.{rule.column}" if _needs_imputation(rule) else "NULL"


def _repair_expr(field: Field, rules: list[Rule]) -> str:
    cases = " ".join(
        f"WHEN {rule.broken} THEN {_replacement_expr(rule)}"
        for rule in rules
        if rule.column == field.name
    )
    return f"CASE {cases} ELSE {field.name} END" if cases else field.name


def _build_change_log(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return one row per changed value, with the original and repaired values as strings."""
    change_exprs = ", ".join(f"""if({rule.broken}, struct(
            '{rule.column}' AS column_name,
            '{rule.violation}' AS violation,
            string({rule.column}) AS original,
            string({_replacement_expr(rule)}) AS repaired,
            {"donor.row_id" if _needs_imputation(rule) else "bigint(NULL)"} AS donor_row_id
        ), NULL)""" for rule in rules)
    return df.selectExpr(
        "row_id", *_KEY, f"inline(array_compact(array({change_exprs})))"
    )
