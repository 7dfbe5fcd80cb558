"""Validate rows against the table schemas before a load, since one invalid row would fail a whole append.

A row is valid if no required value is missing, no string is too long and no number overflows its type after
rounding to the declared scale.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.functions.columns import alias_exprs
from skyledger.functions.numbers import finite_or_null
from skyledger.session import side_by_side
from skyledger.sources.quarantine import Quarantine
from skyledger.warehouse.model import CITIES, MEASUREMENTS, Field, Table


class Rule(NamedTuple):
    """A validation rule: a column, a violation name, and a SQL predicate that is true when the rule is violated."""

    column: str
    violation: str
    broken: str


def build_rules(df: DataFrame, *tables: Table) -> list[Rule]:
    """Build the validation rules for `tables`, based on the column types of `df`."""
    dtypes = dict(df.dtypes)
    rules = []
    for field in {
        field.name: field for table in tables for field in table.fields
    }.values():
        if field.name not in dtypes and not field.required:
            continue
        value = (
            finite_or_null(field.name)
            if dtypes.get(field.name) == "double"
            else field.name
        )
        if field.required:
            rules.append(Rule(field.name, "null", f"{value} IS NULL"))
        if field.max_length:
            rules.append(
                Rule(field.name, "too_long", f"length({value}) > {field.max_length}")
            )
        if field.type.startswith("decimal"):
            rules.append(
                Rule(
                    field.name,
                    "overflow",
                    f"abs({value}) >= {_overflow_threshold(field)}",
                )
            )
        if field.type == "int" and dtypes.get(field.name) != "int":
            rules.append(
                Rule(
                    field.name,
                    "overflow",
                    f"{value} IS NOT NULL AND try_cast({value} AS int) IS NULL",
                )
            )
    return rules


def is_valid_expr(rules: list[Rule]) -> str:
    """Return a SQL predicate that is true when no rule is violated."""
    return "(" + " AND ".join(f"({rule.broken}) IS NOT TRUE" for rule in rules) + ")"


def filter_valid(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(is_valid_expr(rules))


def violations_expr(rules: list[Rule]) -> str:
    """Return a SQL expression listing the violated rules as an array of (column_name, violation) structs."""
    array_exprs = ", ".join(
        f"if({predicate}, array(struct('{column}' AS column_name, '{violation}' AS violation)), array())"
        for column, violation, predicate in rules
    )
    # Avoid `array_compact`: it is interpreted and would exclude the entire projection from whole-stage codegen.
    return f"concat({array_exprs})"


def filter_invalid(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return the rows that violate any rule, with all their columns plus `reasons`."""
    return df.filter(f"NOT {is_valid_expr(rules)}").select(
        "*", *alias_exprs(reasons=violations_expr(rules))
    )


def conform_to_table(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Cast valid rows to the table's schema, using defaults for omitted columns, and append `extra_columns`."""
    input_columns = set(df.columns)

    def value_expr(field: Field) -> str:
        if field.name in input_columns or field.required:
            return field.name
        return "NULL" if field.default is None else str(field.default)

    return df.selectExpr(
        *(f"try_cast({value_expr(f)} AS {f.type}) AS {f.name}" for f in table.fields),
        *extra_columns,
    )


def validate_lake(
    lake: DataFrame, output_path: str, quarantine: Quarantine
) -> DataFrame:
    """Write the lake rows that are valid as cities and facts, quarantine the rest, and return one row per violation."""
    spark = lake.sparkSession
    rules = build_rules(lake, CITIES, MEASUREMENTS)
    side_by_side(
        spark,
        lambda: filter_valid(lake, rules).write.parquet(output_path),
        lambda: quarantine.add("lake_rows", filter_invalid(lake, rules)),
    )
    return quarantine.read(spark, "lake_rows").selectExpr(
        "row_id", "inline(reasons)", "city_id"
    )


def _overflow_threshold(field: Field) -> Decimal:
    """Return the smallest magnitude that overflows a decimal type after rounding, e.g. 999.95 for decimal(4,1)."""
    precision, scale = field.digits
    return 10 ** (precision - scale) - Decimal("0.5").scaleb(-scale)
