"""Helpers for building columns and predicates from SQL expression strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_exprs(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, as in `df.agg(*alias_exprs(readings="count(*)"))`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def all_not_null(*values: str) -> str:
    """Build a predicate that checks that all values are non-null."""
    return "(" + " AND ".join(f"{value} IS NOT NULL" for value in values) + ")"


def quoted(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
