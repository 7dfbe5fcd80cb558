"""Exact medians and percentiles computed from value counts, to avoid shuffling all of a group's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.columns import alias_exprs


def rank_values(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str = "1",
    band: str | None = None,
    **extra_aggs: str,
) -> DataFrame:
    """Return one row per group and distinct value, with its count (`copies`), `last_rank`, `group_size` and `extra_aggs`.

    A null value keeps its row with a count of 0. A task processes one row per distinct value in a group, which
    suits low-cardinality sensor readings. For high-cardinality values pass `band`, a non-null integer bucket
    expression that is non-decreasing in the value; each window partition then holds one bucket of a group.
    """
    keys_sql = ", ".join(keys)
    count_expr = f"sum(if({value} IS NULL, 0, {weight}))"
    counts = rows.groupBy(*keys, value).agg(
        *alias_exprs(copies=count_expr, **extra_aggs)
    )
    if band is None:
        return counts.select(
            "*",
            *alias_exprs(
                **_rank_expressions(f"PARTITION BY {keys_sql} ORDER BY {value}")
            ),
        )

    bucketed = counts.select("*", *alias_exprs(_band=band))
    bucket_offsets = (
        bucketed.groupBy(*keys, "_band")
        .agg(*alias_exprs(copies="sum(copies)"))
        .select(
            "*",
            *alias_exprs(
                **_rank_expressions(f"PARTITION BY {keys_sql} ORDER BY _band")
            ),
        )
        .selectExpr(*keys, "_band", "last_rank - copies AS _below", "group_size")
    )
    rank_in_bucket = _rank_expressions(
        f"PARTITION BY {keys_sql}, _band ORDER BY {value}"
    )["last_rank"]
    return bucketed.join(bucket_offsets, [*keys, "_band"]).selectExpr(
        *counts.columns, f"_below + {rank_in_bucket} AS last_rank", "group_size"
    )


def value_at_rank(value: str, rank: str, over: str = "") -> str:
    """Build a SQL aggregate on `rank_values` output for the value at a 1-based rank. `over` makes it a window function."""
    return f"min(if(last_rank >= {rank}, {value}, NULL)) {over}"


def percentile(value: str, percent: int, over: str = "") -> str:
    """Build a SQL aggregate on `rank_values` output for the nearest-rank percentile, with `percent` from 0 to 100."""
    return value_at_rank(value, f"(group_size * {percent} + 99) DIV 100", over)


def median(value: str, over: str = "") -> str:
    """Build a SQL aggregate on `rank_values` output for the median, averaging the middle two values for even counts."""
    return f"(({percentile(value, 50, over)} + {value_at_rank(value, 'group_size DIV 2 + 1', over)}) / 2)"


def _rank_expressions(window: str) -> dict[str, str]:
    frame = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return {
        "last_rank": f"sum(copies) OVER ({frame} CURRENT ROW)",
        "group_size": f"sum(copies) OVER ({frame} UNBOUNDED FOLLOWING)",
    }
