"""Ordered per-key operations that avoid processing an entire key in a single task.

A standard window sorts all rows for a key in one task. These operators split each key into blocks, such as days,
process the blocks in parallel, and exchange only one or two boundary rows per block. `block` is an integer
expression that must be non-decreasing in `order_col`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    period_index,
    add_seconds,
)
from skyledger.functions.columns import alias_exprs

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_RANGE_CHUNK_SIZE = 10_000
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "count": "{0} + {1}",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def explode_range(
    rows: DataFrame, output_col: str, start_expr: str, end_expr: str
) -> DataFrame:
    """Explode each row over the integers in [`start_expr`, `end_expr`], in chunks to bound the array size."""
    block_end = f"least(_block + {_RANGE_CHUNK_SIZE - 1}, {end_expr})"
    return (
        rows.filter(f"{start_expr} <= {end_expr}")
        .select(
            "*",
            *alias_exprs(
                _block=f"explode(sequence({start_expr}, {end_expr}, {_RANGE_CHUNK_SIZE}))"
            ),
        )
        .select(
            *rows.columns,
            *alias_exprs(**{output_col: f"explode(sequence(_block, {block_end}))"}),
        )
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order_col: str, block: str, **value_exprs: str
) -> DataFrame:
    """Add the last non-null value of each of `value_exprs` over the preceding rows with the same key.

    `order_col` must be non-null and unique within a key.
    """
    keys_sql = ", ".join(keys)

    def build_last_value_exprs(window: str) -> dict[str, str]:
        return {
            name: f"last({name}, true) OVER ({window} {_PRECEDING_ROWS_FRAME})"
            for name in value_exprs
        }

    blocks_df = rows.select("*", *alias_exprs(_block=block, **value_exprs))
    # One extra row per block carries values forward from earlier blocks. Its null `order_col` sorts it first.
    carryover_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(
            *alias_exprs(
                **{
                    name: f"max_by({name}, if({name} IS NULL, NULL, {order_col}))"
                    for name in value_exprs
                }
            )
        )
        .select(
            *keys,
            "_block",
            *alias_exprs(
                **build_last_value_exprs(f"PARTITION BY {keys_sql} ORDER BY _block")
            ),
        )
    )
    return (
        blocks_df.unionByName(carryover_df, allowMissingColumns=True)
        .select(
            *rows.columns,
            *alias_exprs(
                **build_last_value_exprs(
                    f"PARTITION BY {keys_sql}, _block ORDER BY {order_col}"
                )
            ),
        )
        .filter(f"{order_col} IS NOT NULL")
    )


def with_lookback(
    rows: DataFrame, keys: Sequence[str], time: str, seconds: int, **window_exprs: str
) -> DataFrame:
    """Add window expressions, such as "lag(speed) OVER ({})", that only need a lookback of `seconds`.

    `{}` is replaced with a per-key window ordered by `time` in microseconds. Rows in the lookback period are
    replicated into each day's partition, so only one shuffle is needed. Older rows may or may not be visible.
    """
    row_day = period_index(time, DAY)
    last_target_day = period_index(add_seconds(time, seconds), DAY)
    day_window = f"PARTITION BY {', '.join(keys)}, _day ORDER BY unix_micros({time})"
    return (
        rows.select(
            "*", *alias_exprs(_day=f"explode(sequence({row_day}, {last_target_day}))")
        )
        .select(
            "*",
            *alias_exprs(
                **{
                    name: template.format(day_window)
                    for name, template in window_exprs.items()
                }
            ),
        )
        .filter(f"_day = {row_day}")
        .drop("_day")
    )


def with_nearest(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    seconds: int,
    output_col: str,
    value_expr: str,
) -> DataFrame:
    """Add `output_col` with the key's nearest non-null `value_expr` within `seconds`. Ties use the earlier row.

    Rows near a day boundary are replicated into adjacent days, so this needs one shuffle and no self-join. The
    `time` column must be unique within a key.
    """
    first_day, last_day = (
        period_index(add_seconds(time, offset), DAY) for offset in (-seconds, seconds)
    )
    candidate_expr = (
        f"if(isnull({value_expr}), NULL, struct({time} AS at, {value_expr} AS value))"
    )
    day_window = f"PARTITION BY {', '.join(keys)}, _day ORDER BY {time}"
    # Use expanding frames in both directions. An UNBOUNDED FOLLOWING frame would be recomputed for every row.
    neighbour_cols = alias_exprs(
        _before=f"last({candidate_expr}, true) OVER ({day_window} ROWS UNBOUNDED PRECEDING)",
        _after=f"last({candidate_expr}, true) OVER ({day_window} DESC ROWS UNBOUNDED PRECEDING)",
    )
    prev_gap = micros_between("_before.at", time)
    next_gap = micros_between(time, "_after.at")
    max_gap = seconds * MICROS_PER_SECOND
    nearest_expr = f"if({prev_gap} <= least({next_gap}, {max_gap}), _before.value, if({next_gap} <= {max_gap}, _after.value, NULL))"
    return (
        rows.select(
            "*", *alias_exprs(_day=f"explode(sequence({first_day}, {last_day}))")
        )
        .select("*", *neighbour_cols)
        .filter(f"_day = {period_index(time, DAY)}")
        .select(*rows.columns, *alias_exprs(**{output_col: nearest_expr}))
    )


def find_consecutive_runs(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value_cols: Sequence[str],
    keep: str = "true",
    max_pause_seconds: int | None = None,
    day: str | None = None,
    **max_exprs: str,
) -> DataFrame:
    """Find maximal runs of consecutive rows with null-safe equal `value_cols` (gaps and islands).

    Returns the keys, `value_cols`, run_start, run_end, readings and the maximum of each of `max_exprs` for
    runs that satisfy the `keep` predicate. The `time` column must be unique within a key. Input already
    partitioned by the keys and a day index is not reshuffled if `day` names that column.
    """
    keys_sql = ", ".join(keys)

    def merge_segments(
        segments_df: DataFrame, window: str, merge_condition: str = "true"
    ) -> DataFrame:
        """Return each run's last segment with running totals. A groupBy would need a hash entry for nearly every row."""
        conditions = [
            merge_condition,
            *(f"{name} <=> lag({name}) OVER ({window})" for name in value_cols),
        ]
        if max_pause_seconds is not None:
            gap_micros = micros_between(f"lag(run_end) OVER ({window})", "run_start")
            conditions.append(
                f"{gap_micros} <= {max_pause_seconds * MICROS_PER_SECOND}"
            )
        running_window = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
        marker_cols = alias_exprs(
            _starts=f"({' AND '.join(conditions)}) IS NOT TRUE",
            _seen=f"sum(readings) {running_window}",
        )
        running_cols = alias_exprs(
            run_start=f"max(if(_starts, run_start, NULL)) {running_window}",
            _before=f"max(if(_starts, _seen - readings, NULL)) {running_window}",
            _next_starts=f"lead(_starts) OVER ({window})",
        )
        marked_df = segments_df.select("*", *marker_cols)
        running_df = marked_df.select(
            *(name for name in marked_df.columns if name != "run_start"), *running_cols
        )
        # `_before` increases with each run, so comparing it first resets the running maximum at run boundaries.
        max_cols = alias_exprs(
            **{
                name: f"(max(struct(_before, {name})) {running_window}).{name}"
                for name in max_exprs
            }
        )
        summary_cols = alias_exprs(
            readings="_seen - _before", _edge="_before = 0 OR _next_starts IS NULL"
        )
        return (
            running_df.select(
                *keys,
                *value_cols,
                "_day",
                "_next_starts",
                "run_start",
                "run_end",
                *summary_cols,
                *max_cols,
            )
            .filter("_next_starts IS NOT FALSE")
            .drop("_next_starts")
        )

    single_row_runs_df = rows.select(
        *keys,
        *value_cols,
        *alias_exprs(
            _day=day or period_index(time, DAY),
            run_start=time,
            run_end=time,
            readings="1L",
            **max_exprs,
        ),
    )
    daily_runs_df = (
        merge_segments(
            single_row_runs_df, f"PARTITION BY {keys_sql}, _day ORDER BY run_end"
        )
        .filter(f"_edge OR ({keep})")
        .selectExpr("*", "if(_edge, NULL, _day) AS _inner_day")
    )

    # Only a day's first and last runs can cross a day boundary, so only those share a per-key partition.
    cross_day_window = f"PARTITION BY {keys_sql}, _inner_day ORDER BY run_end"
    runs_df = merge_segments(
        daily_runs_df,
        cross_day_window,
        merge_condition=f"_day > lag(_day) OVER ({cross_day_window})",
    ).filter(keep)
    # -0.0 and 0.0 compare equal, so normalise both to 0.0.
    float_cols = [
        name
        for name, dtype in runs_df.dtypes
        if name in value_cols and dtype in ("float", "double")
    ]
    normalised_cols = {
        name: F.expr(f"if({name} = 0, abs({name}), {name})") for name in float_cols
    }
    return runs_df.drop("_day", "_edge").withColumns(normalised_cols)


def with_rolling_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    window_size: int,
    aggregations: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add per-key rolling aggregates over rows whose integer `position` is in (current - window_size, current].

    `aggregations` maps output columns to pairs such as ("max", "gust"); sum, count, min and max are supported.
    Blocks match the window size, so each window is a prefix of its block plus a suffix of the previous one. Both
    are running aggregates, so unlike a sliding frame, the cost does not grow with the number of rows per window.
    """
    block_window = f"PARTITION BY {', '.join(keys)}, _block ORDER BY"
    # Replicate each row (`_echo`) one window later, at the position where it leaves the rolling window.
    replicated_df = (
        rows.select("*", *alias_exprs(_echo="explode(array(false, true))"))
        .select("*", *alias_exprs(_offset=f"pmod({position}, {window_size})"))
        .select(
            "*",
            *alias_exprs(_block=f"{position} - _offset + if(_echo, {window_size}, 0)"),
        )
    )
    partial_exprs, merged_exprs = {}, {}
    for name, (agg_func, value_expr) in aggregations.items():
        partial_exprs[f"_head_{name}"] = (
            f"{agg_func}(if(_echo, NULL, {value_expr})) OVER ({block_window} _offset)"
        )
        partial_exprs[f"_tail_{name}"] = (
            f"{agg_func}(if(_echo, {value_expr}, NULL)) OVER ({block_window} _offset DESC, _echo)"
        )
        merged_exprs[name] = _MERGE_TEMPLATES[agg_func].format(
            f"_head_{name}", f"_tail_{name}"
        )
    return (
        replicated_df.select("*", *alias_exprs(**partial_exprs))
        .filter("NOT _echo")
        .select(*rows.columns, *alias_exprs(**merged_exprs))
    )
