"""Weather condition statistics. Comparisons ignore case and leading or trailing spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import HOUR, MICROS_PER_SECOND, micros_between
from skyledger.functions.columns import alias_exprs, quoted
from skyledger.functions.text import normalize_text
from skyledger.lake.readings import (
    CITY_DAY,
    deduplicate_readings,
    values,
    with_lookback,
)

CONDITION_CATEGORIES = (
    "clear",
    "clouds",
    "mist",
    "drizzle",
    "rain",
    "thunderstorm",
    "snow",
    "unknown",
)


def compute_condition_transitions(
    lake: DataFrame, max_gap_seconds: int = 3 * HOUR
) -> DataFrame:
    """Compute condition transition counts and probabilities between consecutive readings for each city."""
    readings = deduplicate_readings(lake, "weather_condition").select(
        "city_id",
        "observed_at",
        *alias_exprs(to_condition=normalize_text("weather_condition")),
    )
    lag_exprs = {
        "before_at": "lag(observed_at) OVER ({})",
        "from_condition": "lag(to_condition) OVER ({})",
    }
    return (
        with_lookback(readings, max_gap_seconds, **lag_exprs)
        .filter(
            f"{micros_between('before_at', 'observed_at')} <= {max_gap_seconds * MICROS_PER_SECOND}"
        )
        .groupBy("city_id", "from_condition", "to_condition")
        .agg(*alias_exprs(transitions="count(*)"))
        .select(
            "*",
            *alias_exprs(
                probability="transitions / sum(transitions) OVER (PARTITION BY city_id, from_condition)"
            ),
        )
    )


def count_daily_conditions(lake: DataFrame) -> DataFrame:
    """Count rows by condition for each city and day, and return the most frequent known condition."""
    mode_expr = "min_by(condition, struct(-reports, condition)) FILTER (WHERE condition <> 'unknown')"
    is_categorized = f"condition IN ({', '.join(map(quoted, CONDITION_CATEGORIES))})"
    return (
        values(lake, CITY_DAY, "weather_condition")
        .groupBy(*CITY_DAY, *alias_exprs(condition=normalize_text("weather_condition")))
        .agg(*alias_exprs(reports="count(*)"))
        .groupBy(*CITY_DAY)
        .agg(
            *alias_exprs(
                **{
                    f"{category}_rows": f"sum(if(condition = '{category}', reports, 0))"
                    for category in CONDITION_CATEGORIES
                },
                other_rows=f"sum(if({is_categorized}, 0, reports))",
                prevailing_condition=mode_expr,
            )
        )
    )
