"""Small table statistics collected to the driver so that a job can plan its next step."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from skyledger.functions.clock import EMPTY_DATE_RANGE, DateRange

_MOST_LISTED_DAYS = 400


def aggregate_scalar(rows: DataFrame, agg_expr: str) -> Any:
    """Evaluate an aggregate expression over all rows and return its value."""
    return rows.selectExpr(agg_expr).first()[0]


def days_of(rows: DataFrame, day: str) -> DateRange:
    """Return a DateRange covering the values of the date expression `day`, for pruning reads of another table.

    Dates are listed individually so that a single old row does not force a scan of every date since. Falls
    back to the full min-max range when there are too many distinct dates to list.
    """
    dates_df = rows.selectExpr(f"{day} AS day").filter("day IS NOT NULL")
    dates = sorted(row.day for row in dates_df.distinct().take(_MOST_LISTED_DAYS + 1))
    if len(dates) > _MOST_LISTED_DAYS:
        return DateRange(*dates_df.selectExpr("min(day)", "max(day)").first())
    return (
        DateRange(dates[0], dates[-1], only=tuple(dates)) if dates else EMPTY_DATE_RANGE
    )
