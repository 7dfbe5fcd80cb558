"""Next-day mean temperature forecast for each city."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from skyledger.functions.clock import date_literal
from skyledger.functions.columns import alias_exprs
from skyledger.models.linear import BacktestResult, evaluate, fit_ridge_regression
from skyledger.scratch import materialize

_DAILY_WINDOW = "PARTITION BY city_id ORDER BY day"


def _deviation_from_rolling_mean(measure: str, window_days: int) -> str:
    rolling_window = f"OVER ({_DAILY_WINDOW} RANGE BETWEEN {window_days - 1} PRECEDING AND CURRENT ROW)"
    return f"double({measure}) - avg(double({measure})) {rolling_window}"


# Deviations of the last observed day from its city's rolling means. Short windows capture momentum and long ones
# capture mean reversion. Using differences lets a single model generalize across climates.
_FEATURES = {
    **{
        f"warmth_{days}": _deviation_from_rolling_mean("avg_temperature", days)
        for days in (2, 3, 7, 14, 30)
    },
    "pressure_14": _deviation_from_rolling_mean("avg_pressure", 14),
    "humidity_14": _deviation_from_rolling_mean("avg_humidity", 14),
}


def backtest(aggregates: DataFrame, test_start: date) -> BacktestResult:
    """Train on day-over-day changes before `test_start`, then predict each held-out day from the previous day.

    Reports the mean absolute error. The baseline is a persistence forecast: the previous day's temperature.
    """
    features_df = materialize(
        aggregates.select("*", *alias_exprs(day="unix_date(aggregate_date)"))
        .select(
            "city_id",
            "day",
            *alias_exprs(
                aggregate_date=f"lead(aggregate_date) OVER ({_DAILY_WINDOW})",
                actual_temperature=f"lead(avg_temperature) OVER ({_DAILY_WINDOW})",
                previous_temperature="avg_temperature",
                **_FEATURES,
            ),
        )
        .filter("unix_date(aggregate_date) = day + 1")
    )
    is_test = f"aggregate_date >= {date_literal(test_start)}"
    temperature_change = "double(actual_temperature - previous_temperature)"
    model = fit_ridge_regression(
        features_df.filter(f"NOT {is_test}"), list(_FEATURES), temperature_change
    )
    predictions = features_df.filter(is_test).selectExpr(
        "city_id",
        "aggregate_date",
        "actual_temperature",
        "previous_temperature",
        f"previous_temperature + {model.expression} AS predicted_temperature",
    )
    absolute_error = "abs(double({}) - actual_temperature)".format
    return evaluate(
        "next-day temperature",
        predictions,
        absolute_error("predicted_temperature"),
        absolute_error("previous_temperature"),
    )
