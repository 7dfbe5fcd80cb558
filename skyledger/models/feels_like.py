"""Imputation of missing feels-like temperatures. The warehouse rejects rows without one."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from skyledger.functions.clock import date_literal
from skyledger.functions.columns import alias_exprs
from skyledger.functions.numbers import finite_or_null
from skyledger.models.linear import BacktestResult, evaluate, fit_ridge_regression

_IS_VALID_INPUT = """
    local_date IS NOT NULL
    AND temperature_celsius BETWEEN -90 AND 60
    AND humidity_percent BETWEEN 1 AND 100
    AND wind_speed_mps BETWEEN 0 AND 120"""
_MIDRANGE = "(temp_min_celsius + temp_max_celsius) / 2"
_FEATURES = {
    "temperature": "temperature_celsius",
    "humidity": "humidity_percent",
    "wind": "wind_speed_mps",
    # Water vapour pressure in hPa, by the Magnus formula.
    "vapour": "humidity_percent / 100 * 6.105 * exp(17.27 * temperature_celsius / (237.7 + temperature_celsius))",
    # Large when the temperature is a spike or was zero-filled, but the row's minimum and maximum are correct.
    "mismatch": f"if({_MIDRANGE} BETWEEN -90 AND 60, {_MIDRANGE} - temperature_celsius, 0)",
}


def impute(lake: DataFrame, test_start: date) -> BacktestResult:
    """Train on valid rows before `test_start`, then predict for the remaining valid rows, including all missing values.

    Reports the mean absolute error on the test set. The baseline predicts the unadjusted temperature.
    """
    actual = finite_or_null("feels_like_celsius")
    split_expr = f"if({actual} IS NULL, 'missing', if(local_date < {date_literal(test_start)}, 'train', 'test'))"
    features_df = lake.filter(_IS_VALID_INPUT).select(
        "*", *alias_exprs(split=split_expr, **_FEATURES)
    )
    feels_like_delta = f"{actual} - temperature_celsius"
    model = fit_ridge_regression(
        features_df.filter("split = 'train'"), list(_FEATURES), feels_like_delta
    )
    predictions = features_df.filter("split <> 'train'").selectExpr(
        "row_id",
        "split",
        "temperature_celsius",
        "feels_like_celsius",
        f"temperature_celsius + {model.expression} AS predicted_feels_like",
    )
    return evaluate(
        "feels-like temperature",
        predictions,
        f"abs(predicted_feels_like - {actual})",
        f"abs({feels_like_delta})",
    )
