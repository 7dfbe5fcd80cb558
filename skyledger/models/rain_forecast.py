"""Next-hour rain probability forecast for each city."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from skyledger.functions.clock import (
    DEFAULT_ZONE,
    HOUR,
    date_literal,
    day_start,
    period_index,
)
from skyledger.functions.columns import alias_exprs
from skyledger.lake.readings import values
from skyledger.models.linear import BacktestResult, evaluate, fit_logistic_regression
from skyledger.operators.extent import aggregate_scalar
from skyledger.schemas import OBSERVATION_KEY
from skyledger.scratch import materialize

_HOURLY_WINDOW = "OVER (PARTITION BY city_id ORDER BY hour)"
# Clamp out-of-range values so that a faulty sensor cannot distort the fit.
_HOURLY_AGGREGATES = {
    "wet_now": "count_if(rain_1h_mm > 0) > 0",
    "wet_share": "count_if(rain_1h_mm > 0) / count(*)",
    "rain": "avg(ln(1 + least(greatest(rain_1h_mm, 0), 100)))",
    "cloud": "avg(least(greatest(cloud_coverage_percent, 0), 100))",
    "humidity": "avg(least(greatest(humidity_percent, 0), 100))",
}
_TREND_FEATURES = {
    f"{name}_change": f"coalesce({name} - lag({name}) {_HOURLY_WINDOW}, 0)"
    for name in ("rain", "cloud", "humidity")
}
_FEATURES = ["wet_share", "rain", "cloud", "humidity", *_TREND_FEATURES]


def backtest(
    lake: DataFrame, test_start: date, zone: str = DEFAULT_ZONE
) -> BacktestResult:
    """Train on the hours before `test_start`, then predict the next-hour rain probability for each held-out hour.

    Reports the mean squared error (Brier score). The baseline always predicts the training set's fraction of wet hours.
    """
    features_df = materialize(
        values(
            lake,
            OBSERVATION_KEY,
            "rain_1h_mm",
            "cloud_coverage_percent",
            "humidity_percent",
        )
        .groupBy("city_id", *alias_exprs(hour=period_index("observed_at", HOUR)))
        .agg(*alias_exprs(**_HOURLY_AGGREGATES))
        .select(
            "*",
            *alias_exprs(
                **_TREND_FEATURES,
                next_hour=f"lead(hour) {_HOURLY_WINDOW}",
                wet_next=f"lead(wet_now) {_HOURLY_WINDOW}",
            ),
        )
        .filter("next_hour = hour + 1")
    )
    split_seconds = f"unix_seconds({day_start(date_literal(test_start), zone)})"
    # The label comes from the next hour, so that hour must also end by the split to avoid leakage.
    train_df = features_df.filter(f"(next_hour + 1) * {HOUR} <= {split_seconds}")
    model = fit_logistic_regression(train_df, _FEATURES, "wet_next")
    base_rate = aggregate_scalar(train_df, "coalesce(avg(int(wet_next)), 0.5)")
    predictions = features_df.filter(f"hour * {HOUR} >= {split_seconds}").selectExpr(
        "city_id",
        f"timestamp_seconds(hour * {HOUR}) AS hour_start",
        "wet_now",
        "wet_next",
        f"1 / (1 + exp(-{model.expression})) AS rain_probability",
    )
    squared_error = "pow({} - int(wet_next), 2)".format
    return evaluate(
        "rain next hour",
        predictions,
        squared_error("rain_probability"),
        squared_error(f"{base_rate}D"),
    )
