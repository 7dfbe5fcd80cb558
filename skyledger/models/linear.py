"""Linear models fitted with Spark ML and applied as SQL expressions."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from skyledger.operators.extent import aggregate_scalar

log = logging.getLogger(__name__)

_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @property
    def expression(self) -> str:
        """The linear predictor as SQL. Nine significant digits mask floating-point noise from summation order."""
        terms = (
            f"{weight:.9g}D * {feature}" for feature, weight in self.weights.items()
        )
        return "(" + " + ".join([f"{self.intercept:.9g}D", *terms]) + ")"


@dataclass(frozen=True)
class BacktestResult:
    """Predictions for held-out rows, with the errors of the model and of a naive baseline."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def fit_ridge_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a ridge regression using the normal equations. The model predicts 0 if the training set is empty."""
    if train_df.isEmpty():
        return LinearModel(0.0, {})
    model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(
        _assemble_training_data(train_df, features, label)
    )
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray()))
    )


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a logistic regression. Falls back to the smoothed class prior if either class is absent."""
    positives, negatives = aggregate_scalar(
        train_df, f"struct(count_if({label}), count_if(NOT {label}))"
    )
    if not (positives and negatives):
        return LinearModel(math.log((positives + 1) / (negatives + 1)), {})
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(
        _assemble_training_data(train_df, features, label)
    )
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray()))
    )


def evaluate(
    model_name: str, predictions: DataFrame, model_loss: str, baseline_loss: str
) -> BacktestResult:
    """Compute and log the mean model loss and mean baseline loss, ignoring nulls."""
    model_error, baseline_error = predictions.selectExpr(
        f"avg({model_loss})", f"avg({baseline_loss})"
    ).first()
    log.info(
        "%s: error %s, against %s for the baseline",
        model_name,
        model_error,
        baseline_error,
    )
    return BacktestResult(predictions, model_error, baseline_error)


def _assemble_training_data(
    train_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(train_df).selectExpr(
        "features", f"double({label}) AS label"
    )
