"""Plans for training models and evaluating them on later dates. Error metrics and cluster summaries are logged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import (
    climate_types,
    faulty_feeds,
    feels_like,
    rain_forecast,
    temperature_forecast,
)
from skyledger.sources.tables import DataFolder


def forecast_next_day_temperature(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 4, 24)
) -> DataFrame:
    """Forecast each city's mean temperature one day ahead.

    Trains on data before `test_from`. Returns test-period predictions with the actual value and the previous day's
    value, which serves as the persistence baseline.
    """
    return temperature_forecast.backtest(
        DataFolder(spark, data_dir).aggregates(), test_from
    ).predictions


def predict_rain_next_hour(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 6, 3)
) -> DataFrame:
    """Predict the probability of rain in the next hour for each city.

    Trains on data before `test_from`, using hourly rain, cloud cover, humidity and their changes as features.
    Returns test-period predictions with the actual outcomes.
    """
    return rain_forecast.backtest(
        DataFolder(spark, data_dir).lake(), test_from
    ).predictions


def impute_feels_like(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 6, 3)
) -> DataFrame:
    """Impute feels-like temperatures from the other measures.

    The warehouse rejects otherwise valid rows that lack this value. Returns predictions for those rows and for the
    test-period rows used to evaluate the model.
    """
    return feels_like.impute(DataFolder(spark, data_dir).lake(), test_from).predictions


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four climate types.

    Cities in the same cluster can share thresholds and models. The features are long-term temperature, humidity,
    pressure and wind, weighted equally.
    """
    return climate_types.cluster_cities_by_climate(
        DataFolder(spark, data_dir).aggregates()
    ).cities


def detect_faulty_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fault score per city and day based on consistency between measures.

    Detects stuck and drifting sensors that pass all range checks. `main_signal` indicates what to investigate first.
    """
    return faulty_feeds.score_city_days(DataFolder(spark, data_dir).lake())
