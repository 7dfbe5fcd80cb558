"""Multivariate anomaly detection for faulty weather feeds, scored per city and day.

Each city-day is described by the median and spread of each measure relative to the city's baseline, the duration
of unchanged readings, and the temperature difference from nearby cities. Real weather makes these signals
correlated: a warm day raises all four temperatures, in nearby cities too. A drifting or stuck sensor shifts a
single signal, which stands out after whitening even if every individual value is plausible.

Physically impossible values are excluded first. A range check catches those, and they would dominate the scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, MICROS_PER_SECOND, micros_between
from skyledger.functions.columns import alias_exprs
from skyledger.ingest.sites import HAS_VALID_COORDINATES
from skyledger.lake.readings import CITY_DAY, deduplicate_readings
from skyledger.operators.extent import aggregate_scalar
from skyledger.schemas import MEASURES
from skyledger.scratch import materialize
from skyledger.spatial.temperatures import compare_with_neighbours

# Physically possible ranges. Humidity 0 is excluded because the lake uses it for missing values.
_VALID_RANGES = {
    "temperature_celsius": (-90, 60),
    "feels_like_celsius": (-110, 80),
    "temp_min_celsius": (-90, 60),
    "temp_max_celsius": (-90, 60),
    "pressure_hpa": (850, 1090),
    "humidity_percent": (1, 100),
    "wind_speed_mps": (0, 120),
    "wind_direction_deg": (0, 360),
    "wind_gust_mps": (0, 120),
    "rain_1h_mm": (0, 400),
    "cloud_coverage_percent": (0, 100),
}
# Rain and cloud cover are bursty, so scale them down to avoid flagging wet or overcast days as anomalies.
_SCALING_EXPRS = {
    "rain_1h_mm": "asinh(rain_1h_mm) / 3",
    "cloud_coverage_percent": "cloud_coverage_percent / 25",
    "wind_direction_deg": "cos(radians(wind_direction_deg))",
}
_SIGNALS = [
    *(f"{name}_{stat}" for name in MEASURES for stat in ("level", "spread")),
    "unchanged",
    "neighbours",
]
_MAX_GAP_HOURS = 3
# Regularizes the covariance so that rounding in nearly collinear or nearly constant signals is not flagged as a fault.
_NOISE_VARIANCE = 0.2**2
_TRIM_ITERATIONS = 3
_INLIER_FRACTION = 0.9


def score_city_days(lake: DataFrame, suspect_threshold: float = 4.5) -> DataFrame:
    """Return the most anomalous signal for each city-day with readings, and its absolute z-score as fault_score.

    Normal behaviour is modelled by the mean and covariance of the signals. Both are refitted iteratively on
    the lowest-scoring days of the previous fit, so that faulty days do not contaminate the model.
    """
    daily_signals = materialize(_compute_daily_signals(lake))
    scored = _with_fault_score(daily_signals, normal=daily_signals)
    for _ in range(_TRIM_ITERATIONS):
        inlier_cutoff = aggregate_scalar(
            scored, f"percentile_approx(fault_score, {_INLIER_FRACTION})"
        )
        scored = _with_fault_score(
            daily_signals,
            normal=scored.where(F.col("fault_score") <= F.lit(inlier_cutoff)),
        )
    return scored.selectExpr(
        "* EXCEPT (signals)", f"fault_score >= {suspect_threshold} AS suspect"
    )


def _compute_daily_signals(lake: DataFrame) -> DataFrame:
    """Compute the `signals` array per city-day, shrinking signals based on few readings or neighbours towards 0."""
    daily_stats = materialize(_compute_daily_statistics(lake))
    coord_aggs = {
        name: f"CAST(mode({name}, true) AS decimal(9, 6))"
        for name in ("latitude", "longitude")
    }
    cities = (
        daily_stats.where(HAS_VALID_COORDINATES)
        .groupBy("city_id")
        .agg(*alias_exprs(city_name="''", **coord_aggs))
    )
    neighbour_stats = compare_with_neighbours(
        daily_stats.withColumnRenamed(
            "temperature_celsius_level", "temperature_celsius"
        ),
        cities,
    )

    city_window = "OVER (PARTITION BY city_id)"
    coverage = f"least(readings / median(readings) {city_window}, 1)"
    weights = {
        "level": coverage,
        "spread": f"{coverage} * (readings - 1) / (readings + 1)",
    }
    signals = {
        f"{name}_{stat}": f"({name}_{stat} - median({name}_{stat}) {city_window}) * {weight}"
        for name in MEASURES
        for stat, weight in weights.items()
    }
    signals["unchanged"] = "sqrt(unchanged_hours)"
    signals["neighbours"] = (
        f"(own_median - neighbour_median) * neighbours / (neighbours + 1) * {coverage}"
    )
    signals_sql = ", ".join(f"coalesce({signals[name]}, 0)" for name in _SIGNALS)
    return daily_stats.join(neighbour_stats, list(CITY_DAY), "left").select(
        *CITY_DAY, "readings", *alias_exprs(signals=f"array({signals_sql})")
    )


def _compute_daily_statistics(lake: DataFrame) -> DataFrame:
    """Aggregate readings per city-day, using medians (level) and log quantile ranges (spread) to be robust to spikes."""
    cleaned_measures = {
        name: f"if({name} BETWEEN {low} AND {high}, double({_SCALING_EXPRS.get(name, name)}), NULL)"
        for name, (low, high) in _VALID_RANGES.items()
    }
    day_window = "OVER (PARTITION BY city_id, local_date ORDER BY observed_at)"
    reading = f"struct({', '.join(MEASURES)})"
    gap_micros = micros_between(f"lag(observed_at) {day_window}", "observed_at")
    gap_hours = f"least({gap_micros} / {HOUR * MICROS_PER_SECOND}, {_MAX_GAP_HOURS})"
    stat_templates = {"level": "{0}[1]", "spread": "ln(0.5 + {0}[2] - {0}[0])"}
    daily_aggs = {
        "readings": "count(*)",
        "unchanged_hours": "sum(unchanged_hours)",
        "latitude": "mode(latitude, true)",
        "longitude": "mode(longitude, true)",
    }
    return (
        deduplicate_readings(lake, "local_date", "latitude", "longitude", *MEASURES)
        .where("local_date IS NOT NULL")
        .select(
            *CITY_DAY,
            "observed_at",
            "latitude",
            "longitude",
            *alias_exprs(**cleaned_measures),
        )
        .select(
            "*",
            *alias_exprs(
                unchanged_hours=f"if({reading} <=> lag({reading}) {day_window}, {gap_hours}, 0)"
            ),
        )
        .groupBy(*CITY_DAY)
        .agg(
            *alias_exprs(
                **daily_aggs,
                **{
                    name: f"percentile({name}, array(0.2, 0.5, 0.8))"
                    for name in MEASURES
                },
            )
        )
        .selectExpr(
            *CITY_DAY,
            *daily_aggs,
            *(
                f"{template.format(name)} AS {name}_{stat}"
                for name in MEASURES
                for stat, template in stat_templates.items()
            ),
        )
    )


def _with_fault_score(daily_signals: DataFrame, normal: DataFrame) -> DataFrame:
    """Add the largest absolute whitened signal as fault_score, and its name. The whitening is fitted on `normal`."""
    signal_names = np.array(_SIGNALS)
    mean, whitening = _fit_whitening(normal, len(signal_names))

    @F.pandas_udf("fault_score double, main_signal string")
    def score(signals: pd.Series) -> pd.DataFrame:
        abs_z_scores = np.abs((np.stack(signals) - mean) @ whitening.T)
        return pd.DataFrame(
            {
                "fault_score": abs_z_scores.max(1),
                "main_signal": signal_names[abs_z_scores.argmax(1)],
            }
        )

    return daily_signals.withColumn("verdict", score("signals")).select(
        *daily_signals.columns, "verdict.*"
    )


def _fit_whitening(
    daily_signals: DataFrame, num_signals: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and whitening matrix of the signals. Collects only one row per signal to the driver."""
    mean_products = ", ".join(
        f"sum(value * signals[{i}]) / count(*)" for i in range(num_signals)
    )
    moments = sorted(
        daily_signals.selectExpr("signals", "posexplode(signals) AS (signal, value)")
        .groupBy("signal")
        .agg(*alias_exprs(mean="avg(value)", products=f"array({mean_products})"))
        .collect()
    )
    if not moments:
        return np.zeros(num_signals), np.eye(num_signals)
    mean = np.array([row.mean for row in moments])
    covariance = (
        np.array([row.products for row in moments])
        - np.outer(mean, mean)
        + _NOISE_VARIANCE * np.eye(num_signals)
    )
    # ZCA-cor: the symmetric inverse square root of the correlation matrix keeps each output aligned with its signal.
    stddev = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddev, stddev))
    return mean, (eigenvectors / np.sqrt(eigenvalues)) @ eigenvectors.T / stddev
