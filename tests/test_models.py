"""Tests that models outperform their naive baselines on held-out data without target leakage."""

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.models import (
    climate_types,
    faulty_feeds,
    feels_like,
    rain_forecast,
    temperature_forecast,
)
from skyledger.quality.sensors import find_stuck_runs
from skyledger.sources.tables import DataFolder
from skyledger.spatial.temperatures import compare_with_neighbours
from tests.builders import ZONE, local_timestamp, lake, make_lake_row
from tests.support import connect_duckdb, collect_sorted, collect_records

TEST_START_DATE = date(2024, 6, 3)


@pytest.fixture(scope="module")
def data(spark, sample_dir) -> DataFolder:
    return DataFolder(spark, sample_dir)


def collect_by_key(df, value_col: str, *key_cols: str) -> dict:
    return {row[:-1]: row[-1] for row in collect_sorted(df, *key_cols, value_col)}


def test_temperature_forecast_beats_persistence_without_target_leakage(
    data, sample_dir
):
    result = temperature_forecast.backtest(data.aggregates(), date(2024, 4, 24))
    assert result.model_error <= 0.98 * result.baseline_error
    consecutive_day_pairs = connect_duckdb(sample_dir).sql(
        """SELECT a.city_id, a.aggregate_date, a.avg_temperature, b.avg_temperature
           FROM weather_daily_aggregates a JOIN weather_daily_aggregates b USING (city_id)
           WHERE a.aggregate_date = b.aggregate_date + 1 AND a.aggregate_date >= '2024-04-24' ORDER BY ALL"""
    )
    assert (
        collect_sorted(result.predictions, *result.predictions.columns[:4])
        == consecutive_day_pairs.fetchall()
    )

    perturbed_target = (
        "CAST(if(aggregate_date >= '2024-04-24', 55, avg_temperature) AS decimal(4, 1))"
    )
    perturbed_result = temperature_forecast.backtest(
        data.aggregates().withColumn("avg_temperature", F.expr(perturbed_target)),
        date(2024, 4, 24),
    )
    first_day_predictions = [
        collect_by_key(
            run.predictions.filter("aggregate_date = '2024-04-24'"),
            "predicted_temperature",
            "city_id",
        )
        for run in (result, perturbed_result)
    ]
    assert first_day_predictions[0] and first_day_predictions[0] == pytest.approx(
        first_day_predictions[1]
    )


def test_rain_forecast_beats_base_rate_without_lookahead(data, sample_dir):
    result = rain_forecast.backtest(data.lake(), TEST_START_DATE)
    assert result.model_error <= 0.7 * result.baseline_error
    expected_examples = connect_duckdb(sample_dir).sql(
        """WITH hours AS (
               SELECT city_id, floor(epoch(observed_at) / 3600)::BIGINT * 3600 AS start, bool_or(rain_1h_mm > 0) AS wet
               FROM lake_observations GROUP BY ALL
           )
           SELECT city_id, a.start, a.wet, b.wet FROM hours a JOIN hours b USING (city_id)
           WHERE b.start = a.start + 3600 AND a.start >= epoch(TIMESTAMPTZ '2024-06-03 00:00:00+07') ORDER BY ALL"""
    )
    actual_examples = collect_sorted(
        result.predictions, "city_id", "unix_seconds(hour_start)", "wet_now", "wet_next"
    )
    assert actual_examples == expected_examples.fetchall()

    truncated_df = data.lake().filter(
        F.col("observed_at") < local_timestamp("02:00", str(TEST_START_DATE))
    )
    truncated_predictions, full_predictions = (
        collect_by_key(run.predictions, "rain_probability", "city_id", "hour_start")
        for run in (rain_forecast.backtest(truncated_df, TEST_START_DATE), result)
    )
    assert all(0 <= probability <= 1 for probability in full_predictions.values())
    assert truncated_predictions and truncated_predictions == pytest.approx(
        {key: full_predictions[key] for key in truncated_predictions}
    )


def test_feels_like_imputation_beats_temperature_baseline_without_target_leakage(data):
    result = feels_like.impute(data.lake(), TEST_START_DATE)
    assert result.model_error <= 0.6 * result.baseline_error
    masked_target = F.expr(
        f"if(local_date < '{TEST_START_DATE}', feels_like_celsius, NULL)"
    )
    masked_result = feels_like.impute(
        data.lake().withColumn("feels_like_celsius", masked_target), TEST_START_DATE
    )
    predictions, masked_predictions = (
        collect_by_key(run.predictions, "predicted_feels_like", "row_id")
        for run in (result, masked_result)
    )
    assert all(
        map(math.isfinite, predictions.values())
    ) and predictions == pytest.approx(masked_predictions)


def test_cities_are_assigned_to_nearest_cluster_centroid(data):
    result = climate_types.cluster_cities_by_climate(data.aggregates())
    cities = np.array(collect_sorted(result.cities, *result.cities.columns))
    profiles = cities[:, 1:5]
    labels = cities[:, 5].astype(int)
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    assert [cluster.cities for cluster in result.clusters] == np.bincount(
        labels
    ).tolist()

    scaled_profiles = (profiles - profiles.mean(0)) / profiles.std(0)
    squared_distances = np.array(
        [
            ((scaled_profiles - scaled_profiles[labels == cluster].mean(0)) ** 2).sum(1)
            for cluster in range(4)
        ]
    )
    assert (squared_distances.argmin(0) == labels).mean() >= 0.98
    assert (
        np.choose(labels, squared_distances).sum() <= 0.7 * (scaled_profiles**2).sum()
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    constant_cols = (
        f"1.0 AS avg_{measure}" for measure in ("humidity", "pressure", "wind_speed")
    )
    aggregates_df = spark.range(5).selectExpr(
        "id AS city_id", "-(id % 2) AS avg_temperature", *constant_cols
    )
    result_df = climate_types.cluster_cities_by_climate(aggregates_df).cities
    assert collect_sorted(result_df, "city_id", "cluster_id") == [
        (city_id, city_id % 2) for city_id in range(5)
    ]


def test_plausible_but_inconsistent_days_get_the_highest_fault_scores(spark):
    rng = Random(6)
    rows = [
        make_lake_row(None, None),
        make_lake_row(99, local_timestamp("12:00"), temperature_celsius=math.nan),
    ]
    drifting_city_day, stuck_city_day = (3, 5), (7, 9)
    for city_id in range(12):
        for day in range(15):
            mean_temp = rng.gauss(25, 4)
            for hour in range(0, 24, 2):
                true_temp = mean_temp + 4 * math.sin(hour / 24 * math.tau)
                measurements = {
                    "temperature_celsius": true_temp
                    + 6 * ((city_id, day) == drifting_city_day),
                    "feels_like_celsius": true_temp + 2,
                    "temp_min_celsius": true_temp - 1,
                    "temp_max_celsius": true_temp + 1,
                    "humidity_percent": (
                        70 if (city_id, day) == stuck_city_day else rng.randint(50, 90)
                    ),
                }
                rows.append(
                    make_lake_row(
                        city_id,
                        local_timestamp("00:00", "2024-06-01")
                        + timedelta(day, hours=hour),
                        **measurements,
                    )
                )

    scored_rows = collect_records(faulty_feeds.score_city_days(lake(spark, *rows)))
    assert len(scored_rows) == 12 * 15 + 1
    suspect_signals = {
        (row["city_id"], row["local_date"].day - 1): row["main_signal"]
        for row in scored_rows
        if row["suspect"]
    }
    assert suspect_signals == {
        drifting_city_day: "temperature_celsius_level",
        stuck_city_day: "humidity_percent_spread",
    }


def test_stuck_and_drifting_sample_days_have_much_higher_flag_rates(data):
    is_suspect = collect_by_key(
        faulty_feeds.score_city_days(data.lake()), "suspect", "city_id", "local_date"
    )
    runs = collect_sorted(
        find_stuck_runs(data.lake()), "city_id", "run_start", "run_end"
    )
    stuck_days = {
        (city_id, ts.astimezone(ZONE).date())
        for city_id, *timestamps in runs
        for ts in timestamps
    }
    drifting_days = set(
        collect_sorted(
            compare_with_neighbours(data.lake(), data.cities()).filter("suspect"),
            "city_id",
            "local_date",
        )
    )
    out_of_range_df = data.lake().filter(
        "temperature_celsius > 60 OR humidity_percent > 100 OR wind_speed_mps > 120"
    )

    def compute_flag_rate(city_days) -> float:
        return np.mean(
            [is_suspect[city_day] for city_day in is_suspect.keys() & city_days]
        )

    normal_days = is_suspect.keys() - stuck_days - drifting_days
    assert (
        compute_flag_rate(stuck_days) >= 0.8
        and compute_flag_rate(drifting_days) >= 0.6
        and compute_flag_rate(normal_days) <= 0.03
    )
    assert (
        compute_flag_rate(
            normal_days & set(collect_sorted(out_of_range_df, "city_id", "local_date"))
        )
        <= 0.1
    )
