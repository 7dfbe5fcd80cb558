"""Tests comparing sketch estimates with exact counts, on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from skyledger.analytics import overview
from tests.support import collect_sorted, collect_records

ROW_COUNT = 120_000


@pytest.fixture(scope="module")
def lake(spark):
    """Build skewed data for a Sunday and Monday: three cities have 1/3, 0.5% and 0.2% of rows, the rest one row each."""
    return spark.range(ROW_COUNT).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 IN (1, 2, 4) THEN -2 WHEN id % 1500 IN (5, 7, 8) THEN -3"
        " ELSE id END AS city_id",
        "timestamp_seconds(id DIV 6) AS observed_at",
        f"date_add(DATE '2024-06-09', int(id >= {ROW_COUNT // 2})) AS local_date",
        "'XA' AS country_code",
        "if(id % 100 = 0, double('nan'), exp(pmod(xxhash64(id), 10000) / 2000)) AS temperature_celsius",
        "int(NULL) AS pressure_hpa",
        "int(id % 101) AS humidity_percent",
        "0D AS wind_speed_mps",
        "double(id) AS wind_gust_mps",
    )


def test_quantiles_are_input_values_within_rank_tolerance(lake):
    estimates = collect_records(overview.compute_measure_quantiles(lake))
    assert {row["measure"] for row in estimates} == set(overview.QUANTILE_MEASURES) - {
        "pressure_hpa"
    }
    for row in estimates:
        values = collect_sorted(
            lake.filter(f"NOT isnan({row['measure']})"), row["measure"]
        )
        assert row["value_count"] == len(values)
        for percentile in (5, 50, 95, 99):
            lower_rank, upper_rank = (
                bisect_fn(values, row[f"p{percentile:02d}"]) / len(values)
                for bisect_fn in (bisect_left, bisect_right)
            )
            assert (
                lower_rank < upper_rank
                and lower_rank - 0.005 <= percentile / 100 <= upper_rank + 0.005
            )


def test_distinct_counts_from_stored_daily_sketches(spark, lake, tmp_path):
    overview.build_daily_sketches(lake).write.parquet(str(tmp_path / "sketches"))
    estimates_df = overview.estimate_distinct_counts(
        spark.read.parquet(str(tmp_path / "sketches"))
    )
    sunday = date(2024, 6, 9)
    monday = date(2024, 6, 10)
    periods = {
        ("all", sunday): {sunday, monday},
        ("day", sunday): {sunday},
        ("day", monday): {monday},
    }
    periods |= {("week", date(2024, 6, 3)): {sunday}, ("week", monday): {monday}}
    assert collect_sorted(estimates_df, "period_kind", "period_start") == list(periods)

    all_rows = collect_sorted(
        lake, "local_date", "city_id", "unix_seconds(observed_at)"
    )
    for estimate in collect_records(estimates_df):
        period_rows = [
            row[1:]
            for row in all_rows
            if row[0] in periods[estimate["period_kind"], estimate["period_start"]]
        ]
        assert estimate["lake_rows"] == len(period_rows)
        assert estimate["city_estimate"] == pytest.approx(
            len(dict(period_rows)), rel=0.05
        )
        assert estimate["observation_estimate"] == pytest.approx(
            len(set(period_rows)), rel=0.05
        )


def test_finds_frequent_cities_at_or_above_share_threshold(lake):
    frequent_cities = collect_records(overview.find_frequent_cities(lake, share=0.005))
    assert sorted(row["city_id"] for row in frequent_cities) == [-2, -2, -1, -1]
    for row in frequent_cities:
        assert row["day_rows"] == ROW_COUNT / 2
        true_share = {-1: 1 / 3, -2: 0.005}[row["city_id"]]
        assert row["estimated_rows"] / row["day_rows"] == pytest.approx(
            true_share, abs=0.0025
        )
