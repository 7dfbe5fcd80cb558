"""Tests for spatial jobs that cannot be expressed in SQL."""

from datetime import timedelta
from itertools import count
from random import Random
from statistics import fmean

import pytest

from skyledger.plans.spatial import fill_missing_city_days
from skyledger.sources.tables import DataFolder
from skyledger.spatial import rain_areas
from skyledger.spatial.places import build_neighbourhoods
from skyledger.spatial.rain_tracks import track_rain
from tests.awkward import write_edge_case_tables
from tests.brute_force import distance_km
from tests.builders import local_timestamp, lake, make_lake_row
from tests.support import connect_duckdb, collect_sorted, collect_records

KM_PER_DEGREE = distance_km((0, 0), (0, 1))


def reference_imputation(positions: dict, known_values: dict) -> dict:
    """Map each missing city-day to its imputed value and the iteration that filled it."""
    gaps = {}
    for city_id in {city_id for city_id, _ in known_values}:
        days = {day for other_id, day in known_values if other_id == city_id}
        date_range = {
            min(days) + timedelta(offset)
            for offset in range((max(days) - min(days)).days)
        }
        gaps |= {(city_id, day): (None, None) for day in date_range - days}
    neighbours = {
        a: [b for b in positions if distance_km(positions[a], positions[b]) <= 50]
        for a in positions
    }
    for iteration in count(1):
        neighbour_values = {
            (city_id, day): [
                known_values[other_id, day]
                for other_id in neighbours.get(city_id, [])
                if (other_id, day) in known_values
            ]
            for city_id, day in gaps.keys() - known_values.keys()
        }
        imputed_values = {
            city_day: fmean(values)
            for city_day, values in neighbour_values.items()
            if values
        }
        if not imputed_values:
            return gaps
        known_values = known_values | imputed_values
        gaps |= {
            city_day: (pytest.approx(value), iteration)
            for city_day, value in imputed_values.items()
        }


def test_missing_days_are_imputed_iteratively_from_neighbours(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path)
    conn = connect_duckdb(data_dir)
    cities = conn.sql(
        "SELECT city_id, latitude::DOUBLE, longitude::DOUBLE FROM cities"
    ).fetchall()
    daily_temperatures = conn.sql(
        "SELECT city_id, aggregate_date, avg_temperature::DOUBLE FROM weather_daily_aggregates"
    )
    expected = reference_imputation(
        {city[0]: city[1:] for city in cities},
        {row[:2]: row[2] for row in daily_temperatures.fetchall()},
    )
    assert {iteration for _, iteration in expected.values()} >= {None, 1, 2, 3}

    actual = fill_missing_city_days(spark, data_dir).collect()
    assert (
        len(actual) == len(expected)
        and {row[:2]: row[2:] for row in actual} == expected
    )


def test_tracks_rain_moving_east_across_date_line(spark):
    """Twelve cities are 0.2 degrees apart on the equator. Rain covers two cities and advances one city per hour."""
    cities_df = spark.range(12).selectExpr(
        "id AS city_id",
        "'Town' AS city_name",
        "CAST(0 AS decimal(9, 6)) AS latitude",
        "CAST(pmod(359.5 + id * 0.2, 360) - 180 AS decimal(9, 6)) AS longitude",
    )
    rain_readings = [
        make_lake_row(hour + offset, local_timestamp(f"1{hour}:30"), rain_1h_mm=2.0)
        for hour in range(5)
        for offset in (0, 1)
    ]
    track_rows = collect_records(
        track_rain(
            lake(
                spark,
                *rain_readings,
                *rain_readings,
                make_lake_row(None, None, rain_1h_mm=1.0),
            ),
            cities_df,
        )
    )

    assert len({row["track_id"] for row in track_rows}) == 1
    assert [
        row["speed_kmh"]
        for row in track_rows
        if row["hour_start"] == local_timestamp("10:00")
    ] == [None]
    last_hour_rows = [
        row for row in track_rows if row["hour_start"] == local_timestamp("14:00")
    ]
    assert sorted(row["city_ahead"] for row in last_hour_rows) == list(range(6, 12))
    for row in last_hour_rows:
        assert row["heading_deg"] == pytest.approx(90)
        assert row["speed_kmh"] == pytest.approx(0.2 * KM_PER_DEGREE, rel=0.01)
        true_arrival = local_timestamp("14:30") + timedelta(hours=row["city_ahead"] - 5)
        assert abs(row["expected_at"] - true_arrival) < timedelta(minutes=5)


def make_cities_df(spark, positions: list[tuple[float, float]]):
    """Build a cities DataFrame from (latitude, longitude) pairs in degrees, with IDs starting at 0."""
    rows = [(city_id, *position) for city_id, position in enumerate(positions)]
    return spark.createDataFrame(rows, "city_id bigint, y double, x double").selectExpr(
        "city_id",
        "'Town' AS city_name",
        "y::decimal(9, 6) AS latitude",
        "x::decimal(9, 6) AS longitude",
    )


def test_front_at_60_kmh_triggers_warnings_over_300_km_ahead(spark):
    """Cities are 20 km apart. Rain covers three cities and advances three cities per hour."""
    cities_df = make_cities_df(
        spark, [(0.0, 20 * k / KM_PER_DEGREE) for k in range(40)]
    )
    rain_readings = [
        make_lake_row(3 * hour + k, local_timestamp(f"1{hour}:30"), rain_1h_mm=2.0)
        for hour in range(4)
        for k in range(3)
    ]
    warning_rows = [
        row
        for row in collect_records(track_rain(lake(spark, *rain_readings), cities_df))
        if row["hour_start"] == local_timestamp("13:00")
    ]
    assert warning_rows[0]["speed_kmh"] == pytest.approx(60, rel=0.01)
    assert sorted(row["city_ahead"] for row in warning_rows) == list(range(12, 29))
    assert max(row["distance_km"] for row in warning_rows) == pytest.approx(360)


def test_three_hourly_readings_produce_single_stable_track(spark):
    """Cities are 30 km apart and report at staggered hours. Rain covers six cities and advances one city per hour."""
    cities_df = make_cities_df(
        spark, [(0.0, 30 * k / KM_PER_DEGREE) for k in range(30)]
    )
    readings = [
        make_lake_row(
            city_id,
            local_timestamp(f"{hour:02d}:30"),
            rain_1h_mm=2.0 * (hour <= city_id < hour + 6),
        )
        for city_id in range(30)
        for hour in range(city_id % 3, 16, 3)
    ]
    track_rows = collect_records(track_rain(lake(spark, *readings), cities_df))
    steady_state_rows = [
        row
        for row in track_rows
        if local_timestamp("08:00") <= row["hour_start"] <= local_timestamp("15:00")
    ]
    assert len({row["track_id"] for row in steady_state_rows}) == 1
    assert {round(row["heading_deg"]) for row in steady_state_rows} == {90}
    assert all(
        row["speed_kmh"] == pytest.approx(30, rel=0.2) for row in steady_state_rows
    )


def test_rain_warnings_beat_proximity_baseline(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    warnings_df = track_rain(data.lake(), data.cities()).filter(
        "city_ahead IS NOT NULL"
    )
    is_wet = {
        (city_id, hour): peak > 0
        for city_id, hour, peak in rain_areas.compute_hourly_peaks(
            data.lake()
        ).collect()
    }
    positions = {
        row[0]: row[1:]
        for row in collect_sorted(
            data.cities(), "city_id", "double(latitude)", "double(longitude)"
        )
    }
    neighbours = {
        a: [
            b
            for b in positions
            if a != b and distance_km(positions[a], positions[b]) <= 50
        ]
        for a in positions
    }

    def compute_hit_rate(forecasts) -> float:
        return fmean(is_wet[forecast] for forecast in forecasts if forecast in is_wet)

    issued_warnings = collect_sorted(
        warnings_df,
        "city_ahead",
        "unix_seconds(expected_at) DIV 3600",
        "unix_seconds(hour_start) DIV 3600",
    )
    lead_times = [arrival_hour - hour for _, arrival_hour, hour in issued_warnings]
    city_hours_near_rain = {
        (b, hour)
        for (a, hour), wet in is_wet.items()
        if wet
        for b in neighbours.get(a, [])
    }
    dry_city_hours = [
        (city_id, hour)
        for city_id, hour in city_hours_near_rain
        if is_wet.get((city_id, hour)) is False
    ]
    baseline_hit_rates = {
        lead: compute_hit_rate(
            (city_id, hour + lead) for city_id, hour in dry_city_hours
        )
        for lead in set(lead_times)
    }
    assert compute_hit_rate(warning[:2] for warning in issued_warnings) > fmean(
        baseline_hit_rates[lead] for lead in lead_times
    )


def test_parts_per_city_and_rain_cell_edges_scale_sublinearly_with_density(spark):
    rng = Random(1)
    parts_per_city = {}
    edge_counts = {}
    for city_count in (1000, 4000):
        cities_df = make_cities_df(
            spark, [(10 + rng.random(), 20 + rng.random()) for _ in range(city_count)]
        )
        parts_per_city[city_count] = (
            build_neighbourhoods(cities_df, 50).parts.count() / city_count
        )
        all_wet_df = cities_df.selectExpr("city_id", "0L AS hour")
        edge_counts[city_count] = rain_areas.build_cell_edges(
            rain_areas.build_rain_cells(all_wet_df, cities_df, 50), 50
        ).count()
    # Each city has about 430 and 1,700 neighbours, respectively. Only the boundary part count grows, as sqrt(city_count).
    assert (
        parts_per_city[1000] < 70 and parts_per_city[4000] < 2.1 * parts_per_city[1000]
    )
    assert edge_counts[4000] < 1.3 * edge_counts[1000] < 1000
