"""Boundary tests for every report, using small synthetic inputs and hand-computed expected results."""

import math
from datetime import date, timedelta
from decimal import Decimal

from pytest import approx

from skyledger.analytics import (
    climate,
    conditions,
    daytime,
    overview,
    rain,
    series,
    wind,
)
from skyledger.quality import drift, feed, integrity, sensors
from skyledger.schemas import MESSAGE, RESPONSE, SITE
from skyledger.warehouse.model import AGGREGATES, CITIES, MEASUREMENTS
from tests.builders import (
    local_timestamp,
    make_document,
    make_dataframe,
    lake,
    make_lake_row,
    make_message,
    messages,
)
from tests.support import collect_sorted

DAY, EVE = date(2024, 6, 10), date(2024, 6, 9)


def make_time_series(spark, column: str, *readings: tuple[str, object]):
    """Build lake rows for one city from (local time, column value) pairs."""
    return lake(
        spark,
        *(
            make_lake_row(1, local_timestamp(time), **{column: value})
            for time, value in readings
        ),
    )


def make_noon_readings(spark, columns: str, *rows: tuple):
    """Build noon lake rows for city 1, overriding the space-separated columns with each row's values."""
    return lake(
        spark,
        *(
            make_lake_row(1, local_timestamp("12:00")) | dict(zip(columns.split(), row))
            for row in rows
        ),
    )


def make_daily_aggregates(
    spark, column: str, values: list, first: date = date(2024, 1, 1), **others: list
):
    """Build aggregates for one city on consecutive days, skipping days whose value is None."""
    rows = (
        {
            "city_id": 1,
            "aggregate_date": first + timedelta(i),
            column: Decimal(str(value)),
        }
        | {name: column_values[i] for name, column_values in others.items()}
        for i, value in enumerate(values)
        if value is not None
    )
    return make_dataframe(spark, AGGREGATES.shape, rows)


def facts(spark, *readings: tuple[int, str, str]):
    rows = (
        {
            "city_id": city_id,
            "observed_at": local_timestamp(time),
            "temperature_celsius": Decimal(temperature),
        }
        for city_id, time, temperature in readings
    )
    return make_dataframe(spark, MEASUREMENTS.shape, rows)


def test_resampling_interpolates_gaps_up_to_six_hours(spark):
    df = make_time_series(
        spark, "temperature_celsius", ("00:00", 0.0), ("06:00", 12.0), ("12:00:01", 0.0)
    )
    actual = collect_sorted(
        series.resample_hourly_temperatures(df),
        "hour_start",
        "temperature_celsius",
        "origin",
    )
    interpolated = [(2.0 * hour, "interpolated") for hour in range(1, 6)]
    assert [row[1:] for row in actual] == [
        (0, "observed"),
        *interpolated,
        (12, "observed"),
        *[(None, "gap")] * 6,
    ]


def test_resampling_emits_every_hour_of_multi_year_gap(spark):
    df = lake(
        spark,
        make_lake_row(1, local_timestamp("00:00", "2020-06-10")),
        make_lake_row(1, local_timestamp("00:00")),
    )
    hours = (4 * 365 + 1) * 24 + 1
    assert collect_sorted(
        series.resample_hourly_temperatures(df),
        "count(*)",
        "count(DISTINCT hour_start)",
    ) == [(hours, hours)]


def test_rolling_window_excludes_reading_exactly_24_hours_old(spark):
    readings = {
        local_timestamp("12:00", str(EVE)): 10.0,
        local_timestamp("11:59:59"): 20.0,
        local_timestamp("12:00"): 30.0,
    }
    df = lake(
        spark,
        *(
            make_lake_row(1, time, temperature_celsius=value)
            for time, value in readings.items()
        ),
    )
    assert collect_sorted(
        series.compute_rolling_statistics(df), "avg_temperature", "readings"
    ) == [(10, 1), (15, 2), (25, 2)]


def test_pressure_tendency_uses_reading_three_to_four_hours_old(spark):
    times = ["00:00", "02:59:59", "03:00", "04:00", "04:00:01"]
    df = make_time_series(spark, "pressure_hpa", *zip(times, range(1000, 1005)))
    changes = collect_sorted(
        series.compute_pressure_tendency(df), "observed_at", "change_hpa"
    )
    assert [change for _, change in changes] == [None, None, 2, 3, None]


def test_daily_rainfall_splits_at_midnight_and_counts_overlaps_once(spark):
    df = make_time_series(spark, "rain_1h_mm", ("00:15", 4.0), ("00:45", 2.0))
    actual = collect_sorted(
        rain.compute_daily_rainfall(df), "local_date", "covered_seconds", "rainfall_mm"
    )
    assert actual == [(EVE, 2700, 3), (DAY, 2700, 2)]


def test_rain_episode_ends_on_dry_reading_or_gap_over_two_hours(spark):
    amounts = {"00:00": 1.0, "02:00": 1.0, "04:00:01": 1.0, "05:00": 0.0, "06:00": 1.0}
    df = make_time_series(spark, "rain_1h_mm", *amounts.items())
    expected = [
        (local_timestamp("00:00"), 2),
        (local_timestamp("04:00:01"), 1),
        (local_timestamp("06:00"), 1),
    ]
    assert (
        collect_sorted(rain.detect_rain_episodes(df), "peak_at", "readings") == expected
    )


def test_condition_transition_spans_at_most_three_hours(spark):
    df = make_time_series(
        spark,
        "weather_condition",
        ("00:00", " RAIN"),
        ("03:00", "Clear"),
        ("06:00:01", "Rain"),
    )
    actual = collect_sorted(
        conditions.compute_condition_transitions(df),
        "from_condition",
        "to_condition",
        "probability",
    )
    assert actual == [("rain", "clear", 1)]


def test_prevailing_condition_excludes_unknown_and_breaks_ties_by_name(spark):
    df = make_noon_readings(
        spark, "weather_condition", ("Unknown",), ("unknown ",), ("Rain",), ("Haze",)
    )
    actual = collect_sorted(
        conditions.count_daily_conditions(df),
        "unknown_rows",
        "rain_rows",
        "other_rows",
        "prevailing_condition",
    )
    assert actual == [(2, 1, 1, "haze")]


def test_wind_vector_wraps_around_north_and_cancels_opposite_winds(spark):
    winds = (
        (1, 2.0, 300),
        (1, 2.0, 60),
        (1, 0.0, 90),
        (1, 9.0, 361),
        (2, 2.0, 90),
        (2, 2.0, 270),
    )
    vectors_df = wind.compute_daily_wind_vector(
        make_noon_readings(spark, "city_id wind_speed_mps wind_direction_deg", *winds)
    )
    assert collect_sorted(vectors_df, "city_id", "steadiness", "direction_deg") == [
        (1, approx(0.5), 0),
        (2, 0, None),
    ]


def test_wind_rose_sector_and_speed_class_boundaries(spark):
    winds = (
        (0.49, 90),
        (0.5, 22),
        (3.4, 23),
        (8.0, 337),
        (13.9, 338),
        (13.89, 360),
        (-1.0, 0),
    )
    actual = collect_sorted(
        wind.compute_wind_rose(
            make_noon_readings(spark, "wind_speed_mps wind_direction_deg", *winds)
        ),
        "sector",
        "speed_class",
    )
    northerly = [("N", "gale"), ("N", "light"), ("N", "strong")]
    assert actual == [
        *northerly,
        ("NE", "moderate"),
        ("NW", "strong"),
        ("calm", "calm"),
    ]


def test_diurnal_profile_handles_fractional_utc_offsets(spark):
    df = make_time_series(
        spark, "timezone_hours", ("01:14:59", 5.75), ("01:15", 5.75), ("02:00", 18.5)
    )
    assert collect_sorted(
        daytime.compute_diurnal_profile(df), "own_hour", "lake_rows"
    ) == [(0, 1), (23, 1)]


def test_daylight_includes_sunrise_and_excludes_sunset(spark):
    sun_times = {
        "sunrise_time": local_timestamp("06:00"),
        "sunset_time": local_timestamp("18:30"),
    }
    readings = {"05:59:59": 10.0, "06:00": 20.0, "18:30": 14.0}
    df = lake(
        spark,
        *(
            make_lake_row(
                1, local_timestamp(time), temperature_celsius=value, **sun_times
            )
            for time, value in readings.items()
        ),
    )
    columns = "daylight_avg_temperature", "night_avg_temperature", "daylight_hours"
    assert collect_sorted(daytime.compare_day_night_temperatures(df), *columns) == [
        (20, 12, 12.5)
    ]


def test_rollup_grand_total_counts_each_city_once(spark):
    rollup_df = overview.compute_country_day_rollup(
        make_noon_readings(spark, "country_code", (" xa",), ("XA",), ("",), (None,))
    )
    actual = collect_sorted(
        rollup_df.filter("local_date IS NULL"), "country", "lake_rows", "city_count"
    )
    assert actual == [(None, 4, 1), ("??", 2, 1), ("XA", 2, 1)]


def test_quantiles_ignore_nan(spark):
    df = make_noon_readings(
        spark,
        "temperature_celsius",
        *((float(value),) for value in range(1, 21)),
        (math.nan,),
    )
    quantiles_df = overview.compute_measure_quantiles(df).filter(
        "measure = 'temperature_celsius'"
    )
    assert collect_sorted(quantiles_df, "value_count", "p05", "p50", "p95", "p99") == [
        (20, 1, 10, 19, 20)
    ]


def test_weekly_distinct_counts_start_on_monday(spark):
    df = lake(
        spark,
        make_lake_row(1, local_timestamp("23:59:59", str(EVE))),
        make_lake_row(1, local_timestamp("00:00")),
        make_lake_row(1, local_timestamp("00:00")),
    )
    estimates_df = overview.estimate_distinct_counts(
        overview.build_daily_sketches(df)
    ).filter("period_kind <> 'day'")
    expected = [(date(2024, 6, 3), 1, 1), (EVE, 1, 2), (DAY, 1, 1)]
    assert (
        collect_sorted(
            estimates_df, "period_start", "city_estimate", "observation_estimate"
        )
        == expected
    )


def test_frequent_city_share_threshold_is_inclusive(spark):
    df = make_noon_readings(spark, "city_id", *[(1,)] * 14, *[(2,)] * 5, (3,))
    assert collect_sorted(overview.find_frequent_cities(df, share=0.25), "city_id") == [
        1,
        2,
    ]


def test_monthly_summary_weights_days_by_measurement_count(spark):
    overrides = {
        "measurement_count": [0, 1, 3, 1],
        "max_temperature": [Decimal(40), *[Decimal(30)] * 3],
    }
    monthly_df = climate.compute_monthly_summary(
        make_daily_aggregates(
            spark, "avg_temperature", [99, 10, 20, 5], date(2024, 1, 29), **overrides
        )
    )
    assert collect_sorted(monthly_df, "hottest_date", "avg_temperature") == [
        (date(2024, 1, 30), 17.5),
        (date(2024, 2, 1), 5),
    ]


def test_extreme_city_ranking_breaks_ties_by_lowest_id(spark):
    same_day = {"city_id": [3, 2, 1], "aggregate_date": [DAY] * 3}
    daily_df = make_daily_aggregates(spark, "max_temperature", [31, 30, 30], **same_day)
    hottest_df = climate.rank_extreme_cities(
        daily_df, make_dataframe(spark, CITIES.shape, []), places=2
    )
    assert collect_sorted(hottest_df, "place", "city_id") == [(1, 3), (2, 1)]


def test_heat_wave_requires_three_consecutive_days(spark):
    heat_waves_df = climate.detect_heat_waves(
        make_daily_aggregates(
            spark, "max_temperature", [30, 30, None, 30, 30, 30, 29.9]
        ),
        percent=50,
    )
    assert collect_sorted(heat_waves_df, "start_date", "day_count", "threshold") == [
        (date(2024, 1, 4), 3, 30)
    ]


def test_record_breaking_days_exclude_ties(spark):
    record_days_df = climate.find_record_breaking_days(
        make_daily_aggregates(spark, "max_temperature", [20, 25, 25, 26]),
        least_history_days=2,
    )
    assert collect_sorted(record_days_df, "aggregate_date", "previous_date") == [
        (date(2024, 1, 4), date(2024, 1, 2))
    ]


def test_cumulative_degree_days_reset_each_year(spark):
    degree_days_df = climate.compute_degree_days(
        make_daily_aggregates(
            spark, "avg_temperature", [16, 17.9, 18, 18.1], date(2023, 12, 30)
        )
    )
    actual = collect_sorted(
        degree_days_df,
        "aggregate_date",
        "double(heating_to_date)",
        "double(cooling_to_date)",
    )
    assert [row[1:] for row in actual] == [(2, 0), (2.1, 0), (0, 0), (0, 0.1)]


def test_anomaly_requires_min_history_and_z_score_requires_nonzero_variance(spark):
    anomalies_df = climate.compute_temperature_anomalies(
        make_daily_aggregates(spark, "avg_temperature", [10, 10, 12, 14]),
        2,
        least_days=2,
    )
    assert collect_sorted(anomalies_df, "anomaly", "z_score") == [
        (None, None),
        (None, None),
        (2, None),
        (3, approx(3 / math.sqrt(2))),
    ]


def test_trend_regresses_on_calendar_days_not_row_numbers(spark):
    trend_df = climate.compute_temperature_trends(
        make_daily_aggregates(spark, "avg_temperature", [10, 11, None, None, 14])
    )
    assert collect_sorted(
        trend_df, "slope_per_day", "start_temperature", "r_squared"
    ) == [approx((1, 10, 1))]


def responses(spark, *rows: tuple):
    columns = "response_id", "site_name", "attempt", "http_status", "body"
    return make_dataframe(
        spark,
        RESPONSE,
        (dict(zip(columns, row), fetched_at=local_timestamp("12:00")) for row in rows),
    )


def test_poll_fails_on_http_error_status_or_missing_body(spark):
    body = {"id": 1}
    polls_df = responses(
        spark,
        (1, "a", 1, 399, body),
        *[(2, "a", 1, 400, body)] * 2,
        (3, "a", 1, 200, None),
    )
    reliability_df = feed.compute_poll_reliability(
        make_dataframe(spark, SITE, [{"site_name": "b"}]), polls_df
    )
    assert collect_sorted(
        reliability_df, "site_name", "listed", "polls", "failed_polls"
    ) == [("a", False, 3, 2), ("b", True, 0, 0)]


def test_site_redundancy_breaks_response_count_ties_by_name(spark):
    polls_df = responses(
        spark, *[(1, "b", 1, 200, {"id": 1})] * 2, (2, "a", 1, 200, {"id": 1})
    )
    assert collect_sorted(
        feed.resolve_site_cities(polls_df), "site_name", "responses", "redundant"
    ) == [("a", 1, False), ("b", 1, True)]


def test_offset_gaps_span_blocks_but_not_partitions(spark):
    positions = enumerate([(0, 1), (0, 2), (0, 2), (0, 2**20), (1, 2**21)])
    rows = (
        make_message(i, b"") | {"topic_partition": partition, "topic_offset": offset}
        for i, (partition, offset) in positions
    )
    assert collect_sorted(
        feed.find_offset_gaps(make_dataframe(spark, MESSAGE, rows)),
        "first_missing",
        "last_missing",
    ) == [(3, 2**20 - 1)]


def test_schema_drift_distinguishes_numbers_from_numeric_strings(spark):
    df = messages(
        spark,
        b'{"id": 1}',
        b'{"id": "1"}',
        b'{"id": 1.0}',
        b'{"id": 2, "x": {"y": null}}',
        b'{"id": ',
    )
    assert collect_sorted(
        drift.detect_schema_drift(df), "field_path", "json_type", "messages", "declared"
    ) == [
        ("id", "float", 1, True),
        ("id", "integer", 2, True),
        ("id", "string", 1, True),
        ("x", "object", 1, False),
        ("x.y", "null", 1, False),
    ]


def test_null_temperature_is_not_counted_as_revision(spark):
    first = b'{"id":1,"dt":1,"main":{"temp":%s}}'
    second = b'{"id":1,"dt":2,"main":{"temp":%s}}'
    df = messages(
        spark, first % b"1", first % b"1", first % b"null", second % b"1", second % b"2"
    )
    actual = collect_sorted(
        feed.summarise_duplicate_polls(df),
        "exact_resends",
        "revised_observations",
        "repeat_share",
    )
    assert actual == [(1, 1, 0.6)]


def test_delay_of_exactly_ten_minutes_is_within_watermark(spark):
    arrivals = [
        (1, "12:20"),
        (1, "12:50"),
        (2, "12:20:00.001"),
        (3, "12:09:59.999"),
        (4, "12:10"),
    ]
    rows = (
        make_message(
            i, make_document(city_id, local_timestamp("12:10")), local_timestamp(time)
        )
        for i, (city_id, time) in enumerate(arrivals)
    )
    columns = (
        "observations",
        "p50_delay_ms",
        "max_delay_ms",
        "beyond_watermark",
        "ahead_of_clock",
    )
    assert collect_sorted(
        feed.summarise_delay_by_hour(make_dataframe(spark, MESSAGE, rows)), *columns
    ) == [(4, 0, 600_001, 1, 1)]


def test_zero_fill_bias_distinguishes_measured_from_imputed_zeros(spark):
    main_by_time = {"10:00": {"temp": 273.15}, "11:00": {"temp": 303.15}, "12:00": None}
    bias_df = feed.compute_zero_fill_bias(
        messages(
            spark,
            *(
                make_document(1, local_timestamp(time), main=main)
                for time, main in main_by_time.items()
            ),
        )
    )
    assert collect_sorted(
        bias_df,
        "missing_temperatures",
        "filled_avg_temperature",
        "true_avg_temperature",
    ) == [(1, 10, 15)]


def test_column_profile_counts_infinity_as_null(spark):
    profile_df = sensors.profile_columns(
        make_noon_readings(spark, "rain_1h_mm", (0.0,), (4.0,), (math.inf,), (None,))
    )
    columns = "null_values", "zero_values", "mean_value", "stddev_value"
    assert collect_sorted(profile_df.filter("measure = 'rain_1h_mm'"), *columns) == [
        (2, 1, 2, 2)
    ]


def test_reporting_gap_must_exceed_three_typical_intervals(spark):
    times = "00:00", "01:00", "02:00", "03:00", "06:00", "09:00:01"
    gaps_df = sensors.find_reporting_gaps(
        lake(spark, *(make_lake_row(1, local_timestamp(time)) for time in times))
    )
    assert collect_sorted(
        gaps_df, "gap_start", "gap_seconds", "usual_step_seconds"
    ) == [(local_timestamp("06:00"), 10_801, 3600)]


def test_stuck_run_requires_four_readings_and_three_hours(spark):
    runs = {
        1: "00:00 01:00 02:00 03:00",
        2: "04:00 05:00 06:00 06:59:59",
        3: "08:00 12:00 16:00",
    }
    df = make_time_series(
        spark,
        "pressure_hpa",
        *((time, value) for value, run in runs.items() for time in run.split()),
    )
    assert collect_sorted(sensors.find_stuck_runs(df), "pressure_hpa", "readings") == [
        (1, 4)
    ]


def test_outlier_must_deviate_over_five_degrees_when_mad_is_zero(spark):
    df = make_noon_readings(
        spark, "temperature_celsius", (20.0,), (20.0,), (20.0,), (25.0,), (14.0,)
    )
    assert collect_sorted(
        sensors.find_temperature_outliers(df), "row_id", "day_median", "day_mad"
    ) == [(5, 20, 0)]


def test_null_city_name_is_distinct_identity_variant(spark):
    df = make_noon_readings(
        spark,
        "city_id city_name",
        (1, "A"),
        (1, None),
        (1, None),
        (2, "A"),
        (None, "A"),
    )
    actual = collect_sorted(
        integrity.find_identity_variants(df), "city_id", "lake_rows", "key_conflict"
    )
    assert actual == [(1, 1, True), (1, 2, True), (2, 1, False)]


def test_orphan_observation_count_excludes_null_timestamps(spark):
    df = lake(
        spark,
        *[make_lake_row(2, local_timestamp("12:00"))] * 2,
        make_lake_row(2, None),
        make_lake_row(1, None),
        make_lake_row(None, None),
    )
    orphans_df = integrity.find_orphan_cities(
        df, make_dataframe(spark, CITIES.shape, [{"city_id": 1}])
    )
    assert collect_sorted(orphans_df, "city_id", "lake_rows", "observations") == [
        (2, 3, 1)
    ]


def test_reconciliation_missed_last_hour_starts_at_23(spark):
    df = lake(
        spark,
        *(
            make_lake_row(1, local_timestamp(time))
            for time in ("10:00", "22:59:59", "23:00")
        ),
    )
    reconciliation_df = integrity.reconcile(
        df, facts(spark, (1, "10:00", "1"), (1, "10:00", "1"), (1, "11:00", "1"))
    )
    columns = (
        "in_both",
        "only_in_lake",
        "only_in_warehouse",
        "missed_last_hour",
        "surplus_facts",
    )
    assert collect_sorted(reconciliation_df, *columns) == [(1, 2, 1, 1, 1)]


def test_aggregate_audit_rounds_mean_half_away_from_zero(spark):
    readings = [
        (city_id, "10:00", value)
        for city_id in (1, 2, 3, 4)
        for value in ("-0.2", "-0.3")
    ]
    overrides = {
        "city_id": [1, 2, 3],
        "aggregate_date": [DAY] * 3,
        "measurement_count": [2, 2, 3],
    }
    stored_df = make_daily_aggregates(
        spark, "avg_temperature", [-0.3, -0.2, 0], **overrides
    )
    audit_df = integrity.audit_aggregates(facts(spark, *readings), stored_df)
    statuses = ["ok", "temperature_differs", "count_differs", "missing"]
    assert collect_sorted(audit_df, "city_id", "status") == list(enumerate(statuses, 1))
