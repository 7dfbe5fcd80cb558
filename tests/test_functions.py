"""Tests for the scalar SQL helpers, using Python's arithmetic and datetime handling as the reference."""

import math
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random
from zoneinfo import ZoneInfo

import pytest

from skyledger.functions import clock, geo
from skyledger.functions.columns import quoted
from skyledger.functions.numbers import exact_mean, finite_or_null, fast_round
from skyledger.functions.text import parse_number
from tests.builders import make_dataframe
from tests.support import collect_sorted, collect_records


def evaluate(spark, expression: str, data_type: str, values: list) -> list:
    df = make_dataframe(spark, {"x": data_type}, ({"x": value} for value in values))
    return [
        record["result"]
        for record in collect_records(df.selectExpr(f"{expression} AS result"))
    ]


@pytest.mark.parametrize("places", [0, 2])
def test_rounding_is_half_away_from_zero_on_shortest_decimal_repr(spark, places):
    rng = Random(1)
    ties = [(rng.randint(-18000, 18000) + 0.5) / 10**places for _ in range(500)]
    near_ties = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    values = [1.005, -0.001, 0.49999999999999994, 1e15 + 0.5, *ties, *near_ties]
    values += [rng.uniform(-200, 200) for _ in range(500)]
    expected = [
        float(Decimal(repr(value)).quantize(Decimal(10) ** -places, ROUND_HALF_UP))
        + 0.0
        for value in values
    ]
    assert list(
        map(repr, evaluate(spark, fast_round("x", places), "double", values))
    ) == list(map(repr, expected))


def test_nan_and_infinity_become_null(spark):
    values = [math.nan, math.inf, -math.inf, None, -1e308]
    assert evaluate(spark, finite_or_null("x"), "double", values) == [
        None,
        None,
        None,
        None,
        -1e308,
    ]


def test_exact_mean_avoids_double_rounding(spark):
    tenths_df = spark.range(200_001).selectExpr(
        "CAST(if(id < 100000, 0.1, 0.0) AS decimal(4, 1)) AS x"
    )
    assert collect_sorted(tenths_df, f"CAST({exact_mean('x')} AS decimal(4, 1))") == [
        Decimal("0.0")
    ]


def test_parse_number_accepts_only_plain_decimals(spark):
    assert evaluate(spark, parse_number("x"), "string", [" +10.50 ", "-7"]) == [
        10.5,
        -7,
    ]
    invalid_values = ["1,5", "1e3", "1.", ".5", "", "NaN", "1\n", "\t1", "١", None]
    assert evaluate(spark, parse_number("x"), "string", invalid_values) == [None] * len(
        invalid_values
    )


def test_quoted_string_literal_round_trips(spark):
    text = "it's a \\ and \\'"
    assert collect_sorted(spark.range(1), quoted(text)) == [text]


@pytest.mark.parametrize(
    "zone", [clock.DEFAULT_ZONE, "Asia/Kathmandu", "Europe/Berlin"]
)
def test_local_dates_and_hours_use_given_time_zone(spark, zone):
    starts = [
        datetime(2024, 3, 9, tzinfo=UTC),
        datetime(2024, 10, 26, tzinfo=UTC),
        datetime(1969, 12, 30, tzinfo=UTC),
    ]
    offsets = [
        timedelta(hours=hour, microseconds=micros)
        for hour in range(48)
        for micros in (-1, 0)
    ]
    utc_times = [start + offset for start in starts for offset in offsets]
    local_times = [
        time.astimezone(ZoneInfo(zone)).replace(tzinfo=None) for time in utc_times
    ]
    assert (
        evaluate(spark, clock.to_local_time("x", zone), "timestamp", utc_times)
        == local_times
    )
    assert evaluate(spark, clock.local_date("x", zone), "timestamp", utc_times) == [
        time.date() for time in local_times
    ]
    assert evaluate(spark, clock.local_hour("x", zone), "timestamp", utc_times) == [
        time.hour for time in local_times
    ]


def test_out_of_range_epoch_seconds_become_null(spark):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    assert evaluate(
        spark, clock.epoch_to_timestamp("x"), "bigint", [0, 2**63 - 1, -(2**63)]
    ) == [epoch, None, None]


def test_date_range_membership_matches_in_python_and_spark(spark):
    week = [date(2024, 6, day) for day in range(1, 8)]
    for date_range in (
        clock.DateRange(),
        clock.EMPTY_DATE_RANGE,
        clock.DateRange(week[1], week[4]),
        clock.DateRange(week[1], week[4], (week[1],)),
    ):
        assert evaluate(spark, date_range.hold("x"), "date", week) == [
            day in date_range for day in week
        ]


@pytest.mark.parametrize(
    "ends", [((0, 179.5), (0, -179.5)), ((89.5, 0), (89.5, 180)), ((10, 20), (11, 20))]
)
def test_one_degree_distance_is_consistent_across_antimeridian_and_pole(spark, ends):
    distance = geo.distance_km(
        *(
            geo.to_cartesian(str(latitude), str(longitude))
            for latitude, longitude in ends
        )
    )
    assert collect_sorted(spark.range(1), distance) == [
        pytest.approx(math.radians(1) * 6371)
    ]
