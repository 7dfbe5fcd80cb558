"""Compare, interpolate and impute temperatures across nearby cities."""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from skyledger.functions.columns import alias_exprs
from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    latitude_of,
    longitude_of,
    to_cartesian,
)
from skyledger.functions.numbers import to_tenths
from skyledger.lake.readings import CITY_DAY, values
from skyledger.operators.ranks import value_at_rank, median, rank_values
from skyledger.operators.sequences import explode_range
from skyledger.operators.skew import join_dimension
from skyledger.scratch import ScratchFolder, materialize
from skyledger.spatial.places import (
    NEIGHBOUR_RADIUS_KM,
    get_distinct_places,
    get_city_locations,
    build_neighbourhoods,
    find_neighbouring_places,
)

_TOTALS = {"cities": "sum(cities)", "temperature_sum": "sum(temperature_sum)"}


def compare_with_neighbours(
    lake: DataFrame,
    cities: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_neighbours: int = 3,
    tolerance_degrees: float = 3,
) -> DataFrame:
    """Compare each city's daily median temperature with the median of its neighbours' medians.

    Medians are ranked once per place, including the city's own. Removing one value shifts the median by at most
    one rank, so four central values are enough to derive the leave-one-out median for every city at that place.
    """
    place_day_key = ["place", "local_date"]
    city_medians = materialize(
        rank_values(
            values(lake, CITY_DAY, "temperature_celsius"),
            CITY_DAY,
            "temperature_celsius",
        )
        .groupBy(*CITY_DAY)
        .agg(*alias_exprs(own_median=median("temperature_celsius")))
        .join(get_city_locations(cities).drop("city_name"), "city_id")
    )
    neighbourhoods = build_neighbourhoods(cities, radius_km)
    nearby_medians = (
        neighbourhoods.by_part(
            city_medians.withColumnRenamed("own_median", "value"), "local_date", "value"
        )
        .agg(*alias_exprs(cities="count(*)"))
        .join(neighbourhoods.parts, "part")
    )
    median_ranks = {"low": "group_size DIV 2", "high": "(group_size + 1) DIV 2"}
    neighbourhood_stats = (
        rank_values(
            nearby_medians,
            place_day_key,
            "value",
            weight="cities",
            cities="sum(cities)",
        )
        .groupBy(*place_day_key)
        .agg(
            *alias_exprs(
                neighbours="sum(cities) - 1",
                median_of_all=median("value"),
                **{
                    name: value_at_rank("value", rank)
                    for name, rank in median_ranks.items()
                },
                **{
                    f"above_{name}": value_at_rank("value", f"{rank} + 1")
                    for name, rank in median_ranks.items()
                },
            )
        )
    )
    leave_one_out_middle_sum = " + ".join(
        f"if({name} < own_median, {name}, above_{name})" for name in median_ranks
    )
    is_suspect = f"(neighbours >= {min_neighbours} AND abs(own_median - neighbour_median) > {tolerance_degrees}) IS TRUE"
    return (
        join_dimension(
            city_medians, materialize(neighbourhood_stats), place_day_key, "city_id"
        )
        .select(
            "*",
            *alias_exprs(
                neighbour_median=f"if(own_median IS NULL, median_of_all, ({leave_one_out_middle_sum}) / 2)"
            ),
        )
        .selectExpr(
            *CITY_DAY,
            "own_median",
            "neighbours",
            "neighbour_median",
            f"{is_suspect} AS suspect",
        )
    )


def interpolate_daily_grid(
    aggregates: DataFrame,
    cities: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    points_per_degree: int = 4,
) -> DataFrame:
    """Interpolate daily mean temperatures onto a regular grid, weighting by inverse squared distance (minimum 1 km)."""
    grid_distances = _find_nearby_grid_points(
        get_distinct_places(cities), radius_km, points_per_degree
    )
    return (
        _get_observed_days(aggregates, cities)
        .groupBy("place", "aggregate_date")
        .agg(*alias_exprs(**_TOTALS))
        .join(
            grid_distances.select(
                "*", *alias_exprs(weight="pow(greatest(distance_km, 1), -2)")
            ),
            "place",
        )
        .groupBy("aggregate_date", "grid_latitude", "grid_longitude")
        .agg(
            *alias_exprs(
                city_count="sum(cities)",
                temperature="sum(weight * temperature_sum) / sum(weight * cities)",
            )
        )
    )


def compute_neighbour_correlation(
    aggregates: DataFrame,
    cities: DataFrame,
    radius_km: float = 2 * NEIGHBOUR_RADIUS_KM,
    min_shared_days: int = 30,
) -> DataFrame:
    """Compute the Pearson correlation of daily mean temperatures for each pair of cities within the radius.

    Each city's month is packed into a small array, so shuffles carry one row per pair and month instead of per day.
    """
    city_places = get_city_locations(cities).select("city_id", "place")
    city_pairs = (
        find_neighbouring_places(cities, radius_km)
        .join(city_places.toDF("city_a", "place"), "place")
        .join(city_places.toDF("city_b", "other_place"), "other_place")
        .filter("city_a < city_b")
    )
    daily_value_exprs = ", ".join(
        f"max(if(day = {day}, tenths, NULL))" for day in range(1, 32)
    )
    monthly_arrays = (
        aggregates.select(
            "*",
            *alias_exprs(
                day="day(aggregate_date)", tenths=to_tenths("avg_temperature")
            ),
        )
        .groupBy("city_id", *alias_exprs(month="trunc(aggregate_date, 'month')"))
        .agg(*alias_exprs(days=f"array({daily_value_exprs})"))
    )

    def scaled_covariance(x: str, y: str) -> str:
        return f"double(count(*) * sum({x} * {y}) - sum({x}) * sum({y}))"

    return (
        city_pairs.join(monthly_arrays.toDF("city_a", "month", "days_a"), "city_a")
        .join(monthly_arrays.toDF("city_b", "month", "days_b"), ["city_b", "month"])
        .selectExpr(
            "city_a",
            "city_b",
            "distance_km",
            "inline(arrays_zip(days_a, days_b)) AS (a, b)",
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("city_a", "city_b", "distance_km")
        .agg(
            *alias_exprs(
                shared_days="count(*)",
                correlation=f"try_divide({scaled_covariance('a', 'b')}, sqrt({scaled_covariance('a', 'a')} * {scaled_covariance('b', 'b')}))",
                mean_difference="avg(a - b) / 10",
            )
        )
        .filter(f"shared_days >= {min_shared_days}")
    )


def fill_missing_days(
    aggregates: DataFrame, cities: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Impute missing days within each city's history from its neighbours' temperatures on the same date.

    For regional outages, estimates propagate inwards and fill_round records the iteration. A remaining gap can
    only gain neighbours from the previous iteration, so each iteration joins only those new estimates.
    """
    scratch = ScratchFolder(aggregates.sparkSession)
    place_day_key = ["place", "aggregate_date"]
    missing_days = scratch.keep(
        _find_missing_days(aggregates).join(
            get_city_locations(cities).drop("city_name"), "city_id", "left"
        )
    )
    neighbourhoods = build_neighbourhoods(cities, radius_km)

    unfilled = missing_days.groupBy(*place_day_key).agg(*alias_exprs(holes="count(*)"))
    source_temperatures = _get_observed_days(aggregates, cities)
    round_estimates = []
    for fill_round in count(1):
        attempted = scratch.keep(
            unfilled.join(neighbourhoods.parts, "place")
            .join(
                neighbourhoods.by_part(source_temperatures, "aggregate_date").agg(
                    *alias_exprs(**_TOTALS)
                ),
                ["part", "aggregate_date"],
                "left",
            )
            .groupBy(*unfilled.columns)
            .agg(
                *alias_exprs(
                    estimated_temperature="sum(temperature_sum) / sum(cities)",
                    fill_round=str(fill_round),
                )
            )
        )
        filled = attempted.filter("estimated_temperature IS NOT NULL")
        round_estimates.append(filled)
        filled_count, attempted_count = attempted.selectExpr(
            "count(estimated_temperature)", "count(*)"
        ).first()
        if filled_count in (0, attempted_count):
            break
        unfilled = attempted.filter("estimated_temperature IS NULL").select(
            *unfilled.columns
        )
        source_temperatures = filled.select(
            "*",
            *alias_exprs(
                cities="holes", temperature_sum="holes * estimated_temperature"
            ),
        )

    estimates = reduce(DataFrame.union, round_estimates)
    return join_dimension(missing_days, estimates, place_day_key, "city_id").select(
        "city_id", "aggregate_date", "estimated_temperature", "fill_round"
    )


def _get_observed_days(aggregates: DataFrame, cities: DataFrame) -> DataFrame:
    return aggregates.join(get_city_locations(cities), "city_id").select(
        "place",
        "aggregate_date",
        *alias_exprs(cities="1L", temperature_sum="double(avg_temperature)"),
    )


def _find_missing_days(aggregates: DataFrame) -> DataFrame:
    previous_date = (
        "lag(aggregate_date) OVER (PARTITION BY city_id ORDER BY aggregate_date)"
    )
    gaps = aggregates.select(
        "city_id",
        *alias_exprs(
            first=f"unix_date({previous_date}) + 1",
            last="unix_date(aggregate_date) - 1",
        ),
    )
    return explode_range(gaps, "day", "first", "last").select(
        "city_id", *alias_exprs(aggregate_date="date_from_unix_date(day)")
    )


def _find_nearby_grid_points(
    places: DataFrame, radius_km: float, points_per_degree: int
) -> DataFrame:
    """Return the grid points within the radius of each place, generating candidates from the circle's bounding box."""
    angular_radius = radius_km / EARTH_RADIUS_KM * 1.001
    pole_index = 90 * points_per_degree
    antimeridian_index = 180 * points_per_degree
    sin_half_width = f"{math.sin(angular_radius)}D / cos(radians(latitude))"
    # A circle that contains a pole spans all longitudes.
    half_width = f"if({sin_half_width} < 1, degrees(asin({sin_half_width})), 180)"
    south, north = (
        f"(latitude {sign} {math.degrees(angular_radius)}D) * {points_per_degree}"
        for sign in "-+"
    )
    west, east = (
        f"floor((longitude {sign} {half_width}) * {points_per_degree})" for sign in "-+"
    )
    return (
        places.select(
            "*",
            *alias_exprs(
                latitude=latitude_of("point"), longitude=longitude_of("point")
            ),
        )
        .select(
            "*",
            *alias_exprs(parallel=f"explode(sequence(floor({south}), floor({north})))"),
        )
        .filter(f"abs(parallel) < {pole_index}")
        .select(
            "*",
            *alias_exprs(
                meridian=f"explode(sequence({west}, least({east}, {west} + {2 * antimeridian_index - 1})))"
            ),
        )
        .selectExpr(
            "place",
            "point",
            f"parallel / {points_per_degree} AS grid_latitude",
            f"(pmod(meridian + {antimeridian_index}, {2 * antimeridian_index}) - {antimeridian_index}) / {points_per_degree} AS grid_longitude",
        )
        .select(
            "*",
            *alias_exprs(grid_point=to_cartesian("grid_latitude", "grid_longitude")),
        )
        .select(
            "place",
            "grid_latitude",
            "grid_longitude",
            *alias_exprs(distance_km=distance_km("point", "grid_point")),
        )
        .filter(f"distance_km <= {radius_km}")
    )
