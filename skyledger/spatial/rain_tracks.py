"""Track rain areas from hour to hour and predict which cities are in their path.

An area is a connected component of places with rain in the same hour, linked within the neighbour radius. Areas
in consecutive hours share a track if they are mutual best matches by contact count. When areas split or merge,
the dominant part therefore keeps the track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import HOUR
from skyledger.functions.columns import alias_exprs
from skyledger.functions.geo import (
    AXES,
    bearing,
    east_component,
    latitude_of,
    longitude_of,
    north_component,
    to_cartesian,
)
from skyledger.operators.components import with_component_id
from skyledger.operators.proximity import within_row_radius
from skyledger.scratch import ScratchFolder
from skyledger.spatial.places import NEIGHBOUR_RADIUS_KM, get_city_locations
from skyledger.spatial.rain_areas import (
    build_rain_cells,
    compute_hourly_peaks,
    build_cell_edges,
    with_group_id,
)

_SMOOTHING_HOURS = 5
_STATIONARY_THRESHOLD_KMH = 1
# Maximum reporting interval of a site. Longer gaps are outages, during which conditions are unknown.
_MAX_STEP_HOURS = 3


def track_rain(
    lake: DataFrame,
    cities: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    horizon_hours: int = 6,
) -> DataFrame:
    """Return one row per rain area, hour and city ahead, or a single row with a null city if none is ahead.

    A city is ahead if it has no rain, lies in the area's projected corridor, and is expected to be reached within
    `horizon_hours`, regardless of distance. Speed and heading are null in a track's first hour.
    """
    scratch = ScratchFolder(lake.sparkSession)
    cells = build_rain_cells(_forward_fill_wet_hours(lake), cities, radius_km)
    edges = scratch.keep(build_cell_edges(cells, radius_km))
    area_cells = scratch.keep(with_group_id(cells, edges.filter("age = 0"), "area"))
    tracked_areas = with_component_id(
        _summarise_areas(area_cells),
        "area",
        _match_predecessors(edges.filter("age = 1"), area_cells),
        "track",
    )
    areas = scratch.keep(_with_motion(tracked_areas))

    cities_in_path = _find_cities_in_path(areas, cities, radius_km / 2, horizon_hours)
    dry_cities_in_path = cities_in_path.join(
        cells, ["city_id", "hour"], "left_anti"
    ).drop("hour")
    return areas.join(dry_cities_in_path, "area", "left").selectExpr(
        "track_id",
        f"timestamp_seconds(hour * {HOUR}) AS hour_start",
        f"{latitude_of('point')} AS latitude",
        f"{longitude_of('point')} AS longitude",
        "wet_cities",
        "peak_rain_1h",
        "speed_kmh",
        f"if(speed_kmh >= {_STATIONARY_THRESHOLD_KMH}, {bearing('east_kmh', 'north_kmh')}, NULL) AS heading_deg",
        "city_id AS city_ahead",
        "distance_km",
        "expected_at",
    )


def _forward_fill_wet_hours(lake: DataFrame) -> DataFrame:
    """Forward-fill rain until a city's next report arrives or is due, since missing data does not imply dry weather.

    Each city has at most one row per hour here, so window size is bounded by the time range, not the report volume.
    """
    city_window = "PARTITION BY city_id"
    reporting_interval = f"least(bigint(ceil(coalesce(median(step) OVER ({city_window}), 1))), {_MAX_STEP_HOURS})"
    return (
        compute_hourly_peaks(lake)
        .select(
            "*",
            *alias_exprs(step=f"lead(hour) OVER ({city_window} ORDER BY hour) - hour"),
        )
        .select("*", *alias_exprs(held_hours=f"least(step, {reporting_interval})"))
        .filter("peak_rain_1h > 0")
        .selectExpr(
            "city_id",
            "peak_rain_1h",
            "explode(sequence(hour, hour + held_hours - 1)) AS hour",
        )
    )


def _summarise_areas(area_cells: DataFrame) -> DataFrame:
    """Aggregate cells by area. The centroid and extent count each place once, regardless of its number of cities."""
    return (
        area_cells.groupBy("area", "hour", "node", "point")
        .agg(*alias_exprs(cities="count(*)", peak="max(peak_rain_1h)"))
        .groupBy("area", "hour")
        .agg(
            *alias_exprs(
                first_node="min(node)",
                middle=f"struct({', '.join(f'avg(point.{axis}) AS {axis}' for axis in AXES)})",
                extent_km=f"sqrt({' + '.join(f'var_pop(point.{axis})' for axis in AXES)})",
                wet_cities="sum(cities)",
                peak_rain_1h="max(peak)",
            )
        )
        .select(
            "*",
            *alias_exprs(
                point=to_cartesian(latitude_of("middle"), longitude_of("middle"))
            ),
        )
    )


def _match_predecessors(edges: DataFrame, area_cells: DataFrame) -> DataFrame:
    """Pair each area with its mutual best match from the previous hour, if any."""
    node_areas = area_cells.groupBy("node", "area").agg(*alias_exprs(cities="count(*)"))

    def is_best_match(partition_column: str) -> str:
        return f"row_number() OVER (PARTITION BY {partition_column} ORDER BY contacts DESC, node, other) = 1"

    return (
        edges.join(node_areas, "node")
        .join(node_areas.toDF("other", "earlier_area", "earlier_cities"), "other")
        .groupBy("area", "earlier_area")
        .agg(
            *alias_exprs(
                contacts="sum(cities * earlier_cities)",
                node="min(node)",
                other="min(other)",
            )
        )
        .select(
            "*",
            *alias_exprs(
                mutual=f"{is_best_match('area')} AND {is_best_match('earlier_area')}"
            ),
        )
        .filter("mutual")
        .select("area", "earlier_area")
    )


def _with_motion(areas: DataFrame) -> DataFrame:
    track_window = "PARTITION BY track ORDER BY hour"
    smoothing_window = f"OVER ({track_window} ROWS BETWEEN {_SMOOTHING_HOURS} PRECEDING AND CURRENT ROW)"
    velocity = ", ".join(
        f"regr_slope(point.{axis}, hour) {smoothing_window} AS {axis}" for axis in AXES
    )
    return (
        areas.select(
            "*",
            *alias_exprs(
                track_id=f"first(first_node) OVER ({track_window})",
                velocity=f"struct({velocity})",
            ),
        )
        .select(
            "*",
            *alias_exprs(
                east_kmh=east_component("velocity", "point"),
                north_kmh=north_component("velocity", "point"),
            ),
        )
        .select("*", *alias_exprs(speed_kmh="hypot(east_kmh, north_kmh)"))
        .drop("track", "middle")
    )


def _find_cities_in_path(
    areas: DataFrame, cities: DataFrame, margin_km: float, horizon_hours: int
) -> DataFrame:
    """Find cities in each moving area's projected corridor, using the distance to its far corners as the search radius."""
    search_radius = (
        f"hypot(extent_km + speed_kmh * {horizon_hours}, extent_km + {margin_km})"
    )
    moving_areas = areas.filter(f"speed_kmh >= {_STATIONARY_THRESHOLD_KMH}").select(
        "*", *alias_exprs(reach_km=search_radius)
    )
    city_points = get_city_locations(cities).selectExpr(
        "city_id", "point AS other_point"
    )
    offset_dot_velocity = " + ".join(
        f"(other_point.{axis} - point.{axis}) * velocity.{axis}" for axis in AXES
    )
    return (
        within_row_radius(moving_areas, city_points, "reach_km")
        .select(
            "*", *alias_exprs(along_km=f"try_divide({offset_dot_velocity}, speed_kmh)")
        )
        .select(
            "*",
            *alias_exprs(
                aside_km="sqrt(greatest(pow(distance_km, 2) - pow(along_km, 2), 0))"
            ),
        )
        .select(
            "*",
            *alias_exprs(
                hours_away="try_divide(greatest(along_km - extent_km, 0), speed_kmh)"
            ),
        )
        .filter(
            f"along_km > 0 AND aside_km <= extent_km + {margin_km} AND hours_away <= {horizon_hours}"
        )
        # Area positions refer to the midpoint of the hour. Rain cannot reach a city that stayed dry before the hour ends.
        .selectExpr(
            "area",
            "hour",
            "city_id",
            "distance_km",
            f"timestamp_seconds(bigint((hour + greatest(0.5 + hours_away, 1)) * {HOUR})) AS expected_at",
        )
    )
