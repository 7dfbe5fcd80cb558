"""Geospatial distance joins, implemented as equi-joins on the cubes of a 3D grid."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_exprs
from skyledger.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    Km,
    min_box_distance_km,
    max_box_distance_km,
    chord_km,
    cube,
    distance_km,
)
from skyledger.operators.components import connected_components
from skyledger.operators.skew import is_broadcastable, join_dimension, salted_join
from skyledger.scratch import ScratchFolder, materialize

# Margin for floating-point error in the distance bounds used to prune candidates.
_TOLERANCE_KM = 1e-5
# Cube sizes for the coarse-to-fine nearest-neighbour search. Each size divides the previous one.
_SEARCH_CUBE_SIZES_KM = (2048, 256, 32, 4, 0.5)
# Octree depth for neighbourhoods. The cube size starts at half the radius and halves at each level.
_NESTED_LEVELS = 6
# Subdivisions per axis used to compare two cubes whose adjacency is unresolved.
_PARTS_PER_SIDE = 8
# Rows are bucketed by search radius. The radius doubles with each bucket, and the last exceeds the Earth's diameter.
_LEAST_REACH_KM, _REACH_CLASSES = 64, 9


def within(
    df: DataFrame, other_df: DataFrame, radius_km: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row's `point` to every `other_point` with matching `keys` within `radius_km`, adding distance_km.

    `other_df` should be materialized. Deduplicate positions on both sides first, so that the number of
    pairs scales with the density of distinct locations rather than the number of duplicates.
    """
    search_radius_km = radius_km + _TOLERANCE_KM
    return _find_candidate_pairs(
        df, other_df, search_radius_km, 2 * search_radius_km, keys
    ).filter(f"distance_km <= {radius_km}")


def within_row_radius(df: DataFrame, other_df: DataFrame, radius_col: str) -> DataFrame:
    """Join like `within`, using a per-row radius in km from `radius_col`, which may be arbitrarily large."""
    radius_bucket = f"int(least(ceil(log2(greatest({radius_col} / {_LEAST_REACH_KM}, 1))), {_REACH_CLASSES - 1}))"
    bucketed = df.select("*", *alias_exprs(_class=radius_bucket))
    replicated = other_df.select(
        "*", *alias_exprs(_class=f"explode(sequence(0, {_REACH_CLASSES - 1}))")
    )
    search_radius_km = f"least({radius_col} + {_TOLERANCE_KM}, {2 * EARTH_RADIUS_KM})"
    side_km = f"shiftleft({_LEAST_REACH_KM}, _class)"
    return (
        _find_candidate_pairs(
            bucketed, replicated, search_radius_km, side_km, ["_class"]
        )
        .filter(f"distance_km <= {radius_col}")
        .drop("_class")
    )


class Neighbourhoods:
    """Spatial index of the places within a radius of each distinct (`place`, `point`), without enumerating all pairs.

    `parts` has (place, part) rows whose parts cover each neighbour, and the place itself, exactly once. A part
    is the largest octree cube whose places are all within the radius, so the interior needs only a few large
    parts and only the boundary is split into individual places. Use `by_part` to aggregate once per part.
    """

    def __init__(self, places: DataFrame, radius_km: float):
        finest_cube = cube("point", radius_km / 2**_NESTED_LEVELS)
        level_exprs = [
            f"struct({level} AS level, {_parent_cube_id(finest_cube, radius_km / 2**level, _NESTED_LEVELS - level)} AS id)"
            for level in range(1, _NESTED_LEVELS + 1)
        ]
        level_exprs.append(
            f"struct({_NESTED_LEVELS + 1} AS level, bigint(place) AS id)"
        )
        memberships = places.selectExpr(
            "place", "point", f"array({', '.join(level_exprs)}) AS nested"
        ).selectExpr("*", "explode(nested) AS part")
        boxes = materialize(
            _compute_bounding_boxes(
                memberships.select(
                    "*", *alias_exprs(parent="get(nested, part.level - 2)")
                ),
                ["parent", "part"],
                "point",
            )
        )
        can_broadcast = is_broadcastable(boxes)

        chord = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
        member_in_radius = f"{distance_km('point', 'member')} <= {radius_km}"
        box_intersects = f"if(low = high, {member_in_radius}, {min_box_distance_km('point', 'low', 'high')} <= {chord + _TOLERANCE_KM})"
        box_contained = f"low = high OR {max_box_distance_km('point', 'low', 'high')} <= {chord - _TOLERANCE_KM}"
        root_boxes = boxes.filter("part.level = 1").select(
            "*", *alias_exprs(other_point="member")
        )
        matches = within(places, root_boxes, 2 * radius_km).filter(box_intersects)
        matches = matches.select(
            "place", "point", "part", *alias_exprs(whole=box_contained)
        )
        # Each iteration replaces the parts that straddle the boundary with their children.
        children = boxes.withColumnRenamed("part", "child")
        for _ in range(_NESTED_LEVELS):
            parents = matches.select(
                "*",
                *alias_exprs(
                    parent="if(whole, struct(0 AS level, bigint(place) AS id), part)"
                ),
            )
            if can_broadcast:
                expanded = parents.join(F.broadcast(children), "parent", "left")
            else:
                expanded = salted_join(
                    materialize(parents), children, ["parent"], "place"
                )
            matches = expanded.filter(f"whole OR {box_intersects}").select(
                "place",
                "point",
                *alias_exprs(
                    part="coalesce(child, part)", whole=f"(whole OR {box_contained})"
                ),
            )
        self.parts = materialize(matches.select("place", "part"))
        used_parts = self.parts.select("part").distinct()
        self._members = materialize(
            memberships.select("place", "part").join(used_parts, "part")
        )

    def by_part(self, df: DataFrame, *keys: str) -> GroupedData:
        """Join each row to the used parts that contain its `place`, then group by `part` and `keys`."""
        return df.join(self._members, "place").groupBy("part", *keys)


def nearest(df: DataFrame, other_df: DataFrame, tolerance_km: float) -> DataFrame:
    """Join each distinct `point` to its nearest `other_point` at any distance, adding distance_km.

    Matches within `tolerance_km` of the minimum distance are also returned. The search runs from coarse to fine
    cubes and prunes those that cannot improve on the best distance so far, so a remote point is never
    compared with every point in a dense cluster.
    """
    scratch = ScratchFolder(df.sparkSession)
    point_window = "OVER (PARTITION BY point)"
    parent_sizes_km = (2 * EARTH_RADIUS_KM, *_SEARCH_CUBE_SIZES_KM)
    levels_sql = ", ".join(
        f"{level}, {cube('other_point', parent_sizes_km[level])}, {cube('other_point', side_km)}"
        for level, side_km in enumerate(_SEARCH_CUBE_SIZES_KM)
    )
    memberships = other_df.selectExpr(
        "other_point",
        f"stack({len(_SEARCH_CUBE_SIZES_KM)}, {levels_sql}) AS (level, _cube, part)",
    )
    boxes = scratch.keep(
        _compute_bounding_boxes(memberships, ["level", "_cube", "part"], "other_point")
    )
    can_broadcast = is_broadcastable(boxes)

    def expand_cubes(cubes: DataFrame, children: DataFrame) -> DataFrame:
        if can_broadcast:
            return cubes.join(F.broadcast(children), "_cube")
        return salted_join(scratch.keep(cubes), children, ["_cube"], "point", "inner")

    candidates = _explode_nearby_cubes(
        df.select("point").distinct(), 2 * EARTH_RADIUS_KM, parent_sizes_km[0]
    )
    for level in range(len(_SEARCH_CUBE_SIZES_KM)):
        candidates = (
            expand_cubes(candidates, boxes.filter(f"level = {level}"))
            .select(
                "point",
                "part",
                *alias_exprs(
                    gap=min_box_distance_km("point", "low", "high"),
                    seen=chord_km("point", "member"),
                ),
            )
            .select("*", *alias_exprs(best=f"min(seen) {point_window}"))
            .filter(f"gap <= best + {tolerance_km + _TOLERANCE_KM}")
            .selectExpr("point", "part AS _cube")
        )
    indexed_points = other_df.select(
        "*", *alias_exprs(_cube=cube("other_point", _SEARCH_CUBE_SIZES_KM[-1]))
    )
    return (
        join_dimension(candidates, indexed_points, ["_cube"], "point", "inner")
        .select("*", *alias_exprs(distance_km=distance_km("point", "other_point")))
        .select("*", *alias_exprs(best=f"min(distance_km) {point_window}"))
        .filter(f"distance_km <= best + {tolerance_km}")
        .drop("_cube", "best")
    )


def connectivity_cube_id(position: str, radius_km: float, room: int = 1) -> str:
    """Return SQL for the ID of a cube whose points are all mutually within the radius. ID * `room` fits in a bigint."""
    return _parent_cube_id(cube(position, radius_km / 2), radius_km / 2, room=room)


def find_adjacent_nodes(
    points: DataFrame, radius_km: float, longest_step: int = 0
) -> DataFrame:
    """Return (node, other, age) for each pair of nodes with points within the radius; `other` is `age` steps older.

    `points` has (node, step, point) rows, where a node is the points of one `connectivity_cube_id` at one time step.
    One representative point per node resolves most edges. For unresolved pairs, one node's points are tested against
    the bounding boxes of the other's sub-cubes. Only sub-cubes that remain unresolved are compared point by point.
    """
    scratch = ScratchFolder(points.sparkSession)
    subcube_cols = alias_exprs(part=cube("point", radius_km / 2 / _PARTS_PER_SIDE))
    points = scratch.keep(
        points.select("node", "step", "point", *subcube_cols).distinct()
    )
    boxes = scratch.keep(_compute_bounding_boxes(points, ["node", "step"], "point"))
    lagged_boxes = boxes.selectExpr(
        "node AS other",
        "member AS other_point",
        "low",
        "high",
        f"posexplode(sequence(step, step + {longest_step})) AS (age, step)",
    )
    candidates = within(
        boxes.selectExpr("node", "step", "member AS point"),
        lagged_boxes,
        3 * radius_km,
        ["step"],
    )
    candidates = scratch.keep(candidates.filter("age > 0 OR node < other"))

    edge_cols = ["node", "other", "age"]
    box_intersects = (
        f"{min_box_distance_km('point', 'low', 'high')} <= {radius_km + _TOLERANCE_KM}"
    )
    unresolved = candidates.filter(f"distance_km > {radius_km}").select(
        *edge_cols, "low", "high"
    )
    candidate_points = join_dimension(
        points.select("node", "point"), unresolved, ["node"], "point", "inner"
    ).filter(box_intersects)
    other_boxes = _compute_bounding_boxes(
        points.withColumnRenamed("node", "other"), ["other", "part"], "point"
    )
    point_box_pairs = scratch.keep(
        join_dimension(
            candidate_points.select(*edge_cols, "point"),
            other_boxes,
            ["other"],
            "point",
            "inner",
        )
        .filter(box_intersects)
        .select(
            *edge_cols,
            "point",
            "part",
            *alias_exprs(proven=f"{distance_km('point', 'member')} <= {radius_km}"),
        )
    )
    confirmed_edges = point_box_pairs.filter("proven").select(*edge_cols).distinct()
    other_points = points.selectExpr("node AS other", "part", "point AS other_point")
    point_pairs = join_dimension(
        point_box_pairs.join(confirmed_edges, edge_cols, "left_anti"),
        other_points,
        ["other", "part"],
        "point",
        "inner",
    )
    return (
        candidates.filter(f"distance_km <= {radius_km}")
        .select(*edge_cols)
        .union(confirmed_edges)
        .union(
            point_pairs.filter(f"{distance_km('point', 'other_point')} <= {radius_km}")
            .select(*edge_cols)
            .distinct()
        )
    )


def with_proximity_clusters(df: DataFrame, radius_km: float) -> DataFrame:
    """Add `chain_group`, a single-linkage cluster ID shared by points connected by hops of at most `radius_km`."""
    nodes = df.select("*", *alias_exprs(node=connectivity_cube_id("point", radius_km)))
    edges = find_adjacent_nodes(
        nodes.selectExpr("node", "0 AS step", "point"), radius_km
    ).drop("age")
    return join_dimension(
        nodes, connected_components(edges), ["node"], ", ".join(df.columns)
    ).selectExpr(*df.columns, "coalesce(component, node) AS chain_group")


def _find_candidate_pairs(
    df: DataFrame, other_df: DataFrame, radius_km: Km, side_km: Km, keys: Sequence[str]
) -> DataFrame:
    """Join each row to the `other_df` rows in the cubes covering its search radius, adding distance_km."""
    indexed_points = other_df.select(
        "*", *alias_exprs(_cube=cube("other_point", side_km))
    )
    return (
        join_dimension(
            _explode_nearby_cubes(df, radius_km, side_km),
            indexed_points,
            ["_cube", *keys],
            "point",
            "inner",
        )
        .select("*", *alias_exprs(distance_km=distance_km("point", "other_point")))
        .drop("_cube")
    )


def _compute_bounding_boxes(
    df: DataFrame, keys: Sequence[str], point_col: str
) -> DataFrame:
    """Return each group's bounding box corners, `low` and `high`, and a representative point, `member`."""

    def aggregate_per_axis(agg_template: str) -> str:
        return (
            "struct("
            + ", ".join(
                f"{agg_template.format(f'{point_col}.{axis}')} AS {axis}"
                for axis in AXES
            )
            + ")"
        )

    return df.groupBy(*keys).agg(
        *alias_exprs(
            low=aggregate_per_axis("min({})"),
            high=aggregate_per_axis("max({})"),
            member=f"min({point_col})",
        )
    )


def _explode_nearby_cubes(df: DataFrame, radius_km: Km, side_km: Km) -> DataFrame:
    """Explode each row into one row per `_cube` within `radius_km` of its point on every axis."""
    columns = df.columns
    for axis in AXES:
        first, last = (
            f"floor((point.{axis} {sign} {radius_km}) / {side_km})" for sign in "-+"
        )
        df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS _{axis}")
    return df.selectExpr(*columns, "struct(_x AS x, _y AS y, _z AS z) AS _cube")


def _parent_cube_id(
    child_cube: str, side_km: float, levels_up: int = 0, room: int = 1
) -> str:
    """Return SQL for the bigint ID of the cube of size `side_km` that is `levels_up` octree levels above `child_cube`."""
    cubes_per_axis = int(2 * EARTH_RADIUS_KM / side_km) + 3
    if room * cubes_per_axis**3 >= 2**63:
        raise ValueError(f"cubes of {side_km} km are too small to be numbered")
    terms = (
        f"shiftright({child_cube}.{axis}, {levels_up}) * {cubes_per_axis**power}"
        for power, axis in enumerate(AXES)
    )
    return f"({' + '.join(terms)})"
