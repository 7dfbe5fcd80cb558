"""SQL expression builders for geospatial calculations.

Positions are Earth-centred Cartesian coordinates (x, y, z) in km. This avoids special cases at the
antimeridian and the poles, and Euclidean distance increases monotonically with great-circle distance.
"""

from __future__ import annotations

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")

# A distance in km, as a number or a SQL expression.
Km = float | str


def to_cartesian(latitude: str, longitude: str) -> str:
    """Convert latitude and longitude in degrees to an (x, y, z) struct."""
    lat_rad = f"radians({latitude})"
    lon_rad = f"radians({longitude})"
    return (
        f"struct({EARTH_RADIUS_KM} * cos({lat_rad}) * cos({lon_rad}) AS x, "
        f"{EARTH_RADIUS_KM} * cos({lat_rad}) * sin({lon_rad}) AS y, "
        f"{EARTH_RADIUS_KM} * sin({lat_rad}) AS z)"
    )


def latitude_of(position: str) -> str:
    """Return the latitude of a point on or below the surface, in degrees."""
    return f"degrees(atan2({position}.z, hypot({position}.x, {position}.y)))"


def longitude_of(position: str) -> str:
    """Return the longitude of a point on or below the surface, in degrees."""
    return f"degrees(atan2({position}.y, {position}.x))"


def length(*components: str) -> str:
    """Return the Euclidean norm of a vector."""
    return (
        "sqrt(" + " + ".join(f"pow({component}, 2)" for component in components) + ")"
    )


def chord_km(point_a: str, point_b: str) -> str:
    """Return the Euclidean distance between two points, a lower bound on their great-circle distance."""
    return length(*(f"{point_a}.{axis} - {point_b}.{axis}" for axis in AXES))


def min_box_distance_km(position: str, box_min: str, box_max: str) -> str:
    """Return the Euclidean distance from a point to a bounding box, or 0 if the point is inside it."""
    return length(
        *(
            f"greatest({box_min}.{a} - {position}.{a}, {position}.{a} - {box_max}.{a}, 0)"
            for a in AXES
        )
    )


def max_box_distance_km(position: str, box_min: str, box_max: str) -> str:
    """Return the Euclidean distance from a point to the farthest corner of a bounding box."""
    return length(
        *(
            f"greatest({position}.{a} - {box_min}.{a}, {box_max}.{a} - {position}.{a})"
            for a in AXES
        )
    )


def distance_km(point_a: str, point_b: str) -> str:
    """Return the great-circle distance between two points."""
    diameter = 2 * EARTH_RADIUS_KM
    return f"({diameter} * asin(least({chord_km(point_a, point_b)} / {diameter}, 1)))"


def cube(position: str, cell_size_km: Km) -> str:
    """Return the index of the 3D grid cell that contains a point."""
    return (
        "struct("
        + ", ".join(f"floor({position}.{a} / {cell_size_km}) AS {a}" for a in AXES)
        + ")"
    )


def east_component(vector: str, position: str) -> str:
    """Return the eastward component of a vector at a position."""
    lon_rad = f"radians({longitude_of(position)})"
    return f"({vector}.y * cos({lon_rad}) - {vector}.x * sin({lon_rad}))"


def north_component(vector: str, position: str) -> str:
    """Return the northward component of a vector at a position."""
    lat_rad = f"radians({latitude_of(position)})"
    lon_rad = f"radians({longitude_of(position)})"
    radial = f"({vector}.x * cos({lon_rad}) + {vector}.y * sin({lon_rad}))"
    return f"({vector}.z * cos({lat_rad}) - {radial} * sin({lat_rad}))"


def bearing(east: str, north: str) -> str:
    """Return the compass bearing of a vector in [0, 360), rounded to six decimal places."""
    return f"round(pmod(round(degrees(atan2({east}, {north})), 6), 360), 6)"
