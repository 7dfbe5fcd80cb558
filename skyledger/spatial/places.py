"""Locations and proximity queries for cities and sites.

A place is a distinct coordinate pair. Neighbour searches always run on places, so multiple city ids at the same
coordinates add no cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.columns import alias_exprs
from skyledger.functions.geo import to_cartesian
from skyledger.ingest import sites as site_list
from skyledger.operators.dedup import first_per_key
from skyledger.operators.proximity import (
    Neighbourhoods,
    nearest,
    with_proximity_clusters,
    within,
)
from skyledger.operators.skew import join_dimension
from skyledger.scratch import materialize

NEIGHBOUR_RADIUS_KM = 50

# Latitude and longitude in microdegrees, packed into a single bigint key.
_PLACE_KEY = "bigint(latitude * 1000000) * 2000000000 + bigint(longitude * 1000000)"
_POINT = to_cartesian("latitude", "longitude")
_DISTANCE_TIE_TOLERANCE_KM = 1e-6


def get_city_locations(cities: DataFrame) -> DataFrame:
    """Return each city's id and name with its `place` key and Cartesian `point`."""
    return cities.select(
        "city_id", "city_name", *alias_exprs(place=_PLACE_KEY, point=_POINT)
    )


def get_distinct_places(cities: DataFrame) -> DataFrame:
    """Return the distinct (`place`, `point`) pairs."""
    return get_city_locations(cities).select("place", "point").distinct()


def build_neighbourhoods(cities: DataFrame, radius_km: float) -> Neighbourhoods:
    """Build each place's neighbourhood, for jobs that need aggregates over neighbours rather than individual pairs."""
    return Neighbourhoods(materialize(get_distinct_places(cities)), radius_km)


def find_neighbouring_places(cities: DataFrame, radius_km: float) -> DataFrame:
    """Return (place, other_place, distance_km) for pairs within the radius, including both orders and self-pairs."""
    places = get_distinct_places(cities)
    other_places = places.toDF("other_place", "other_point")
    return within(places, other_places, radius_km).select(
        "place", "other_place", "distance_km"
    )


def find_nearest_cities(sites: DataFrame, cities: DataFrame) -> DataFrame:
    """Find the nearest city for each named site with valid coordinates, breaking ties by the lowest city id."""
    valid_sites = (
        site_list.parse_sites(sites)
        .filter(f"site_name IS NOT NULL AND {site_list.HAS_VALID_COORDINATES}")
        .select("site_name", "lat", "lon", *alias_exprs(point=_POINT))
    )
    candidates = first_per_key(
        get_city_locations(cities), ["place"], "city_id"
    ).withColumnRenamed("point", "other_point")
    matches = first_per_key(
        nearest(valid_sites, materialize(candidates), _DISTANCE_TIE_TOLERANCE_KM),
        ["point"],
        "city_id",
    )
    return join_dimension(
        valid_sites, materialize(matches), ["point"], "site_name, lat, lon"
    ).select("site_name", "lat", "lon", "city_id", "city_name", "distance_km")


def merge_cities(cities: DataFrame, radius_km: float = 3) -> DataFrame:
    """Map each city to the lowest city id in its connected component, linking cities within `radius_km`."""
    members = materialize(
        with_proximity_clusters(get_city_locations(cities), radius_km).select(
            "chain_group", "city_id", "city_name"
        )
    )
    clusters = members.groupBy("chain_group").agg(
        *alias_exprs(
            canonical_id="min(city_id)",
            canonical_name="min_by(city_name, city_id)",
            group_size="count(*)",
        )
    )
    return join_dimension(members, clusters, ["chain_group"], "city_id").drop(
        "chain_group", "city_name"
    )
