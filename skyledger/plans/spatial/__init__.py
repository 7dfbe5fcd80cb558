"""Plans for spatial analysis across neighbouring cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.tables import DataFolder
from skyledger.spatial import places, rain_areas, rain_tracks, temperatures


def nearest_city_for_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest known city for each valid site.

    This replaces an external geocoding service. Use `distance_km` to identify sites that are far from any city.
    """
    data = DataFolder(spark, data_dir)
    return places.find_nearest_cities(data.sites(), data.cities())


def merge_nearby_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group city ids that refer to the same place and choose a canonical id for each group.

    The API sometimes uses several ids for one place. Groups are the connected components formed by linking cities
    at most 3 km apart.
    """
    return places.merge_cities(DataFolder(spark, data_dir).cities())


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily temperature with nearby cities to detect sensor drift.

    Drifting values look plausible in isolation. A day is flagged if its median differs by more than three degrees
    from that of at least three cities within 50 km.
    """
    data = DataFolder(spark, data_dir)
    return temperatures.compare_with_neighbours(data.lake(), data.cities())


def daily_temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily temperatures onto a quarter-degree grid.

    Maps need regularly spaced values. Each grid point is a distance-weighted mean of the cities within 50 km.
    Points with no city in range are omitted.
    """
    data = DataFolder(spark, data_dir)
    return temperatures.interpolate_daily_grid(data.aggregates(), data.cities())


def neighbour_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature correlation between pairs of nearby cities.

    In a highly correlated pair, one city can be a proxy for the other or be dropped from polling. Pairs must be
    within 100 km and have at least thirty days of overlapping data.
    """
    data = DataFolder(spark, data_dir)
    return temperatures.compute_neighbour_correlation(data.aggregates(), data.cities())


def fill_missing_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily temperatures from neighbouring cities.

    Long-term statistics need complete series. A higher `fill_round` means an estimate is further removed from
    observed data.
    """
    data = DataFolder(spark, data_dir)
    return temperatures.fill_missing_days(data.aggregates(), data.cities())


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected rain systems, with their extent and duration.

    A single front can span many cities and hours. Hourly rain observations within 50 km and one hour of each other
    are linked so that each system is counted once.
    """
    data = DataFolder(spark, data_dir)
    return rain_areas.find_rain_systems(data.lake(), data.cities())


def track_rain_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rain cells by hour, with their heading, speed and arrival times at cities in their path.

    Provides a short-range warning by estimating when rain will reach each dry city in a cell's path.
    """
    data = DataFolder(spark, data_dir)
    return rain_tracks.track_rain(data.lake(), data.cities())
