"""Cluster rainy hours in nearby cities into connected weather systems.

A cell is a (city, hour) pair with rain. Cells in the same hour and spatial cube are all mutually adjacent, so they
are collapsed into one graph node. This keeps node degree low regardless of how many cities a cube contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import HOUR, period_index
from skyledger.functions.columns import alias_exprs
from skyledger.lake.readings import values
from skyledger.operators.components import connected_components
from skyledger.operators.proximity import connectivity_cube_id, find_adjacent_nodes
from skyledger.operators.skew import join_dimension
from skyledger.schemas import OBSERVATION_KEY
from skyledger.scratch import materialize
from skyledger.spatial.places import NEIGHBOUR_RADIUS_KM, get_city_locations

# Exceeds the number of hours in years 1 to 9999.
_HOUR_KEY_RANGE = 2**27


def compute_hourly_peaks(lake: DataFrame) -> DataFrame:
    """Return the maximum non-null rain_1h_mm per city and `hour` (hours since the epoch)."""
    return (
        values(lake, OBSERVATION_KEY, "rain_1h_mm")
        .filter("rain_1h_mm IS NOT NULL")
        .groupBy("city_id", *alias_exprs(hour=period_index("observed_at", HOUR)))
        .agg(*alias_exprs(peak_rain_1h="max(rain_1h_mm)"))
    )


def build_rain_cells(
    wet_hours: DataFrame, cities: DataFrame, radius_km: float
) -> DataFrame:
    """Materialize the wet hours of known cities with `place`, `point` and `node` columns."""
    node_id_expr = f"{connectivity_cube_id('point', radius_km, _HOUR_KEY_RANGE)} * {_HOUR_KEY_RANGE} + hour"
    return materialize(
        wet_hours.join(get_city_locations(cities).drop("city_name"), "city_id").select(
            "*", *alias_exprs(node=node_id_expr)
        )
    )


def build_cell_edges(cells: DataFrame, radius_km: float) -> DataFrame:
    """Return (node, other, age) edges to nearby nodes in the same hour (age 0) and the previous hour (age 1)."""
    return find_adjacent_nodes(
        cells.selectExpr("node", "hour AS step", "point"), radius_km, longest_step=1
    )


def with_group_id(cells: DataFrame, edges: DataFrame, output_column: str) -> DataFrame:
    """Add each cell's connected component ID under `edges` as `output_column`."""
    components = materialize(connected_components(edges.select("node", "other")))
    return join_dimension(cells, components, ["node"], "city_id").selectExpr(
        *cells.columns, f"coalesce(component, node) AS {output_column}"
    )


def find_rain_systems(
    lake: DataFrame, cities: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Return one row per component of rain cells, connecting cells within the radius in the same or adjacent hours."""
    cells = build_rain_cells(
        compute_hourly_peaks(lake.filter("rain_1h_mm > 0")), cities, radius_km
    )
    return (
        with_group_id(cells, build_cell_edges(cells, radius_km), "system")
        .groupBy("system", "city_id")
        .agg(
            *alias_exprs(
                first="min(hour)",
                last="max(hour)",
                cells="count(*)",
                peak="max(peak_rain_1h)",
            )
        )
        .groupBy("system")
        .agg(
            *alias_exprs(
                first_hour=f"timestamp_seconds(min(first) * {HOUR})",
                origin_city_id="min(struct(first, city_id)).city_id",
                last_hour=f"timestamp_seconds(max(last) * {HOUR})",
                cell_count="sum(cells)",
                city_count="count(*)",
                peak_rain_1h="max(peak)",
            )
        )
        .drop("system")
    )
