"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

from skyledger.schemas import DOCUMENT

_INTEGER_BITS = {"int": 31, "bigint": 63}


def distance_km(point1: tuple[float, float], point2: tuple[float, float]) -> float:
    """Return the haversine distance between two (latitude, longitude) points given in degrees."""
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term)))
    )


def connected_groups(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> set[frozenset[int]]:
    """Return the connected components of an undirected graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def parse_payload_fields(payload: bytes | None) -> list:
    """Return whether the payload is a single JSON object, followed by its field values in schema order."""
    try:
        parsed = json.loads(payload.decode())
    except (AttributeError, ValueError):
        parsed = None
    fields = [isinstance(parsed, dict)]
    for name, field_schema in DOCUMENT.items():
        value = _get_field(parsed, name)
        if isinstance(field_schema, list):
            fields.append(len(value) if isinstance(value, list) else None)
            field_schema, value = field_schema[0], value[0] if fields[-1] else None
        if isinstance(field_schema, dict):
            fields += [
                _coerce_or_null(_get_field(value, subfield), type_)
                for subfield, type_ in field_schema.items()
            ]
        else:
            fields.append(_coerce_or_null(value, field_schema))
    return fields


def _get_field(value: object, name: str) -> object:
    return value.get(name) if isinstance(value, dict) else None


def _coerce_or_null(value: object, type_: str) -> object:
    is_number = type(value) in (int, float) and math.isfinite(value)
    if type_ == "string":
        return str(value) if is_number or isinstance(value, str) else None
    if type_ == "double":
        return float(value) if is_number else None
    limit = 2 ** _INTEGER_BITS[type_]
    return value if type(value) is int and -limit <= value < limit else None
