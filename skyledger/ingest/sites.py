"""Parse and validate the manually maintained list of sites to poll."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.columns import alias_exprs
from skyledger.functions.text import parse_number
from skyledger.operators.skew import join_dimension

HAS_VALID_COORDINATES = "(abs(latitude) <= 90 AND abs(longitude) <= 180)"

_VALIDATION_ERROR = f"""
    CASE
        WHEN coalesce(trim(site_name), '') = '' THEN 'no_name'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'bad_number'
        WHEN NOT {HAS_VALID_COORDINATES} THEN 'out_of_range'
    END"""


def parse_sites(sites: DataFrame) -> DataFrame:
    """Deduplicate sites, adding an occurrence count and numeric coordinates (null if unparseable)."""
    return (
        sites.groupBy("site_name", "lat", "lon")
        .agg(*alias_exprs(copies="count(*)"))
        .select(
            "*",
            *alias_exprs(latitude=parse_number("lat"), longitude=parse_number("lon")),
        )
    )


def build_site_dimension(sites: DataFrame) -> DataFrame:
    """Return parsed sites with a validation status. "conflict" marks a name with multiple valid positions."""
    # Site names have unbounded length, so join on their hash, which is safe to broadcast.
    parsed_df = parse_sites(sites).select(
        "*", *alias_exprs(fault=_VALIDATION_ERROR, digest="sha2(site_name, 256)")
    )
    names_df = (
        parsed_df.filter("fault IS NULL")
        .groupBy("digest")
        .agg(
            *alias_exprs(
                ambiguous="min(latitude) < max(latitude) OR min(longitude) < max(longitude)"
            )
        )
    )
    status = "coalesce(fault, if(ambiguous, 'conflict', 'ok')) AS status"
    return join_dimension(
        parsed_df, names_df.filter("ambiguous"), ["digest"], "lat, lon"
    ).selectExpr("site_name", "lat", "lon", "latitude", "longitude", status, "copies")
