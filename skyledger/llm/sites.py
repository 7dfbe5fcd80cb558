"""Helpers for joining site-level aggregates to web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_exprs
from skyledger.llm.frames import materialize
from skyledger.operators.skew import is_broadcastable, join_dimension, salted_join


def host_of(url: str) -> str:
    """Build SQL that extracts a URL's lowercase host without user info, port or leading `www.`; null if missing."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
    return f"nullif(regexp_extract(lower({url}), r'{pattern}', 1), '')"


def site_key(host: str) -> str:
    """Build SQL that hashes a hostname to a fixed-width key, preserving nulls."""
    return f"if(isnull({host}), NULL, xxhash64({host}))"


def with_page_totals(part_counts: DataFrame, site_totals: DataFrame) -> DataFrame:
    """Join counts by (site, part) to totals by site, handling skew when one site has most of the parts."""
    return join_dimension(
        materialize(part_counts), materialize(site_totals), ["site"], "part", "inner"
    )


def with_recurring_parts(
    pages: DataFrame, recurring_parts: DataFrame, salt_by: str
) -> DataFrame:
    """Add `recurring`, the sorted part hashes for each page's site, from a (site, part) table.

    The number of parts that appear on a given fraction of a site's pages is at most the average parts per page
    divided by that fraction, so the arrays do not grow with site size. They are broadcast if their total size is
    small enough. Otherwise the pages are shuffled, and those of large sites are salted by `salt_by`.
    """
    recurring_parts = materialize(recurring_parts.select("site", "part"))
    parts_by_site = recurring_parts.groupBy("site").agg(
        *alias_exprs(recurring="sort_array(collect_set(part))")
    )
    if is_broadcastable(recurring_parts):
        joined = pages.join(F.broadcast(parts_by_site), "site", "left")
    else:
        joined = salted_join(pages, parts_by_site, ["site"], salt_by)
    return joined.withColumn("recurring", F.expr("coalesce(recurring, array())"))
