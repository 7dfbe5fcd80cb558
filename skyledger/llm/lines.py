"""Line deduplication based on per-site frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.columns import alias_exprs
from skyledger.llm.frames import unwrap_rows, wrap_rows
from skyledger.llm.sites import site_key, with_page_totals, with_recurring_parts

_LINES = r"split(coalesce(text, ''), '\n')"
_TRIMMED_LINE = r"btrim(line, ' \t\r\u000B\u000C')"


def drop_boilerplate_lines(
    docs: DataFrame,
    host: str = "source",
    ratio: float = 0.02,
    min_pages: int = 5,
    with_counts: bool = True,
) -> DataFrame:
    """Drop lines that appear on more than `ratio` of their host's pages and on at least `min_pages` of them.

    `host` is a column or SQL expression, such as `host_of("url")`. Lines are split on line feeds and compared
    after trimming whitespace. `text` is replaced; `with_counts` adds `n_lines` and `n_dropped_lines`.

    Every row counts as a page, including duplicate and empty rows, and a line counts once per page. Blank lines
    are preserved. Pages with a null host belong to no site and keep all lines. Null text stays null and, like
    empty text, has zero lines. Pages containing only boilerplate are kept with empty text. Document ids are
    not used.
    """
    site_cols = alias_exprs(site=site_key(host))
    pages_df = docs.select(*site_cols, "text").filter("site IS NOT NULL")
    hashes_expr = f"transform(filter({_LINES}, line -> {_TRIMMED_LINE} <> ''), line -> xxhash64({_TRIMMED_LINE}))"
    line_freqs_df = (
        pages_df.selectExpr("site", f"explode(array_distinct({hashes_expr})) AS part")
        .groupBy("site", "part")
        .agg(*alias_exprs(n_pages="count(*)"))
        .filter(f"n_pages >= {min_pages}")
    )
    page_totals_df = pages_df.groupBy("site").agg(*alias_exprs(site_pages="count(*)"))
    boilerplate_df = with_page_totals(line_freqs_df, page_totals_df).filter(
        f"n_pages / site_pages > {ratio}D"
    )

    lines_df = with_recurring_parts(
        wrap_rows(docs, *site_cols), boilerplate_df, "to_json(row)"
    ).selectExpr(
        "row",
        "recurring",
        r"if(row.text <> '', split(row.text, '\n'), array()) AS lines",
    )
    filter_expr = f"filter(lines, line -> NOT {_sorted_contains('recurring', f'xxhash64({_TRIMMED_LINE})')})"
    count_exprs = {
        "n_lines": "bigint(n_lines)",
        "n_dropped_lines": "bigint(n_lines - size(kept))",
    }
    return unwrap_rows(
        lines_df.selectExpr("row", "size(lines) AS n_lines", f"{filter_expr} AS kept"),
        text=r"if(isnull(row.text), NULL, array_join(kept, '\n'))",
        **(count_exprs if with_counts else {}),
    )


def _sorted_contains(array_expr: str, target_expr: str) -> str:
    """Build a SQL expression that tests membership in a sorted array using binary search.

    `array_contains` would take quadratic time on a site with very long, similar pages.
    """
    powers = f"sequence(int(log2(size({array_expr}) + 1)), 0, -1)"
    step = f"(at, power) -> at + if(get({array_expr}, at + shiftleft(1, power)) <= sought, shiftleft(1, power), 0)"
    return f"exists(array({target_expr}), sought -> get({array_expr}, aggregate({powers}, 0, {step})) <=> sought)"
