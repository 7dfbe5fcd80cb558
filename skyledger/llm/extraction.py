"""Extract the main text of web pages by detecting and removing each site's template."""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_exprs
from skyledger.llm.frames import materialize, unwrap_rows, wrap_rows
from skyledger.llm.markup import Block, Page
from skyledger.llm.sites import (
    host_of,
    site_key,
    with_page_totals,
    with_recurring_parts,
)

_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count (`pages`) and fraction (`share`) of a host's pages on which a template subtree must appear."""

    pages: int
    share: float

    def holds(self) -> str:
        """Return the threshold as a SQL predicate on a subtree's page counts."""
        return f"n_pages >= {self.pages} AND n_pages / site_pages >= {self.share}D"


def extract_main_text(
    pages: DataFrame,
    layout: TemplateThreshold = TemplateThreshold(3, 0.05),
    content: TemplateThreshold = TemplateThreshold(5, 0.8),
) -> DataFrame:
    """Add the main `text` and `n_template_blocks` (template blocks removed) to pages with `url` and `html`.

    Each block element's subtree is hashed and counted per host, and recurring subtrees are removed. Articles on
    one site may quote the same passage, so prose and anything inside an article must meet the stricter `content`
    threshold. Boilerplate that varies between pages, such as ads and comments, cannot be detected by frequency and
    is identified by its markup. If a page has an article element, only the article is extracted, unless it is just
    a teaser next to a longer main text.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a blank
    line. Pages with the same text count once, so duplicate pages and rows are not mistaken for a template. Null
    html is treated as empty. Pages whose URL is null or has no host have no template. Id columns are not used.
    """

    @F.arrow_udf("struct<wording: bigint, parts: array<bigint>>")
    def fingerprint_pages(htmls: pa.Array) -> pa.Array:
        fingerprints = (_fingerprint_page(Page(html.as_py())) for html in htmls)
        return pa.array(
            fingerprints,
            pa.struct({"wording": pa.int64(), "parts": pa.list_(pa.int64())}),
        )

    @F.arrow_udf("struct<text: string, n_template_blocks: bigint>")
    def extract_texts(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        texts = (
            _extract_page_text(
                page := Page(html.as_py()),
                _classify_elements(page),
                set(template.values.to_numpy().tolist()),
            )
            for html, template in zip(htmls, templates)
        )
        return pa.array(
            texts, pa.struct({"text": pa.string(), "n_template_blocks": pa.int64()})
        )

    site_cols = alias_exprs(site=site_key(host_of("url")))
    valid_html_expr = "make_valid_utf8(coalesce({}, ''))"
    pages_with_host = pages.select(
        *site_cols, F.expr(valid_html_expr.format("html")).alias("html")
    ).filter("isnotnull(site)")
    fingerprints = materialize(
        pages_with_host.select(
            "site", fingerprint_pages("html").alias("outline")
        ).select("site", "outline.*")
    )
    site_totals = fingerprints.groupBy("site").agg(
        *alias_exprs(site_pages="count(DISTINCT wording)")
    )
    subtree_counts = (
        fingerprints.selectExpr("site", "wording", "explode(parts) AS part")
        .groupBy("site", "part")
        .agg(*alias_exprs(n_pages="count(DISTINCT wording)"))
        .filter(f"n_pages >= {min(layout.pages, content.pages)}")
    )
    templates = with_page_totals(subtree_counts, site_totals).filter(
        f"if(part < 0, {content.holds()}, {layout.holds()})"
    )

    joined = with_recurring_parts(
        wrap_rows(pages, *site_cols), templates, "row.url, row.html"
    )
    return unwrap_rows(
        joined.select(
            "row",
            extract_texts(
                F.expr(valid_html_expr.format("row.html")), "recurring"
            ).alias("main"),
        ),
        text="main.text",
        n_template_blocks="main.n_template_blocks",
    )


class _ElementRole(NamedTuple):
    """An element's role in its page. `part` is its subtree key for counting, negative if it looks like content."""

    part: int
    furniture: bool
    in_article: bool
    in_main: bool


def _classify_elements(page: Page) -> list[_ElementRole]:
    root = page.elements[0]
    roles = [_ElementRole(~root.digest, False, False, False)]
    for element in page.elements[1:]:
        parent_role = roles[element.parent]
        in_article = parent_role.in_article or element.tag == "article"
        in_main = parent_role.in_main or element.tag == "main"
        has_most_text = 2 * element.n_chars > root.n_chars
        # Wrappers like class="with-sidebar" and headers containing the article title are not boilerplate.
        is_essential = (
            element.holds_main
            or element.holds_title
            and (in_article or in_main or has_most_text)
        )
        looks_like_content = (
            in_article or is_essential or has_most_text or element.tag in _PROSE_TAGS
        )
        subtree_key = ~element.digest if looks_like_content else element.digest
        roles.append(
            _ElementRole(
                subtree_key,
                parent_role.furniture or element.furniture and not is_essential,
                in_article,
                in_main,
            )
        )
    return roles


def _fingerprint_page(page: Page) -> tuple[int, list[int]]:
    """Return a hash of the page's text before template removal, and the page's subtree keys."""
    roles = _classify_elements(page)
    text_hash = (
        xxhash.xxh64_intdigest(_extract_page_text(page, roles, ())[0].encode()) >> 1
    )
    return text_hash, list(
        {role.part for role, element in zip(roles, page.elements) if element.n_chars}
    )


def _extract_page_text(
    page: Page, roles: list[_ElementRole], template_keys: Container[int]
) -> tuple[str, int]:
    in_template = [False]
    for element, role in zip(page.elements[1:], roles[1:]):
        in_template.append(in_template[element.parent] or role.part in template_keys)
    non_template_blocks = [
        block for block in page.blocks if not in_template[block.element]
    ]

    blocks = [
        (block, roles[block.element])
        for block in non_template_blocks
        if not roles[block.element].furniture
    ]
    if _has_reliable_article_tags(page, blocks):
        is_title = [element.tag == "h1" for element in page.elements]
        content_blocks = [
            block
            for block, role in blocks
            if role.in_article or role.in_main and is_title[block.element]
        ]
    else:
        has_main = any(role.in_main for _, role in blocks)
        content_blocks = [
            block
            for block, role in blocks
            if role.in_main == has_main and not block.mostly_links
        ]
    return "\n\n".join(block.text for block in content_blocks), len(page.blocks) - len(
        non_template_blocks
    )


def _has_reliable_article_tags(
    page: Page, blocks: list[tuple[Block, _ElementRole]]
) -> bool:
    """Check whether the article elements contain the page title or more text than the rest of the main element."""
    article_blocks = [block for block, role in blocks if role.in_article]
    other_main_blocks = [
        block
        for block, role in blocks
        if role.in_main and not role.in_article and not block.mostly_links
    ]

    def is_title(block: Block) -> bool:
        return page.elements[block.element].tag == "h1"

    def count_body_chars(text_blocks: list[Block]) -> int:
        return sum(len(block.text) for block in text_blocks if not is_title(block))

    return any(map(is_title, article_blocks)) or count_body_chars(
        article_blocks
    ) > count_body_chars(other_main_blocks)
