"""Main-text extraction. The pages and their addresses are made up for the tests."""

import html
import re
from random import Random

import pytest

from skyledger.llm import queries
from skyledger.llm.extraction import extract_main_text
from skyledger.operators.skew import BROADCAST_ROWS_SETTING
from skyledger.session import configured
from tests.llm.corpora import sort_rows, generate_text
from tests.support import connect_duckdb

PAGE_SCHEMA = "page_id bigint, url string, html string"

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain &lt;text&gt; &#x1F327; &eacute; 1 < 2 &am": "plain <text> 🌧 é 1 < 2 &am",
    "<P>one\n  <b>tw</b>o<br>three<p>four<ul><li>five<li>six</ul>": "one two three\n\nfour\n\nfive\n\nsix",
    "<title>t</title><script>x = '</p>'</script><style>p{}</style><!-- <p>no --><p title='a>b'>yes": "yes",
    "<p>before<script>never closed <p>": "before",
    "<header><h1>Site</h1></header><nav>n</nav><aside>s</aside><p>the body text</p><form>f</form><footer>e": (
        "the body text"
    ),
    "<div class='with-sidebar'><article><header><h1>Title</h1></header><p>a <a href=x>link</a></article>rest": (
        "Title\n\na link"
    ),
    "<article><p>a<div class='adSlot'>buy</div><p>b <span hidden>c</span>d<section id=comments><p>e": "a\n\nb d",
    "<div id='cookie-notice'>ok?</div><main><p class='lead shadow'>kept<p><a href=x>Next page</a></main>out": "kept",
    "<article><h2 id='related-work' class='section-header'>Related work</h2>": "Related work",
    "<form><main><p>the whole page is a form</main></form>": "the whole page is a form",
    "<table><tr><td>a<td>b<tr><td>c</table></div></span>d": "a\n\nb\n\nc\n\nd",
    "<p>a <span class=ad><span>buy</span> now</span> b": "a b",
    "<div>a<ins class=ad><div>buy</div><div>now</div></ins><p>b <span class=ad>never closed<p>c": "a\n\nb\n\nc",
    "<p>a <video>cannot be played</video> b<script src='x.js'/><p>c": "a b\n\nc",
    "<article class='post has-comments category-advertising'><p>a": "a",
    "<main><h1>Title</h1><p>the body text<article><a href=x>teaser</a></article></main>": "Title\n\nthe body text",
    f"&#{'0' * 5000}65; &#{'9' * 5000}; &#{'0' * 5000};": "A \ufffd \ufffd",
    "<div>" * 20_000 + "deep": "deep",
    "<p>x" * 20_000: "\n\n".join("x" * 20_000),
    "<p>cut " + "<a " * 20_000: "cut",
}


def extract_page_texts(spark, pages: list[tuple]) -> list[tuple]:
    pages_df = spark.createDataFrame(pages, PAGE_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS site", "3 AS recurring", "4 AS row"
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == [*pages_df.columns, "n_template_blocks"]
    return sort_rows(extracted_df.select("page_id", "text").collect())


def test_removes_markup_and_boilerplate_from_single_pages(spark):
    pages = [
        (k, f"http://{k}.invalid/" if k % 2 else None, page)
        for k, page in enumerate(SINGLE_PAGE_CASES)
    ]
    assert extract_page_texts(spark, pages) == list(
        enumerate(SINGLE_PAGE_CASES.values())
    )


@pytest.mark.parametrize("broadcast_rows", ["1000", "-1"])
def test_removes_repeated_subtrees_only_within_same_host(spark, broadcast_rows):
    rng = Random(2)
    about_html = "<div><h3>About us</h3><p>We write.</p></div>"
    support_html = "<p>Support our work.</p>"
    quote = "A popular quote."
    bodies = [[generate_text(rng, 40), *[quote] * (k < 5)] for k in range(12)]

    def render_page(page_id: int, body: list[str]) -> str:
        return f"<div class=x{page_id}>{about_html}</div><div>{''.join(f'<p>{text}</p>' for text in body)}{support_html}</div>"

    pages = [
        (k, f"https://{'www.' * (k % 2)}site.invalid/{k}", render_page(k, body))
        for k, body in enumerate(bodies)
    ]
    expected = [(k, "\n\n".join(body)) for k, body in enumerate(bodies)]
    # This host has only one distinct page, so duplicate fetches must not make its content count as a template.
    pages += [(None, "https://other.invalid/", render_page(0, bodies[11]))] * 6
    expected += [
        (None, f"About us\n\nWe write.\n\n{bodies[11][0]}\n\nSupport our work.")
    ] * 6
    with configured(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        assert extract_page_texts(spark, pages) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_page_texts(spark, []) == []


def test_query_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<p>|<h1>", page.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = (
        connect_duckdb(sample_dir)
        .sql("SELECT page_id, url, html FROM pages")
        .fetchall()
    )
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sort_rows(
        row[:4] for row in queries.page_texts(spark, sample_dir).collect()
    ) == sort_rows(expected)
