"""Line de-duplication by site-relative frequency. The pages and their addresses are made up for the tests."""

from importlib.resources import files

import pytest

from skyledger.llm import queries
from skyledger.llm.lines import drop_boilerplate_lines
from skyledger.llm.sites import host_of
from skyledger.operators.skew import BROADCAST_ROWS_SETTING
from skyledger.session import configured
from tests.llm.corpora import make_documents_df, sort_rows
from tests.support import assert_same_rows, connect_duckdb


@pytest.mark.parametrize("broadcast_rows", ["1000000", "-1"])
def test_drops_only_lines_above_per_host_ratio(spark, broadcast_rows):
    menu = "\n".join(f"entry {k}" for k in range(30_000))
    # Host "a" has 8 pages: "Home" appears in 3 (above the 0.25 ratio) and "tie" in 2 (not above it).
    pages = [
        (1, "Home\nfirst\n\n Home \r", "a", "first\n", 4, 2),
        (2, "tie\nHome\ntie", "a", "tie\ntie", 3, 1),
        (3, "Home", "a", "", 1, 1),
        (4, "tie\nhome\n", "a", "tie\nhome\n", 3, 0),
        (5, "\n", "a", "\n", 2, 0),
        (6, "", "a", "", 0, 0),
        (7, None, "a", None, 0, 0),
        (None, "no id", "a", "no id", 1, 0),
        *[(8, "Home", "small", "Home", 1, 0)],
        *[(9, "Home", None, "Home", 1, 0)] * 3,
        *[
            (10, f"{menu}\nown {k}", "long", f"own {k}", 30_001, 30_000)
            for k in range(2)
        ],
        *[(11, "repeated row", "twice", "", 1, 1)] * 2,
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, text, None, source) for doc_id, text, source, *_ in pages]
    )
    with configured(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        cleaned_df = drop_boilerplate_lines(docs_df, ratio=0.25, min_pages=2)
    assert cleaned_df.columns == [*docs_df.columns, "n_lines", "n_dropped_lines"]
    actual = cleaned_df.select(
        "doc_id", "text", "n_lines", "n_dropped_lines", "lines"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (page[0], *page[3:], "extra") for page in pages
    )


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "https://WWW.Site.invalid/a?b=c": "site.invalid",
        "http://user@m.site.invalid:8080#top": "m.site.invalid",
        "site.invalid/path@x": "site.invalid",
        "http://[::1]:80/": "[::1]",
        "/relative": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_hosts], "url string")
    assert dict(urls_df.selectExpr("url", host_of("url")).collect()) == expected_hosts


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = connect_duckdb(sample_dir).sql(
        files("skyledger.llm").joinpath("boilerplate_lines.sql").read_text()
    )
    actual = queries.boilerplate_lines(spark, sample_dir).toArrow()
    assert any(actual["n_dropped_lines"].to_pylist())
    assert_same_rows(actual, expected.to_arrow_table())
