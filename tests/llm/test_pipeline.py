"""Stage-by-stage tests of the corpus pipeline, with one type of defect injected for each stage."""

from random import Random

import pytest

import corpus_pipeline
from skyledger.llm.frames import materialize
from tests.llm.corpora import make_documents_df, sort_rows, generate_text

BANNER = "Accept all cookies"


@pytest.fixture
def item(spark, tmp_path) -> str:
    text = generate_text(Random(1), 25)
    spark.createDataFrame([(1, text)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return text


def test_each_stage_removes_its_defect_and_preserves_clean_documents(
    spark, tmp_path, item
):
    rng = Random(2)
    clean = [(doc_id, generate_text(rng, 100)) for doc_id in [None, *range(20)]] + [
        (20, generate_text(rng, 20_000))
    ]
    low_quality = [
        (30, None),
        (31, ""),
        (32, "again and again and " * 30),
        (33, generate_text(rng, 100).replace(" ", " ### ")),
    ]
    duplicates = [(40, clean[3][1].replace(" ", "  ")), clean[5]]
    contaminated = (50, f"{generate_text(rng, 80)} {item}")
    rows = [
        (doc_id, text and f"{BANNER}\n{text}", None, "web")
        for doc_id, text in [*clean, *low_quality, *duplicates, contaminated]
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "'extra' AS n_lines"
    )

    expected_by_stage = [
        [
            (doc_id, f"{BANNER}\n{text}")
            for doc_id, text in [*clean, *duplicates, contaminated]
        ],
        [*clean, *duplicates, contaminated],
        [*clean, contaminated],
        clean,
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        result_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes, name
        actual = result_df.select("doc_id", "text", "n_chars", "n_lines").collect()
        assert sort_rows(actual) == sort_rows(
            (doc_id, text, len(text), "extra") for doc_id, text in expected
        ), name
        docs_df = result_df
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert {piece.doc_id for piece in pieces_df.collect()} == {
        doc_id for doc_id, _ in clean
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path, item):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
