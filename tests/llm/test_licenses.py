"""Licence scans. The files are made up for the tests."""

import re
from random import Random

import pytest

from skyledger.llm import queries
from skyledger.llm.license_notices import STATEMENTS, Notice
from skyledger.llm.licenses import scan_licenses
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    generate_text,
    get_smallest_sample_dir,
)
from tests.support import connect_duckdb

PHRASES = {
    "cc-by": b"cc by",
    "gpl": b"general public license",
    "reserved": b"all rights reserved",
}


def reference_base_metrics(text: str | None) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_query_matches_brute_force(spark, tmp_path):
    rng = Random(8)
    fragments = [
        "cc",
        "CC-",
        "by",
        "BY_",
        "all",
        "Rights",
        "reserved.",
        "general\npublic",
        "License",
        "é",
        "ÉCC",
    ]
    texts = [
        None,
        "",
        "--",
        f"{generate_text(rng, 40_000)} All rights reserved",
        "cc by " * 500,
        "cc by",
        "by cc",
    ]
    texts += [" ".join(rng.choices(fragments, k=60)) for _ in range(100)]
    rows = [*enumerate(texts, 1000), (None, "cc by"), (None, "cc by")]
    rows += (
        connect_duckdb(get_smallest_sample_dir())
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    findings = queries.license_findings(spark, str(tmp_path)).collect()
    assert sort_rows(row[:6] for row in findings) == sort_rows(
        (doc_id, *reference_base_metrics(text)) for doc_id, text in rows
    )
    for row in findings:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.5 <= row.score <= 1 if row.labels else row.score == 0


def test_distinguishes_notices_by_key_phrases(spark):
    rng = Random(1)
    cases = {
        f"{generate_text(rng, 20)} {notice.text} {generate_text(rng, 20)}": {
            notice.label
        }
        for notice in STATEMENTS
    }
    cases |= {
        "# Licensed to you under the Apache License,\n# Version 2.0": {"apache-2.0"},
        "Published under the MIT license": {"mit"},
        "Licensed under the Apache License, Version 1.1": set(),
        "Version 2.0 of the server has an Apache module, and its license is under review": set(),
        "Released mit Freude under the license": set(),
    }
    docs_df = make_documents_df(
        spark,
        enumerate(
            [*cases, *(f"the {generate_text(rng, 9)} under" for _ in range(100))]
        ),
    )
    scanned_df = scan_licenses(
        docs_df.selectExpr("*", "'replaced' AS licenses"), STATEMENTS
    )
    assert scanned_df.columns == [*docs_df.columns, "licenses", "n_words"]
    labels_by_text = {
        row.text: {match.label for match in row.licenses}
        for row in scanned_df.collect()
    }
    assert {text: labels_by_text[text] for text in cases} == cases


def test_rejects_notice_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(
            make_documents_df(spark, []), [Notice("vague", "some terms apply")]
        )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
