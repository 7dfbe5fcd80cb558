"""Tests for substring and suffix-array deduplication against a brute-force reference."""

import hashlib
import math
from importlib.resources import files
from itertools import groupby
from random import Random

import pytest

from skyledger.llm import queries
from skyledger.llm.substrings import remove_repeated_substrings
from skyledger.llm.suffixes import remove_repeated_bytes
from tests.llm.corpora import (
    Document,
    make_documents_df,
    replace_random_words,
    sort_rows,
    generate_text,
    get_smallest_sample_dir,
)
from tests.support import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def corpus() -> list[Document]:
    rng = Random(7)
    common_text = generate_text(rng, 120)
    passage = generate_text(rng, 55)
    long_text = generate_text(rng, 40_000)
    text_13_words = generate_text(rng, 13)
    text_12_words = generate_text(rng, 12)
    texts = [
        None,
        "",
        " \t\n",
        "short",
        "short",
        text_13_words,
        text_12_words,
        f"{text_12_words} end",
        f"one {text_13_words}\n two",
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 3),
        common_text.replace(" ", "\n\t"),
        common_text.upper(),
        f"{passage} {passage}",
    ]
    texts += [
        "la " * 400,
        "la " * 20,
        "é" * 150,
        "z" * 100,
        "q" * 101,
        "\0" * 230,
        "ab" * 49,
        "ab" * 50,
    ]
    texts += [common_text] * 25 + [
        replace_random_words(rng, common_text, 2) for _ in range(40)
    ]
    texts += [
        f"{generate_text(rng, 20)} {passage} {rng.choice([text_13_words, generate_text(rng, 30)])}"
        for _ in range(30)
    ]
    # Each text is below the minimum match length, and matches must not cross document boundaries.
    boundary_rows = [(900, "k" * 60), (901, "k" * 60), (902, "k" * 99)]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    return [
        *rows,
        *boundary_rows,
        (None, passage),
        (None, None),
        (-500, common_text),
        (-500, common_text),
    ]


def flags_to_spans(flags: list[bool]) -> list[tuple[int, int]]:
    runs = [
        [pos for pos, _ in run]
        for flag, run in groupby(enumerate(flags), key=lambda pair: pair[1])
        if flag
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def reference_repeated_spans(
    corpus: list[Document], tokenize, window_size: int, within_document: bool
) -> list[tuple]:
    """Return each document's ID, token count, removed token count, maximal repeated spans and remaining tokens."""
    tokenized = [
        (math.inf if doc_id is None else doc_id, tokenize((text or "").encode()))
        for doc_id, text in corpus
    ]
    first_occurrence = {}
    for rank, tokens in sorted(tokenized):
        for pos in range(len(tokens) - window_size + 1):
            first_occurrence.setdefault(
                tokens[pos : pos + window_size], (rank, pos * within_document)
            )
    results = []
    for (doc_id, _), (rank, tokens) in zip(corpus, tokenized):
        flags = [False] * len(tokens)
        for pos in range(len(tokens) - window_size + 1):
            if first_occurrence[tokens[pos : pos + window_size]] < (
                rank,
                pos * within_document,
            ):
                flags[pos : pos + window_size] = [True] * window_size
        remaining = [token for token, flag in zip(tokens, flags) if not flag]
        results.append(
            (doc_id, len(tokens), sum(flags), flags_to_spans(flags), remaining)
        )
    return sort_rows(results)


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"broadcast_bytes": 3000, "shard_bytes": 4000},
        {"broadcast_bytes": 0, "min_words": 3, "anchor_words": 1},
    ],
    ids=["broadcast", "crowded shards", "short windows"],
)
def test_removes_substrings_repeated_from_earlier_documents(spark, corpus, settings):
    docs_df = make_documents_df(spark, corpus)
    result_df = remove_repeated_substrings(docs_df, **settings)
    assert result_df.columns == [*docs_df.columns, "n_words", "n_removed", "removed"]
    rows = result_df.collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            list(map(tuple, row.removed)),
            (row.text or "").encode().split(),
        )
        for row in rows
    ]
    assert sort_rows(actual) == reference_repeated_spans(
        corpus, lambda text: tuple(text.split()), settings.get("min_words", 13), False
    )
    assert {(row.doc_id, row.text) for row in rows if not row.n_removed} <= set(corpus)
    assert {row["a.b"] for row in rows} == {row.start for row in rows} == {"extra"}


@pytest.mark.parametrize(
    "settings",
    [{}, {"shard_bytes": 4000}, {"min_bytes": 20, "anchor_bytes": 5}],
    ids=str,
)
def test_removes_repeated_bytes_after_first_occurrence(spark, corpus, settings):
    rows = remove_repeated_bytes(make_documents_df(spark, corpus), **settings).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.removed)),
            list(row.kept),
        )
        for row in rows
    ]
    assert sort_rows(actual) == reference_repeated_spans(
        corpus, bytes, settings.get("min_bytes", 100), True
    )
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(corpus)


def test_documents_with_same_id_are_processed_separately(spark):
    rng = Random(1)
    first_text = generate_text(rng, 30)
    shared_text = generate_text(rng, 30)
    docs_df = make_documents_df(
        spark,
        [(1, first_text), (2, f"{first_text} {shared_text}"), (2, f"{shared_text}!")],
    )
    assert sort_rows(
        remove_repeated_substrings(docs_df).select("doc_id", "text").collect()
    ) == [
        (1, first_text),
        (2, shared_text),
        (2, f"{shared_text}!"),
    ]
    n_removed = remove_repeated_bytes(docs_df).groupBy().sum("n_removed").first()[0]
    assert n_removed == len(f"{first_text}{shared_text}".encode())


@pytest.mark.parametrize(
    "operator", [remove_repeated_substrings, remove_repeated_bytes]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert (
        operator(make_documents_df(spark, [])).select("doc_id", "n_removed").collect()
        == []
    )


def test_substring_query_matches_reference_sql(spark):
    reference_sql = (
        files("skyledger.llm").joinpath("repeated_substrings.sql").read_text()
    )
    expected = (
        connect_duckdb(get_smallest_sample_dir()).sql(reference_sql).to_arrow_table()
    )
    assert_same_rows(
        queries.repeated_substrings(spark, get_smallest_sample_dir()).toArrow(),
        expected,
    )


def test_byte_query_matches_brute_force(spark):
    sample = (
        connect_duckdb(get_smallest_sample_dir())
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(bytes(remaining)).hexdigest(),
        )
        for doc_id, n_bytes, n_removed, spans, remaining in reference_repeated_spans(
            sample, bytes, 100, True
        )
    ]
    assert (
        sort_rows(queries.repeated_bytes(spark, get_smallest_sample_dir()).collect())
        == expected
    )
