"""Benchmark decontamination. The items are made up for the tests."""

import math
import re
from collections import Counter
from random import Random

import pytest

from skyledger.llm import queries
from skyledger.llm.decontamination import (
    MatchConfig,
    detect_contamination,
    decontaminate,
)
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    generate_text,
    get_smallest_sample_dir,
)
from tests.support import connect_duckdb

ITEM_SCHEMA = "item_id bigint, text string"


def shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def reference_similarities(text: str | None, items: list[tuple]) -> dict:
    """Return each item's highest weighted similarity to any item-sized window of the text, if at least 0.8."""
    unique_items = {tuple(shingles(item_text)) for _, item_text in items} - {()}
    doc_freq = Counter(
        shingle for item_shingles in unique_items for shingle in set(item_shingles)
    )
    idf = {
        shingle: math.log1p(len(unique_items) / n) / math.log1p(len(unique_items))
        for shingle, n in doc_freq.items()
    }
    doc_shingles, best_scores = shingles(text), {}
    for item_id, item_text in items:
        item_counts = Counter(shingles(item_text))
        for start in (
            range(max(len(doc_shingles) - item_counts.total(), 0) + 1)
            if item_counts.keys() & set(doc_shingles)
            else ()
        ):
            window_counts = Counter(doc_shingles[start : start + item_counts.total()])
            overlap = sum(
                idf[shingle] for shingle in (item_counts & window_counts).elements()
            )
            similarity = overlap / (
                sum(idf[shingle] for shingle in item_counts.elements())
                + (window_counts - item_counts).total()
            )
            if similarity >= 0.8:
                best_scores[item_id] = max(similarity, best_scores.get(item_id, 0))
    return best_scores


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    rng = Random(4)
    prompt = generate_text(rng, 40)
    texts = [generate_text(rng, size) for size in (5, 14, 37, 60, 150)] + [
        f"{prompt} {generate_text(rng, 4)}" for _ in range(9)
    ]
    edge_cases = [
        (2, texts[2]),
        (20, None),
        (21, ""),
        (22, "too short to tell"),
        (None, generate_text(rng, 20)),
    ]
    return [*enumerate(texts), *edge_cases]


@pytest.fixture(scope="module")
def corpus(items) -> list[tuple]:
    rng = Random(5)
    item_texts = dict(items)

    def pad_text(passage: str, words_before: int = 30) -> str:
        return f"{generate_text(rng, words_before)} {passage} {generate_text(rng, 30)}"

    texts = [pad_text(item_texts[item_id]) for item_id in (0, 1, 2, 3, 4, 5, None)]
    texts += [
        item_texts[1],
        item_texts[2].rpartition(" ")[0],
        pad_text(item_texts[3], words_before=1000),
        pad_text(item_texts[1], words_before=20_000),
    ]
    texts += [
        pad_text(item_texts[2].upper().replace(" ", "!! ")),
        pad_text(item_texts[2].replace(" ", " “")),
    ]
    texts += [
        pad_text(replace_random_words(rng, item_texts[4])),
        pad_text(f"{item_texts[1]} {item_texts[2]}"),
    ]
    # A shared prompt, an item's words reordered, or a fragment of an item must not count as contamination.
    clean_texts = [
        item_texts[5].rsplit(" ", 4)[0],
        " ".join(sorted(item_texts[3].split())),
        item_texts[3][:100],
        item_texts[22],
    ]
    texts += [None, "", *map(pad_text, clean_texts)]
    return [
        *enumerate(texts),
        (None, item_texts[1]),
        (7, item_texts[1]),
        (7, "another text"),
    ]


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(broadcast_entries=4000)],
    ids=["one part", "several parts"],
)
def test_detect_contamination_matches_brute_force(spark, corpus, items, matching):
    expected = [
        (doc_id, reference_similarities(text, items)) for doc_id, text in corpus
    ]
    assert [bool(scores) for _, scores in expected] == [True] * 15 + [False] * 6 + [
        True,
        True,
        False,
    ]
    actual = detect_contamination(
        make_documents_df(spark, corpus),
        spark.createDataFrame(items, ITEM_SCHEMA),
        matching,
    ).collect()
    assert sort_rows(
        (row.doc_id, row.contaminated, row.n_items, round(row.similarity or 0, 9))
        for row in actual
    ) == (
        sort_rows(
            (
                doc_id,
                bool(scores),
                len(scores),
                round(max(scores.values(), default=0), 9),
            )
            for doc_id, scores in expected
        )
    )
    match_by_doc = {
        row.doc_id: (row.item_id, row.distance, row.first_word) for row in actual
    }
    assert [match_by_doc[doc_id] for doc_id in (2, 6, 9, 10)] == [
        (2, 0, 30),
        (None, 0, 30),
        (3, 0, 1000),
        (1, 0, 20_000),
    ]


def test_detects_near_duplicates_at_similarity_threshold(spark):
    rng = Random(6)
    items = [
        (item_id, generate_text(rng, 13 + 9 * (item_id % 6))) for item_id in range(600)
    ]

    def replace_suffix(text: str) -> str:
        """Replace the last ninth of the shingles, giving a similarity of 0.8."""
        n_replaced = len(shingles(text)) // 9
        return " ".join(
            [*text.split()[:-n_replaced], *(f"x{k}" for k in range(n_replaced))]
        )

    docs_df = make_documents_df(
        spark, [(item_id, replace_suffix(text)) for item_id, text in items]
    )
    flagged_rows = (
        detect_contamination(docs_df, spark.createDataFrame(items, ITEM_SCHEMA))
        .filter("contaminated")
        .collect()
    )
    assert all(
        row.item_id == row.doc_id and row.similarity == pytest.approx(0.8)
        for row in flagged_rows
    )
    assert len(flagged_rows) > 0.99 * len(items)


def test_drops_only_contaminated_rows(spark, corpus, items):
    docs_df = make_documents_df(spark, corpus)
    clean_df = decontaminate(docs_df, spark.createDataFrame(items, ITEM_SCHEMA))
    assert clean_df.dtypes == docs_df.dtypes
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        [*corpus[15:21], corpus[-1]]
    )


def test_handles_empty_corpus_or_benchmark(spark, items):
    assert (
        decontaminate(
            make_documents_df(spark, [(1, items[1][1])]),
            spark.createDataFrame([], ITEM_SCHEMA),
        ).count()
        == 1
    )
    assert (
        detect_contamination(
            make_documents_df(spark, []), spark.createDataFrame(items, ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_query_flags_sample_documents_containing_benchmark_items(spark):
    expected_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    flagged_df = (
        queries.benchmark_contamination(spark, get_smallest_sample_dir())
        .filter("contaminated")
        .select("doc_id")
    )
    assert (
        sort_rows(flagged_df.collect())
        == sort_rows(
            connect_duckdb(get_smallest_sample_dir()).sql(expected_sql).fetchall()
        )
        != []
    )
