"""Tests for SimHash near-duplicate detection against a brute-force reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from skyledger.llm import queries, simhash
from tests.brute_force import connected_groups
from tests.llm.corpora import (
    Document,
    make_documents_df,
    replace_random_words,
    sort_rows,
    generate_text,
    get_smallest_sample_dir,
)
from tests.support import connect_duckdb


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[pos : pos + 3] for pos in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints: set[int], max_distance: int) -> list:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return connected_groups(fingerprints, edges)


def reference_cluster_labels(corpus: list[Document]) -> list[tuple]:
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in corpus]
    labels = {
        member: min(
            (
                doc_id
                for doc_id, fingerprint in rows
                if fingerprint in cluster and doc_id is not None
            ),
            default=None,
        )
        for cluster in reference_clusters({fingerprint for _, fingerprint in rows}, 2)
        for member in cluster
    }
    return sort_rows(
        (doc_id, fingerprint, labels[fingerprint]) for doc_id, fingerprint in rows
    )


@pytest.fixture(scope="module")
def corpus() -> list[Document]:
    rng = Random(3)
    edit_chain = [generate_text(rng, 2500)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1]))
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "É",
        "é",
        "two  words",
        "two\twords",
        "a b c",
        generate_text(rng, 40_000),
    ]
    texts += (
        edit_chain
        + [generate_text(rng, 50)] * 30
        + [generate_text(rng, 30) for _ in range(10)]
    )
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    return [
        *rows,
        (None, "one"),
        (None, "without an id"),
        *[(500, "a repeated row")] * 2,
        (500, "another text"),
    ]


def test_clusters_near_duplicates_transitively(spark, corpus):
    expected = reference_cluster_labels(corpus)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10
    actual = simhash.find_near_duplicates(make_documents_df(spark, corpus)).collect()
    assert (
        sort_rows(
            (doc_id, fingerprint % 2**64, label)
            for doc_id, fingerprint, label in actual
        )
        == expected
    )


def test_keeps_exactly_one_row_per_cluster(spark, corpus):
    docs_df = make_documents_df(spark, corpus)
    deduplicated_df = simhash.remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    representatives = [
        (label,) for label in {row[2] for row in reference_cluster_labels(corpus)}
    ]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        [*representatives, (500,)]
    )


@pytest.mark.parametrize(
    "distance, bucket_limit", [(2, 1000), (2, 4), (3, 200), (1, 1)]
)
def test_oversized_buckets_preserve_connected_components(spark, distance, bucket_limit):
    rng = Random(distance)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 18)
    variants = {
        base_fingerprint ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.3)
        for _ in range(300)
    }
    signed_fingerprints = set(
        np.array([*variants, 0, 1, 2**63], np.uint64).view(np.int64).tolist()
    )
    nodes_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint bigint"
    )
    edges = simhash.build_similarity_edges(nodes_df, distance, bucket_limit).collect()
    assert edges and connected_groups(signed_fingerprints, edges) == reference_clusters(
        signed_fingerprints, distance
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.remove_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    sample = (
        connect_duckdb(get_smallest_sample_dir())
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", label)
        for doc_id, fingerprint, label in reference_cluster_labels(sample)
    ]
    assert (
        sort_rows(queries.simhash_groups(spark, get_smallest_sample_dir()).collect())
        == expected
    )
