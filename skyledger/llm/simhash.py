"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007)."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_exprs
from skyledger.llm.frames import (
    DOC_KEY_COLUMNS,
    MAX_ID,
    doc_key,
    skew_join,
    materialize,
    text_bytes,
    unwrap_rows,
    exclude_documents,
    wrap_rows,
)
from skyledger.llm.hamming import (
    FINGERPRINT_BITS,
    unpack_bits,
    build_block_masks,
    build_flip_masks,
    majority_vote,
)
from skyledger.operators.components import with_component_id
from skyledger.operators.skew import join_dimension

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
# Above this Hamming distance, blocks are too narrow to be selective and there are too many midpoints to enumerate.
_MAX_SUPPORTED_DISTANCE = 4


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed bigint) and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the minimum id in the
    connected component. Texts without words have fingerprint zero and are linked like any other. Matching uses
    only the text, even for rows that share an id. `component_id` is null only if all ids in the group are null.
    Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).selectExpr(
        "doc_id",
        "fingerprint",
        f"if(leader.doc = {MAX_ID}, doc_id, leader.doc) AS component_id",
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row with the minimum id from each `find_near_duplicates` group, preserving all columns."""
    duplicate_keys = materialize(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            *alias_exprs(
                n_rows="count(*)",
                leads="bool_or(doc = leader.doc AND variant = leader.variant)",
            )
        )
        .filter("NOT leads OR n_rows > 1")
    )
    retained_docs = exclude_documents(docs, duplicate_keys)
    canonical_keys = duplicate_keys.filter("leads").select(*DOC_KEY_COLUMNS)
    if canonical_keys.isEmpty():
        return retained_docs
    canonical_copies = join_dimension(
        wrap_rows(docs, *doc_key()),
        canonical_keys,
        DOC_KEY_COLUMNS,
        "to_json(row)",
        "left_semi",
    )
    return retained_docs.union(
        unwrap_rows(
            canonical_copies.groupBy(*DOC_KEY_COLUMNS).agg(
                *alias_exprs(row="min_by(row, to_json(row))")
            )
        )
    )


def compute_simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null binary text as a bitwise majority vote over its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `shingle_words` words
    is a single shingle.
    """

    def hash_text(raw: bytes) -> np.uint64:
        words = raw.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, k, None) for k in range(min(shingle_words, len(words))))
            ),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        n_shingles = 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
            bit_counts += unpack_bits(batch).sum(axis=0, dtype=np.uint16)
            n_shingles += len(batch)
        return majority_vote(bit_counts, n_shingles)[0]

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter((hash_text(raw.as_py()) for raw in texts), np.uint64).view(
                np.int64
            )
        )

    return simhash(text)


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 32
) -> DataFrame:
    """Build (node, other) edges that connect all fingerprints within `max_distance`, directly or transitively.

    `fingerprints` must be a materialized table of distinct `fingerprint` values. Two matching fingerprints share
    at least n - `max_distance` of their n blocks, so each combination of that many blocks is a join key. Buckets
    larger than `bucket_limit` are linked through midpoints instead of a self-join.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    bucket_cols = ["mask", "blocks"]
    masks = _bigint_array_literal(_choose_key_masks(max_distance, fingerprints.count()))
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"explode({masks}) AS mask"
    ).selectExpr("*", "fingerprint & mask AS blocks")
    shared_buckets = materialize(
        bucketed.groupBy(*bucket_cols)
        .agg(*alias_exprs(n_rows="count(*)"))
        .filter("n_rows > 1")
    )
    bucket_members = materialize(
        skew_join(bucketed, shared_buckets, bucket_cols, "fingerprint")
    )

    small_buckets = bucket_members.filter(f"n_rows <= {bucket_limit}").select(
        *bucket_cols, "fingerprint"
    )
    pairs = (
        small_buckets.toDF(*bucket_cols, "node")
        .join(small_buckets.toDF(*bucket_cols, "other"), bucket_cols)
        .filter("node < other")
    )
    large_bucket_members = (
        bucket_members.filter(f"n_rows > {bucket_limit}")
        .select("fingerprint")
        .distinct()
    )
    candidates = pairs.select("node", "other").union(
        _build_midpoint_edges(large_bucket_members, max_distance)
    )
    return candidates.filter(
        f"bit_count(node ^ other) BETWEEN 1 AND {max_distance}"
    ).distinct()


def _build_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with the same connected components as an all-pairs comparison, at a fixed cost per fingerprint.

    Two fingerprints are within distance d if and only if some midpoint is within floor(d / 2) of one and
    ceil(d / 2) of the other. Each fingerprint within ceil(d / 2) of a midpoint is therefore linked to the minimum
    fingerprint within floor(d / 2) of that midpoint.
    """

    def expand_midpoints(radius: int) -> DataFrame:
        exploded = fingerprints.selectExpr(
            "fingerprint",
            f"explode({_bigint_array_literal(build_flip_masks(radius))}) AS flip",
        )
        return exploded.selectExpr(
            "fingerprint AS other", "fingerprint ^ flip AS midpoint"
        )

    representatives = (
        expand_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(*alias_exprs(node="min(other)"))
    )
    return (
        expand_midpoints(max_distance - max_distance // 2)
        .join(representatives, "midpoint")
        .select("node", "other")
    )


def _choose_key_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Choose the fewest key masks that are wide enough to keep most unrelated fingerprints in separate buckets."""
    n_blocks = max_distance + 1
    while (
        FINGERPRINT_BITS * (n_blocks - max_distance) / n_blocks
        < n_fingerprints.bit_length() + 2
    ):
        n_blocks += 1
    return [
        sum(block_masks)
        for block_masks in combinations(
            build_block_masks(n_blocks), n_blocks - max_distance
        )
    ]


def _bigint_array_literal(values: Iterable[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in np.array(values, np.uint64).view(np.int64))})"


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document key, fingerprint and `leader`, the minimum document key in its group."""
    hashed_docs = materialize(
        docs.select(
            "doc_id",
            *doc_key(),
            compute_simhash(text_bytes(), shingle_words).alias("fingerprint"),
        )
    )
    # Deduplicate by fingerprint so that all copies of a text become a single graph node.
    nodes = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            *alias_exprs(n_rows="count(*)", least="min(struct(doc, variant))")
        )
    )
    nodes = materialize(
        with_component_id(
            nodes,
            "fingerprint",
            build_similarity_edges(nodes, max_distance),
            "component_node",
        )
    )
    groups = materialize(
        nodes.groupBy("component_node").agg(
            *alias_exprs(n_rows="count(*)", leader="min(least)")
        )
    )
    assignments = skew_join(
        nodes.withColumnRenamed("n_rows", "n_copies"),
        groups,
        ["component_node"],
        "fingerprint",
    )
    assignments = materialize(
        assignments.selectExpr("fingerprint", "n_copies AS n_rows", "leader")
    )
    return skew_join(hashed_docs, assignments, ["fingerprint"], "doc, variant")
