"""Tests for executor-side helpers against plain Python reference implementations."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.automaton import SuffixAutomaton
from skyledger.llm.buffers import NON_WHITESPACE, hash_ngrams, split_batches, hash_words
from skyledger.llm.hamming import MultiIndex
from skyledger.llm.prefix_free import suffix_array

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
FRAGMENTS = st.sampled_from(
    [b" ", b"\n\t", b"a", b"b", b"\0", b"abcdefgh", b"\xc2\xa0", b"\xff"]
)
TEXTS = st.lists(FRAGMENTS, max_size=30).map(b"".join)


def assert_one_to_one(values: list, hashes: np.ndarray) -> None:
    assert (
        len(set(zip(values, hashes.tolist(), strict=True)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@deterministic_settings
@given(st.lists(TEXTS, max_size=5))
def test_word_hashes_are_one_to_one(texts):
    hashes, offsets = hash_words(
        pa.array([b"skipped", *texts], pa.binary())[1:], NON_WHITESPACE
    )
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
    assert_one_to_one([word for text in texts for word in text.split()], hashes)


@deterministic_settings
@given(TEXTS, st.integers(1, 20))
def test_ngram_hashes_are_one_to_one(text, length):
    ngrams = [text[start : start + length] for start in range(len(text) - length + 1)]
    assert_one_to_one(ngrams, hash_ngrams(np.frombuffer(text, np.uint8), length))


def test_split_batches_keeps_texts_intact():
    batch = pa.record_batch({"text": ["", "a" * 25, "b", "", "c" * 9, "d"]})
    sub_batches = list(split_batches(iter([batch[:0], batch]), about_bytes=10))
    assert len(sub_batches) == 3 and pa.Table.from_batches(
        sub_batches
    ) == pa.Table.from_batches([batch])


@deterministic_settings
@given(
    st.lists(TEXTS.filter(len), min_size=1, max_size=3),
    st.lists(st.integers(0, 2), min_size=1),
    st.integers(1, 9),
)
def test_prefix_free_suffix_array_matches_brute_force(passages, choices, period):
    text = b"".join(passages[choice % len(passages)] for choice in choices)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.frombuffer(text, np.uint8), period).tolist() == expected


@deterministic_settings
@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.text("abcd", max_size=15),
    st.integers(0, 3),
)
def test_matching_statistics_use_only_earlier_documents(passages, query, before_doc):
    automaton = SuffixAutomaton()
    for i, passage in enumerate(passages):
        automaton.add(passage, doc=i // 2)
    earlier_passages = ["", *passages[: 2 * before_doc]]
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if any(query[start:end] in passage for passage in earlier_passages)
        )
        for _, end in pairwise(range(len(query) + 1))
    ]
    assert automaton.matching_statistics(query, before_doc) == expected


def test_multi_index_returns_exactly_the_fingerprints_within_radius():
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(0, 2**64, 40, np.uint64)
    classes = rng.integers(0, 2, 40)
    noise = [
        sum(1 << int(bit) for bit in rng.choice(64, n, replace=False))
        for n in list(range(20)) * 40
    ]
    queries = np.repeat(fingerprints, 20) ^ np.array(noise, np.uint64)
    query_classes = rng.integers(0, 2, 800)
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    for radius, n_blocks in ((14, 5), (3, 4), (0, 1)):
        matches = np.argwhere(
            (distances <= radius) & (query_classes[:, None] == classes)
        )
        expected = sorted(
            (distances[query_idx, match_idx], query_idx, match_idx)
            for query_idx, match_idx in matches
        )
        assert (
            MultiIndex(fingerprints, classes, radius, n_blocks).search(
                queries, query_classes
            )
            == expected
        )
