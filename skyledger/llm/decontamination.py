"""Benchmark decontamination using sliding-window SimHash, multi-index Hamming search and exact verification."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_exprs
from skyledger.llm.buffers import (
    ALPHANUMERIC,
    hash_ngrams,
    counts_to_offsets,
    concat_ranges,
    split_batches,
    hash_words,
)
from skyledger.llm.frames import (
    DOC_KEY_COLUMNS,
    WorkerSingleton,
    doc_key,
    skew_join,
    materialize,
    exclude_documents,
)
from skyledger.llm.hamming import (
    FINGERPRINT_BITS,
    MultiIndex,
    unpack_bits,
    majority_vote,
)
from skyledger.operators.skew import join_dimension

_VALID_TEXT = "make_valid_utf8(coalesce(text, ''))"
_MATCH_SCHEMA = "doc bigint, variant bigint, item_id bigint, similarity double, distance int, first_word bigint"
_MATCH_TYPES = (
    pa.int64(),
    pa.int64(),
    pa.int64(),
    pa.float64(),
    pa.int32(),
    pa.int64(),
)
_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a document window to a benchmark item.

    The window has as many words as the item. Their fingerprints must be within Hamming distance `radius`, which
    always holds for exact copies and holds over 99% of the time at the minimum similarity. Their shingles must
    have a weighted Jaccard similarity of at least `min_similarity`. Item shingles are weighted by inverse document
    frequency (IDF) across items, so a shared prompt contributes little. Shingles found only in the window get the
    maximum weight of 1.

    Each broadcast benchmark shard holds at most `broadcast_entries` shingles and index entries, plus one item.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 19
    n_blocks: int = 5
    broadcast_entries: int = 8_000_000


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best match in `benchmark` (item_id, text) per input row.

    The match consists of `item_id`, `similarity`, the Hamming `distance` and the window's `first_word`. Ties are
    broken by lowest item id. Words are case-insensitive alphanumeric sequences. A document shorter than an item is
    compared in full. Texts and items that are null or shorter than one shingle never match. Items are
    deduplicated, items with a null id can still match, and other columns are ignored.
    """
    best_match_expr = "min_by(struct(item_id, similarity, distance, first_word), struct(-similarity, item_id, first_word))"
    matches = _find_best_matches(docs, benchmark, config).distinct()
    summary = materialize(
        matches.groupBy(*DOC_KEY_COLUMNS).agg(
            *alias_exprs(n_items="count(*)", best=best_match_expr)
        )
    )
    return join_dimension(
        docs.select("doc_id", *doc_key()), summary, DOC_KEY_COLUMNS, "doc"
    ).selectExpr(
        "doc_id",
        "isnotnull(n_items) AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `detect_contamination` would flag, preserving all columns."""
    return exclude_documents(docs, _find_best_matches(docs, benchmark, config))


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find the best window per document and item. Texts are scanned once per benchmark shard and never shuffled."""
    texts = docs.select(*doc_key(), F.expr(_VALID_TEXT).alias("text"))
    shard_matches = []
    for shard in _split_for_broadcast(
        _compute_shingle_weights(benchmark, config), config
    ):
        with WorkerSingleton(
            docs.sparkSession, partial(_BenchmarkIndex, shard.toArrow(), config)
        ) as index:
            shard_matches.append(
                materialize(texts.mapInArrow(partial(_scan, index), _MATCH_SCHEMA))
            )
    return reduce(DataFrame.union, shard_matches)


def _compute_shingle_weights(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's shingles, including duplicates, with IDF weights scaled to at most 1."""

    @F.arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingles(texts, config.shingle_words)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )

    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        hash_shingles(F.expr(_VALID_TEXT)).alias("shingles"),
    )
    item_shingles = materialize(
        items.distinct().select(
            "item_id",
            *alias_exprs(wording="xxhash64(shingles)", shingle="explode(shingles)"),
        )
    )
    n_distinct_texts = item_shingles.select("wording").distinct().count()
    idf_expr = f"log1p({n_distinct_texts} / count(DISTINCT wording)) / log1p({max(n_distinct_texts, 1)})"
    weights = materialize(
        item_shingles.groupBy("shingle").agg(
            *alias_exprs(n_rows="count(*)", weight=idf_expr)
        )
    )
    return materialize(
        skew_join(item_shingles, weights, ["shingle"], "item_id, wording")
        .groupBy("item_id", "wording")
        .agg(*alias_exprs(weighted="sort_array(collect_list(struct(shingle, weight)))"))
        .selectExpr(
            "item_id",
            "wording",
            "weighted.shingle AS shingles",
            "weighted.weight AS weights",
        )
    )


def _split_for_broadcast(items: DataFrame, config: MatchConfig) -> list[DataFrame]:
    """Hash-partition the items, doubling the shard count until every shard is small enough to broadcast."""
    entries_expr = f"size(shingles) + {MultiIndex.entries_per_fingerprint(config.radius, config.n_blocks)}"
    n_shards = 1
    while True:
        shard_id = F.expr(f"pmod(xxhash64(item_id, wording), {n_shards})")
        shard_sizes = items.groupBy(shard_id).agg(
            *alias_exprs(entries=f"sum({entries_expr}) - max({entries_expr})")
        )
        if shard_sizes.filter(f"entries > {config.broadcast_entries}").isEmpty():
            return [items.filter(shard_id == k) for k in range(n_shards)]
        n_shards *= 2


def _shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and the offsets delimiting each text's shingles."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    word_hashes, offsets = hash_words(normalized, ALPHANUMERIC)
    counts = np.maximum(np.diff(offsets) - shingle_words + 1, 0)
    return hash_ngrams(word_hashes, shingle_words)[
        concat_ranges(offsets[:-1], counts)
    ], counts_to_offsets(counts)


def _scan(
    index: WorkerSingleton[_BenchmarkIndex], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = [field.split()[0] for field in _MATCH_SCHEMA.split(",")]
    for batch in split_batches(batches):
        matches = [
            (batch["doc"][row].as_py(), batch["variant"][row].as_py(), *match)
            for row, *match in index.get().matches(batch["text"])
        ]
        if matches:
            yield pa.record_batch(
                list(map(pa.array, zip(*matches), _MATCH_TYPES)), column_names
            )


class _BenchmarkIndex:
    """Index of one benchmark shard, with fingerprints keyed by item size and Hamming block."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        self._shingles = [
            row.values.to_numpy().view(np.uint64) for row in items["shingles"]
        ]
        self._weights = [row.values.to_numpy() for row in items["weights"]]
        sizes = np.array([len(shingles) for shingles in self._shingles], np.int64)
        bit_counts = np.array(
            [unpack_bits(shingles).sum(axis=0) for shingles in self._shingles], np.int64
        ).reshape(-1, FINGERPRINT_BITS)
        self._index = MultiIndex(
            majority_vote(bit_counts, sizes), sizes, config.radius, config.n_blocks
        )
        self._sizes = np.unique(sizes)
        self._known = np.unique(
            np.concatenate([np.zeros(0, np.uint64), *self._shingles])
        )
        self._maybe_known = np.zeros(
            1 << min(len(self._known).bit_length() + 6, 26), bool
        )
        self._maybe_known[self._slots(self._known)] = True

    def matches(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, int | None, float, int, int]]:
        """Yield (row, item id, similarity, distance, first word) for the best match per text and item."""
        if not self._ids:
            return
        shingles, offsets = _shingles(texts, self._matching.shingle_words)
        cumulative_hits = counts_to_offsets(self._is_known(shingles))
        min_hits = self._needed(np.minimum(np.diff(offsets), self._sizes[0]))
        for row in np.flatnonzero(
            np.diff(cumulative_hits[offsets]) >= min_hits
        ).tolist():
            start, end = offsets[row : row + 2]
            for item_idx, match in self._verified(
                shingles[start:end], cumulative_hits[start : end + 1]
            ).items():
                yield row, self._ids[item_idx], *match

    def _verified(
        self, shingles: np.ndarray, cumulative_hits: np.ndarray
    ) -> dict[int, tuple[float, int, int]]:
        best_matches: dict[int, tuple[float, int, int]] = {}
        for starts, sizes, fingerprints in self._windows(shingles, cumulative_hits):
            for distance, window_idx, item_idx in self._index.search(
                fingerprints, sizes
            ):
                best_similarity = (
                    best_matches[item_idx][0] if item_idx in best_matches else 0
                )
                if best_similarity < 1:
                    start = int(starts[window_idx])
                    similarity = self._similarity(
                        item_idx, shingles[start : start + sizes[window_idx]]
                    )
                    if (
                        similarity >= self._matching.min_similarity
                        and similarity > best_similarity
                    ):
                        best_matches[item_idx] = similarity, distance, start
        return best_matches

    def _windows(
        self, shingles: np.ndarray, cumulative_hits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the starts, sizes and fingerprints of a text's sliding windows, one per word offset and item size.

        `cumulative_hits` is the running count of shingles that occur anywhere in the benchmark shard. A window's
        hit rate is an upper bound on its similarity, so windows with too few hits are pruned before fingerprinting.
        """
        window_sizes = np.minimum(self._sizes, len(shingles))
        window_sizes = window_sizes[
            self._needed(window_sizes) <= cumulative_hits[-1] - cumulative_hits[0]
        ]
        for batch_start in range(0, len(shingles), _WINDOW_BATCH_SIZE):
            starts = np.arange(
                batch_start, min(batch_start + _WINDOW_BATCH_SIZE, len(shingles))
            )
            ends = starts + window_sizes[:, None]
            is_candidate = (
                cumulative_hits.take(ends, mode="clip") - cumulative_hits[starts]
                >= self._needed(window_sizes)[:, None]
            )
            size_idx, start_idx = np.nonzero(is_candidate & (ends <= len(shingles)))
            if len(start_idx):
                low = start_idx.min()
                high = (start_idx + window_sizes[size_idx]).max()
                prefix_sums = np.zeros((high - low + 1, FINGERPRINT_BITS), np.int32)
                np.cumsum(
                    unpack_bits(shingles[batch_start + low : batch_start + high]),
                    axis=0,
                    out=prefix_sums[1:],
                )
                bit_counts = (
                    prefix_sums[start_idx - low + window_sizes[size_idx]]
                    - prefix_sums[start_idx - low]
                )
                yield batch_start + start_idx, self._sizes[size_idx], majority_vote(
                    bit_counts, window_sizes[size_idx]
                )

    def _similarity(self, item_idx: int, window: np.ndarray) -> float:
        unmatched = Counter(window.tolist())
        shared_weight = item_weight = 0.0
        for shingle, weight in zip(
            self._shingles[item_idx].tolist(), self._weights[item_idx].tolist()
        ):
            item_weight += weight
            if unmatched.get(shingle):
                unmatched[shingle] -= 1
                shared_weight += weight
        return shared_weight / (item_weight + unmatched.total())

    def _needed(self, window_sizes: np.ndarray) -> np.ndarray:
        return np.maximum(np.floor(self._matching.min_similarity * window_sizes), 1)

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & (len(self._maybe_known) - 1)

    def _is_known(self, shingles: np.ndarray) -> np.ndarray:
        is_hit = self._maybe_known[self._slots(shingles)]
        candidates = shingles[is_hit]
        is_hit[np.flatnonzero(is_hit)] = (
            self._known.take(np.searchsorted(self._known, candidates), mode="clip")
            == candidates
        )
        return is_hit
