"""Exact byte-level substring deduplication with suffix arrays (Lee et al., 2022), built by prefix-free parsing."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.buffers import (
    flatten_texts,
    sliding_values,
    concat_ranges,
    find_run_starts,
)
from skyledger.llm.frames import unwrap_rows
from skyledger.llm.passages import (
    WindowConfig,
    match_in_shards,
    maximal,
    find_candidate_passages,
    with_match_spans,
)
from skyledger.llm.prefix_free import suffix_array
from skyledger.scratch import ScratchFolder

_COMPARISON_BATCH_SIZE = 1 << 13
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    anchor_bytes: int = 32,
    shard_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that also occurs earlier in the corpus.

    An earlier occurrence starts in a document with a smaller id, or at a smaller offset in the same document.
    Occurrences may overlap but never cross a document boundary. Adds `n_bytes`, `n_removed`, `removed` (the maximal
    [start, end) spans) and `kept` (the remaining bytes). `kept` is binary because a span may end inside a character.

    Candidate duplicate passages are sharded so that all copies of a substring are co-located (see `passages`). This
    makes each shard highly repetitive, which prefix-free parsing exploits to sort its suffixes. Only `min_bytes`
    affects the result. Increase `anchor_bytes` if the corpus is so large that most short phrases recur.

    Duplicate rows count as one document, and different texts with the same id are ordered by hash. Null ids sort
    last, and a null text is treated as empty.
    """
    window_config = WindowConfig(
        min_bytes, anchor=min(anchor_bytes, min_bytes), of_words=False
    )
    with ScratchFolder(docs.sparkSession) as scratch:
        passages = find_candidate_passages(docs, window_config, scratch)
        matches = match_in_shards(
            passages,
            window_config,
            partial(_flag_duplicate_windows, min_bytes),
            shard_bytes,
        )

    @F.arrow_udf("array<struct<start: bigint, end: bigint>>")
    def merge_spans(spans: pa.Array) -> pa.Array:
        return pa.array(map(maximal, spans), _SPANS_TYPE)

    gaps_template = "zip_with(array_prepend(removed.end, 0L), array_append(removed.start, bigint(length(bytes))), {})"
    retained_segments = gaps_template.format(
        "(from, to) -> string(substring(bytes, int(from + 1), int(to - from)))"
    )
    return unwrap_rows(
        with_match_spans(docs, matches, window_config).select(
            "row",
            F.expr("binary(coalesce(row.text, '')) AS bytes"),
            merge_spans("spans").alias("removed"),
        ),
        n_bytes="bigint(length(bytes))",
        n_removed="aggregate(removed, 0L, (n, span) -> n + span.end - span.start)",
        removed="removed",
        kept=f"binary(array_join({retained_segments}, ''))",
    )


def _flag_duplicate_windows(min_bytes: int, shard: pa.RecordBatch) -> np.ndarray:
    """Flag every occurrence of a window except the earliest.

    Suffixes that share a prefix of `min_bytes` bytes are adjacent in the suffix array.
    """
    text, offsets = flatten_texts(shard["text"])
    n_windows = shard["n_windows"].to_numpy()
    window_starts = concat_ranges(offsets[:-1], n_windows)
    doc_starts = find_run_starts(shard["doc"].to_numpy(), shard["variant"].to_numpy())
    doc_ranks = np.searchsorted(doc_starts, np.arange(len(shard)), "right")
    # Each window's position in corpus order. Zero marks suffixes too close to the end of a passage for a full window.
    corpus_positions = np.zeros(len(text), np.int64)
    corpus_positions[window_starts] = concat_ranges(
        (doc_ranks << 32) + shard["start"].to_numpy(), n_windows
    )

    suffixes = suffix_array(text)
    suffixes = suffixes[corpus_positions[suffixes] > 0]
    windows = sliding_values(text, f"S{min_bytes}")
    is_group_start = np.ones(len(suffixes), bool)
    for start in range(0, len(suffixes), _COMPARISON_BATCH_SIZE):
        batch = windows[suffixes[start : start + _COMPARISON_BATCH_SIZE + 1]]
        is_group_start[start + 1 : start + len(batch)] = batch[1:] != batch[:-1]

    group_starts = np.flatnonzero(is_group_start)
    positions = corpus_positions[suffixes]
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[suffixes] = positions > np.repeat(
        np.minimum.reduceat(positions, group_starts),
        np.diff(group_starts, append=len(positions)),
    )
    return is_duplicate[window_starts]
