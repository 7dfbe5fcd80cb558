"""Partition duplicate text detection into small shards that can be indexed and matched independently.

Each sliding window of a text has an *anchor*, the minimum hash of its n-grams (winnowing: Schleimer, Wilkerson
and Aiken, 2003). Identical windows have the same anchor, so a window whose anchor occurs once in the corpus is
unique. Every other anchor is assigned a partition key, `home`, which identifies one of the blocks containing it.
Consecutive windows with the same key form a *passage*, and passages are sharded by that key. This co-locates all
copies of a window without fragmenting duplicated documents. Hashes are only used for partitioning: matching
compares the text itself.

A hot key with too much text for one shard is matched in chunks. The first occurrence of each window within a chunk
then goes through a second pass, with the whole window as its anchor and its first occurrence in the corpus as its
`home`. That occurrence is replicated to every chunk of the key, which resolves the remaining windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_exprs
from skyledger.llm.buffers import (
    NON_WHITESPACE,
    flatten_texts,
    hash_ngrams,
    counts_to_offsets,
    find_run_starts,
    split_batches,
    find_true_runs,
    hash_words,
)
from skyledger.llm.frames import (
    DOC_KEY_COLUMNS,
    doc_key,
    skew_join,
    materialize,
    text_bytes,
    wrap_rows,
)
from skyledger.operators.skew import join_dimension
from skyledger.scratch import ScratchFolder

# A span of `n_windows` consecutive windows beginning at `start` in a document. `text` is null for matches.
SPAN_SCHEMA = "doc bigint, variant bigint, start bigint, n_windows bigint, text binary"
_SPAN_COLUMNS = ["doc", "variant", "start", "n_windows", "text"]

# Passages are split at multiples of this many windows, so a very long document spreads over many partition keys.
_BLOCK_SIZE = 1 << 14
_BLOCK_HASH = f"xxhash64(doc, variant, start div {_BLOCK_SIZE})"
_SPAN_HASH = "xxhash64(doc, variant, start)"
_WINDOW_BATCH_SIZE = 1 << 15
_LOW_32_MASK = np.uint64(0xFFFFFFFF)

# Takes passages in corpus order and returns a mask of the windows that duplicate an earlier window in the batch.
Matcher = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class WindowConfig:
    """Sliding window settings: window `size` and `anchor` n-gram length, both in words or bytes."""

    size: int
    anchor: int
    of_words: bool

    def units(self, text: bytes) -> Sequence:
        """Return the text as a sequence of words or bytes."""
        return text.split() if self.of_words else text

    def text_of(self, units: Sequence, start: int, n_windows: int) -> bytes:
        """Return the text covered by `n_windows` consecutive windows beginning at `start`."""
        covered = units[start : start + n_windows + self.size - 1]
        return b" ".join(covered) if self.of_words else covered


def find_candidate_passages(
    docs: DataFrame, windows: WindowConfig, scratch: ScratchFolder
) -> DataFrame:
    """Return materialized passages, keyed by `home`, that cover every window occurring more than once in `docs`."""
    segments = docs.select(
        *doc_key(), F.expr("0L AS start"), text_bytes().alias("text")
    )
    return _extract_passages(segments, windows, f"min({_BLOCK_HASH})", scratch)


def match_in_shards(
    passages: DataFrame, windows: WindowConfig, matcher: Matcher, shard_bytes: int
) -> DataFrame:
    """Run `matcher` on shards of about `shard_bytes` of text and return the spans of duplicate windows."""
    with ScratchFolder(passages.sparkSession) as scratch:
        first_pass_df = _run_match_pass(
            passages, windows, matcher, shard_bytes, scratch, final=False
        )
        matches, unresolved_df = first_pass_df.filter(
            "isnull(text)"
        ), first_pass_df.filter("isnotnull(text)")
        if not unresolved_df.isEmpty():
            first_block_expr = f"min_by({_BLOCK_HASH}, struct(doc, variant, start))"
            rekeyed_df = _extract_passages(
                unresolved_df,
                replace(windows, anchor=windows.size),
                first_block_expr,
                scratch,
            )
            matches = matches.union(
                _run_match_pass(
                    rekeyed_df, windows, matcher, shard_bytes, scratch, final=True
                )
            )
        return materialize(matches)


def with_match_spans(
    docs: DataFrame, matches: DataFrame, windows: WindowConfig
) -> DataFrame:
    """Return the wrapped documents with `spans`, the sorted and possibly overlapping word or byte ranges matched."""
    span_expr = (
        f"named_struct('start', start, 'end', start + n_windows + {windows.size - 1})"
    )
    doc_spans_df = matches.groupBy(*DOC_KEY_COLUMNS).agg(
        *alias_exprs(spans=f"sort_array(collect_set({span_expr}))")
    )
    joined_df = wrap_rows(docs, *doc_key()).join(
        doc_spans_df.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left"
    )
    return joined_df.selectExpr("row", "coalesce(spans, array()) AS spans")


def maximal(spans: pa.ListScalar) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for span in spans.as_py():
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged


def extract_flagged_spans(
    passages: pa.RecordBatch, flags: np.ndarray, with_text: WindowConfig | None = None
) -> pa.RecordBatch:
    """Return one span for each maximal run of flagged windows within a passage."""
    offsets = counts_to_offsets(passages["n_windows"].to_numpy())
    run_starts, run_ends = find_true_runs(flags, offsets)
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    local_starts = run_starts - offsets[rows]
    lengths = run_ends - run_starts
    texts = (
        _slice_texts(passages["text"], rows, local_starts, lengths, with_text)
        if with_text
        else pa.nulls(len(rows), pa.binary())
    )
    starts = passages["start"].to_numpy()[rows] + local_starts
    return pa.record_batch(
        [*passages.select(DOC_KEY_COLUMNS).take(rows).columns, starts, lengths, texts],
        _SPAN_COLUMNS,
    )


def _extract_passages(
    segments: DataFrame,
    windows: WindowConfig,
    partition_key_expr: str,
    scratch: ScratchFolder,
) -> DataFrame:
    """Extract candidate passages from segments (doc, variant, start, text).

    `partition_key_expr` is a SQL aggregate that selects one of an anchor's occurrences as its `home`.
    """
    join_keys = ["doc", "segment"]
    segments = segments.selectExpr(
        *DOC_KEY_COLUMNS, "start", "text", "xxhash64(variant, start) AS segment"
    )
    with ScratchFolder(segments.sparkSession) as runs_scratch:
        with ScratchFolder(segments.sparkSession) as anchor_scratch:
            schema = "doc bigint, variant bigint, segment bigint, start bigint, n_windows int, anchor bigint, n int"
            anchors_df = materialize(
                segments.mapInArrow(partial(_iter_anchor_batches, windows), schema),
                anchor_scratch,
            )
            anchor_keys_df = (
                anchors_df.groupBy("anchor")
                .agg(*alias_exprs(n_rows="sum(n)", home=partition_key_expr))
                .filter("n_rows > 1")
            )
            runs_df = anchors_df.select("anchor", *join_keys, "start", "n_windows")
            candidates_df = skew_join(
                runs_df,
                materialize(anchor_keys_df, anchor_scratch).hint("shuffle_hash"),
                ["anchor"],
                "doc, start",
            )
            sorted_runs_expr = "sort_array(collect_set(struct(start, n_windows, home)))"
            candidates_df = materialize(
                candidates_df.groupBy(*join_keys).agg(
                    *alias_exprs(runs=sorted_runs_expr)
                ),
                runs_scratch,
            )
        joined_df = segments.join(candidates_df.hint("shuffle_hash"), join_keys)
        return materialize(
            joined_df.mapInArrow(
                partial(_iter_passage_batches, windows), f"{SPAN_SCHEMA}, home bigint"
            ),
            scratch,
        )


def _run_match_pass(
    passages: DataFrame,
    windows: WindowConfig,
    matcher: Matcher,
    shard_bytes: int,
    scratch: ScratchFolder,
    final: bool,
) -> DataFrame:
    """Return the matched spans and, unless this is the final pass, the unmatched spans of hot keys with their text."""
    sizes_df = materialize(
        passages.groupBy("home").agg(*alias_exprs(n_bytes="sum(length(text))")), scratch
    )
    n_shards = (sizes_df.agg(F.sum("n_bytes")).first()[0] or 0) // shard_bytes + 1
    hot_keys_df = sizes_df.filter(f"n_bytes > {shard_bytes}").selectExpr(
        "home", f"ceil(n_bytes / {shard_bytes}) AS n_chunks"
    )
    chunks_expr = f"array(pmod({_SPAN_HASH}, n_chunks))"
    if final:
        chunks_expr = f"if(isnotnull(n_chunks) AND home = {_BLOCK_HASH}, sequence(0L, n_chunks - 1), {chunks_expr})"
    sharded_df = join_dimension(passages, hot_keys_df, ["home"], _SPAN_HASH).selectExpr(
        *_SPAN_COLUMNS,
        f"if(isnull(n_chunks), pmod(home, {n_shards}), home) AS shard",
        f"explode({chunks_expr}) AS chunk",
    )

    def match_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        corpus_order = [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
        (sorted_batch,) = shard.sort_by(corpus_order).combine_chunks().to_batches()
        is_duplicate = matcher(sorted_batch)
        span_batches = [extract_flagged_spans(sorted_batch, is_duplicate)]
        if key[1].is_valid and not final:
            span_batches.append(
                extract_flagged_spans(sorted_batch, ~is_duplicate, windows)
            )
        return pa.Table.from_batches(span_batches)

    return materialize(
        sharded_df.groupBy("shard", "chunk").applyInArrow(match_shard, SPAN_SCHEMA),
        scratch,
    )


def _iter_anchor_batches(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per run of windows sharing an anchor. `n` counts its occurrences in the run."""
    column_names = [*DOC_KEY_COLUMNS, "segment", "start", "n_windows", "anchor", "n"]
    for batch in split_batches(batches):
        symbols, offsets = (
            hash_words(batch["text"], NON_WHITESPACE)
            if windows.of_words
            else flatten_texts(batch["text"])
        )
        for base in range(0, len(symbols) - windows.size + 1, _WINDOW_BATCH_SIZE):
            hashes = hash_ngrams(
                symbols[base : base + _WINDOW_BATCH_SIZE + windows.size - 1],
                windows.anchor,
            )
            anchor_idx = _sliding_argmin(hashes, windows.size - windows.anchor + 1)
            run_starts = find_run_starts(anchor_idx)
            rows = np.searchsorted(offsets, base + anchor_idx[run_starts], "right") - 1
            # The texts are concatenated, so exclude windows that cross a text boundary.
            starts = np.maximum(base + run_starts, offsets[rows])
            ends = np.minimum(
                base + np.append(run_starts[1:], len(anchor_idx)),
                offsets[rows + 1] - windows.size + 1,
            )
            valid = starts < ends
            rows = rows[valid]
            starts = starts[valid]
            ends = ends[valid]
            anchors = hashes[anchor_idx[run_starts[valid]]]
            if len(rows):
                boundaries = np.append(find_run_starts(anchors, rows), len(rows))
                first, last = boundaries[:-1], boundaries[1:] - 1
                columns = [
                    *batch.select([*DOC_KEY_COLUMNS, "segment"])
                    .take(rows[first])
                    .columns,
                    starts[first]
                    + (batch["start"].to_numpy() - offsets[:-1])[rows[first]],
                    (ends[last] - starts[first]).astype(np.int32),
                    anchors[first].view(np.int64),
                    np.diff(boundaries).astype(np.int32),
                ]
                yield pa.record_batch(columns, column_names)


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing only the upper 32 bits."""
    keys = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & _LOW_32_MASK).view(np.int64)


def _iter_passage_batches(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each segment's adjacent runs with the same partition key into passages, split at block boundaries."""
    for batch in split_batches(batches):
        starts, lengths, partition_keys = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        rows = np.repeat(
            np.arange(len(batch)), batch["runs"].value_lengths().to_numpy()
        )
        first = find_run_starts(
            rows, partition_keys, starts - counts_to_offsets(lengths)[:-1]
        )
        ends = (starts + lengths)[np.append(first[1:], len(rows)) - 1]
        spans = [
            (run_idx, begin, end - begin)
            for run_idx, start, stop in zip(
                first.tolist(), starts[first].tolist(), ends.tolist()
            )
            for begin, end in pairwise(
                [
                    start,
                    *range(
                        start - start % _BLOCK_SIZE + _BLOCK_SIZE, stop, _BLOCK_SIZE
                    ),
                    stop,
                ]
            )
        ]
        run_idx, starts, lengths = np.array(spans).T
        rows = rows[run_idx]
        texts = _slice_texts(
            batch["text"],
            rows,
            starts - batch["start"].to_numpy()[rows],
            lengths,
            windows,
        )
        columns = [
            *batch.select(DOC_KEY_COLUMNS).take(rows).columns,
            starts,
            lengths,
            texts,
            partition_keys[run_idx],
        ]
        yield pa.record_batch(columns, [*_SPAN_COLUMNS, "home"])


def _slice_texts(
    texts: pa.Array,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    windows: WindowConfig,
) -> pa.Array:
    """Extract the text of each span. Spans are expected in row order."""
    slices, current_row = [], None
    for row, start, n_windows in zip(rows.tolist(), starts.tolist(), lengths.tolist()):
        if row != current_row:
            current_row = row
            units = windows.units(texts[row].as_py())
        slices.append(windows.text_of(units, start, n_windows))
    return pa.array(slices, pa.binary())
