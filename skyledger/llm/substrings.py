"""Substring deduplication that streams documents through suffix automata built from reference shards."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_exprs
from skyledger.llm.automaton import SuffixAutomaton
from skyledger.llm.buffers import NON_WHITESPACE, split_batches, find_true_runs
from skyledger.llm.frames import WorkerSingleton, materialize, unwrap_rows
from skyledger.llm.passages import (
    SPAN_SCHEMA,
    WindowConfig,
    extract_flagged_spans,
    match_in_shards,
    maximal,
    find_candidate_passages,
    with_match_spans,
)
from skyledger.scratch import ScratchFolder

_MAX_BROADCAST_SHARDS = 2000
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = 13,
    anchor_words: int = 6,
    shard_bytes: int = 1 << 20,
    broadcast_bytes: int = 1 << 21,
) -> DataFrame:
    """Remove every span of at least `min_words` words that also appears in a document with a smaller id.

    Replaces `text` with the remaining text, preserving its whitespace. Adds `n_words`, `n_removed` and `removed`
    (the maximal [start, end) spans, as word offsets). Words are split on ASCII whitespace and compared exactly.

    The reference is the corpus itself, filtered to candidate duplicate passages and sharded so that each passage
    needs only one shard (see `passages`). The automata of the most duplicated shards are broadcast, up to
    `broadcast_bytes` of reference text, and their passages are matched without a shuffle. An automaton uses about
    50 times the memory of its text. The remaining passages are shuffled to their shard's automaton. Only
    `min_words` affects the result. Increase `anchor_words` if the corpus is so large that most short phrases recur.

    Repeats within a document, or across rows with the same id, are kept. Null ids sort last.
    A null text has no words and stays null.
    """
    window_config = WindowConfig(
        min_words, anchor=min(anchor_words, min_words), of_words=True
    )
    with ScratchFolder(docs.sparkSession) as scratch:
        passages = find_candidate_passages(docs, window_config, scratch)
        is_broadcast = F.col("home").isin(
            _select_broadcast_shards(passages, broadcast_bytes)
        )
        with _broadcast_automata(passages.filter(is_broadcast)) as automata:
            broadcast_matches = materialize(
                passages.filter(is_broadcast).mapInArrow(
                    partial(_match_with_automata, automata, min_words), SPAN_SCHEMA
                )
            )
        shuffle_matches = match_in_shards(
            passages.filter(~is_broadcast),
            window_config,
            partial(_match_and_index_shard, min_words),
            shard_bytes,
        )

    @F.arrow_udf(
        "struct<text: binary, n_words: bigint, removed: array<struct<start: bigint, end: bigint>>>"
    )
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = (
            _remove_word_spans(text.as_py(), maximal(doc_spans))
            for text, doc_spans in zip(texts, spans)
        )
        return pa.array(
            results,
            pa.struct(
                {"text": pa.binary(), "n_words": pa.int64(), "removed": _SPANS_TYPE}
            ),
        )

    docs_with_spans = with_match_spans(
        docs, broadcast_matches.union(shuffle_matches), window_config
    )
    return unwrap_rows(
        docs_with_spans.select(
            "row",
            remove_spans(F.expr("binary(coalesce(row.text, ''))"), "spans").alias(
                "cut"
            ),
        ),
        text="if(isnull(row.text), NULL, string(cut.text))",
        n_words="cut.n_words",
        n_removed="aggregate(cut.removed, 0L, (n, span) -> n + span.end - span.start)",
        removed="cut.removed",
    )


def _select_broadcast_shards(passages: DataFrame, broadcast_bytes: int) -> list[int]:
    """Select the shards that save the most shuffle volume per byte of reference text, up to `broadcast_bytes`."""
    passage_stats = passages.groupBy("home", F.xxhash64("text")).agg(
        *alias_exprs(size="max(length(text))", copies="count(*)")
    )
    ranked_shards = (
        passage_stats.groupBy("home")
        .agg(*alias_exprs(size="sum(size)", gain="sum(size * copies) / sum(size)"))
        .filter(f"size <= {broadcast_bytes}")
        .orderBy(F.desc("gain"), "home")
        .take(_MAX_BROADCAST_SHARDS)
    )
    cumulative_sizes = accumulate(shard["size"] for shard in ranked_shards)
    return [
        shard["home"]
        for shard, total in zip(ranked_shards, cumulative_sizes)
        if total <= broadcast_bytes
    ]


def _broadcast_automata(
    passages: DataFrame,
) -> WorkerSingleton[dict[int, SuffixAutomaton]]:
    """Build one automaton per shard on the executors from each passage's first occurrence, and broadcast them."""

    def build_automaton(key: tuple[pa.Scalar, ...], reference: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton()
        for doc, text in sorted(
            zip(reference["doc"].to_pylist(), reference["text"].to_pylist())
        ):
            automaton.add(text.split(), doc)
        return pa.table(
            {
                "home": [key[0].as_py()],
                "automaton": [cloudpickle.dumps(vars(automaton))],
            }
        )

    references = passages.groupBy("home", "text").agg(*alias_exprs(doc="min(doc)"))
    serialized_automata = references.groupBy("home").applyInArrow(
        build_automaton, "home bigint, automaton binary"
    )
    return WorkerSingleton(
        passages.sparkSession,
        partial(_deserialize_automata, dict(serialized_automata.collect())),
    )


def _deserialize_automata(packed: dict[int, bytes]) -> dict[int, SuffixAutomaton]:
    automata = {shard_key: SuffixAutomaton() for shard_key in packed}
    for shard_key, automaton in automata.items():
        vars(automaton).update(pickle.loads(packed[shard_key]))
    return automata


def _match_with_automata(
    automata: WorkerSingleton[dict[int, SuffixAutomaton]],
    min_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        automata_by_shard = automata.get()
        match_lengths = (
            automata_by_shard[shard_key].matching_statistics(text.split(), doc)[
                min_words - 1 :
            ]
            for shard_key, doc, text in zip(
                *batch.select(["home", "doc", "text"]).to_pydict().values()
            )
        )
        yield extract_flagged_spans(
            batch,
            np.fromiter(chain.from_iterable(match_lengths), np.int32) >= min_words,
        )


def _match_and_index_shard(min_words: int, shard: pa.RecordBatch) -> np.ndarray:
    """Flag duplicate windows in a shard, incrementally adding each passage's unseen windows to the automaton."""
    automaton, duplicate_masks = SuffixAutomaton(), []
    docs = shard["doc"].to_pylist()
    for doc, text in zip(docs, shard["text"].to_pylist()):
        words = text.split()
        duplicate_masks.append(
            np.array(automaton.matching_statistics(words, doc)[min_words - 1 :])
            >= min_words
        )
        if doc < docs[-1] and not duplicate_masks[-1].all():
            for start, end in zip(*find_true_runs(~duplicate_masks[-1], [0])):
                automaton.add(words[start : end + min_words - 1], doc)
    return np.concatenate(duplicate_masks)


def _remove_word_spans(
    text: bytes, spans: list[tuple[int, int]]
) -> tuple[bytes, int, list[tuple[int, int]]]:
    """Remove the words in `spans` and their trailing whitespace. Return (remaining text, original word count, spans)."""
    is_word = b"\0" + text.translate(NON_WHITESPACE)
    if not spans:
        return text, is_word.count(b"\0\1"), spans
    word_starts = np.append(
        np.flatnonzero(np.diff(np.frombuffer(is_word, np.int8)) > 0), len(text)
    )
    bounds = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    return (
        b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        len(word_starts) - 1,
        spans,
    )
