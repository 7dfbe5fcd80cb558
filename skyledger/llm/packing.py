"""Sequence packing as vector bin packing, using the dot-product heuristic (Panigrahy et al., 2011)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_exprs
from skyledger.llm.buffers import split_batches
from skyledger.llm.frames import WorkerSingleton
from skyledger.llm.tokens import TOKEN_ID_DTYPE, Encoder, default_tokenizer_file
from skyledger.operators.skew import get_shuffle_partitions

_MAX_TOKENIZER_BYTES = 64 << 20
_ENCODE_BATCH_BYTES = 4 << 20
# A sequence id stores a per-partition counter in this many low bits, and the partition id in the high bits.
_SEQUENCE_BITS = 36


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments (example chunks) and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 32
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class _Chunk(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes


_COLUMNS = {
    name: pa.binary() if name == "ids" else pa.int64()
    for name in ("sequence_id", "offset", *_Chunk._fields)
}


def pack(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    pool_size: int = 4096,
) -> DataFrame:
    """Tokenize examples and pack all tokens into sequences that satisfy `limits`. Return one row per chunk.

    An example consists of the token ids of its optional `prompt` column, then those of `text`, then `end_id`.
    All non-prompt tokens contribute to the loss. An example is split only if it cannot fit in an empty sequence.
    Each chunk covers `length` of its example's `doc_tokens` tokens beginning at `start`, and is placed at
    `offset` in sequence `sequence_id`. Its last `loss_tokens` tokens contribute to the loss. `ids` stores the
    token ids as little-endian uint32 values.

    Examples are partitioned and sorted by hash, which mixes the sources and makes task retries deterministic.
    Each task packs `pool_size` chunks at a time. Sequence ids are not consecutive.

    Null texts and prompts are treated as empty, so an example with neither contains only `end_id`. Null document
    ids are preserved, duplicate rows are each packed, and other columns are ignored.
    """
    tokenizer_path = Path(tokenizer_file or default_tokenizer_file())
    if tokenizer_path.stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_path} is too large to be a tokenizer")
    encoder = WorkerSingleton(
        examples.sparkSession,
        partial(Encoder, tokenizer_path.read_text(encoding="utf-8")),
    )

    n_rows = examples.count()
    n_partitions = max(
        1, min(get_shuffle_partitions(examples), 2 * n_rows // pool_size)
    )
    text_exprs = {"prompt": prompt or "''", "text": "text"}
    normalized_df = examples.selectExpr(
        "bigint(doc_id) AS doc_id",
        *(
            f"make_valid_utf8(coalesce({column}, '')) AS {name}"
            for name, column in text_exprs.items()
        ),
    )
    schema = ", ".join(
        f"{name} {'binary' if name == 'ids' else 'bigint'}" for name in _COLUMNS
    )
    return (
        _with_partition_key(
            normalized_df, n_partitions, max(n_rows // n_partitions, pool_size)
        )
        .repartition(n_partitions, "lot")
        .sortWithinPartitions("lot", "doc_id")
        .mapInArrow(
            partial(_pack_partition, encoder, limits, end_id, pool_size), schema
        )
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate `pack` output into one row per sequence: unpadded `ids`, and `segments` for attention and loss masks."""
    sorted_chunks_expr = (
        "sort_array(collect_list(struct(offset, length, loss_tokens, doc_id, ids)))"
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(*alias_exprs(pieces=sorted_chunks_expr))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "transform(pieces, p -> struct(p.doc_id, p.offset, p.length, p.loss_tokens)) AS segments",
        )
    )


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Greedily pack the rows of `demands` and yield each bin's row indices. Every row must fit in an empty bin.

    Of the items that still fit, each step picks the one that maximizes the dot product of its demand and the bin's
    remaining capacity, both normalized by `capacity`. This prefers large items and those that use the bin's least
    utilized dimensions.
    """
    unique_demands, group_ids = np.unique(demands, axis=0, return_inverse=True)
    pending: list[list[int]] = [[] for _ in unique_demands]
    for item, group_id in enumerate(group_ids.ravel().tolist()):
        pending[group_id].append(item)
    demands_by_dim = unique_demands.T.copy()
    weights = unique_demands / capacity**2
    n_pending = len(demands)
    while n_pending:
        remaining_capacity, items = capacity.copy(), []
        while (
            fits := (demands_by_dim <= remaining_capacity[:, None]).all(axis=0)
        ).any():
            best_group = np.where(fits, weights @ remaining_capacity, -1).argmax()
            items.append(pending[best_group].pop())
            remaining_capacity -= unique_demands[best_group]
            if not pending[best_group]:
                demands_by_dim[:, best_group] = capacity + 1
        if not items:
            raise ValueError("an item is larger than a bin")
        n_pending -= len(items)
        yield items


def _with_partition_key(
    examples: DataFrame, n_partitions: int, skew_threshold: int
) -> DataFrame:
    """Add the hash partition key `lot`, and `copies`, the number of input rows that each row represents.

    Duplicate rows hash to the same partition. To avoid skew, duplicates of ids with more than `skew_threshold`
    rows are pre-aggregated into a count, which is then split across salted keys.
    """
    hash_cols = "doc_id, prompt, text"
    id_hash = F.expr("xxhash64(isnull(doc_id), doc_id)")
    # Fewer than `n_partitions` ids can exceed the average partition size, so they are safe to collect.
    hot_keys = [
        key
        for key, _ in examples.groupBy(id_hash)
        .count()
        .filter(f"count > {skew_threshold}")
        .collect()
    ]
    unsalted_df = examples.selectExpr(
        "*", f"xxhash64({hash_cols}) AS lot", "1L AS copies"
    )
    if not hot_keys:
        return unsalted_df
    salted_df = (
        examples.filter(id_hash.isin(hot_keys))
        .groupBy(*examples.columns)
        .agg(*alias_exprs(n_rows="count(*)"))
        .selectExpr(
            "*", f"explode(sequence(0L, least(n_rows, {n_partitions}) - 1)) AS share"
        )
        .selectExpr(
            *examples.columns,
            f"xxhash64({hash_cols}, share)",
            f"ceil((n_rows - share) / {n_partitions})",
        )
    )
    return unsalted_df.filter(~id_hash.isin(hot_keys)).union(salted_df)


def _pack_partition(
    encoder: WorkerSingleton[Encoder],
    limits: SequenceLimits,
    end_id: int,
    pool_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = _tokenize_and_chunk(encoder.get(), limits, end_id, batches)
    sequence_ids = count(TaskContext.get().partitionId() << _SEQUENCE_BITS)
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    while pool := list(islice(chunks, pool_size)):
        packed_rows = []
        for items in pack_bins_by_dot_product(
            np.array([(chunk.length, 1, chunk.loss_tokens) for chunk in pool]), capacity
        ):
            sequence_id, offset = next(sequence_ids), 0
            for item in items:
                packed_rows.append((sequence_id, offset, *pool[item]))
                offset += pool[item].length
        yield pa.record_batch(
            list(map(pa.array, zip(*packed_rows), _COLUMNS.values())), list(_COLUMNS)
        )


def _tokenize_and_chunk(
    encoder: Encoder,
    limits: SequenceLimits,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_Chunk]:
    eos_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    for batch in split_batches(batches, _ENCODE_BATCH_BYTES):
        encoded = encoder.encode(batch["prompt"]), encoder.encode(batch["text"])
        for doc_id, copies, prompt, text in zip(
            batch["doc_id"].to_pylist(), batch["copies"].to_pylist(), *encoded
        ):
            for _ in range(copies):
                yield from _split_example(
                    doc_id,
                    prompt + text + eos_bytes,
                    len(prompt) // TOKEN_ID_DTYPE.itemsize,
                    limits,
                )


def _split_example(
    doc_id: int | None, ids: bytes, prompt_tokens: int, limits: SequenceLimits
) -> Iterator[_Chunk]:
    start = 0
    n_tokens = len(ids) // TOKEN_ID_DTYPE.itemsize
    while start < n_tokens:
        loss_start = max(start, prompt_tokens)
        end = min(n_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        chunk_ids = ids[start * TOKEN_ID_DTYPE.itemsize : end * TOKEN_ID_DTYPE.itemsize]
        yield _Chunk(
            doc_id, start, end - start, max(end - loss_start, 0), n_tokens, chunk_ids
        )
        start = end
