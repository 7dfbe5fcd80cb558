"""Vectorized tokenization, hashing and run detection on Arrow buffers, shared by the operators within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Lookup tables that map each byte to 1 if it is part of a word and 0 otherwise.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], about_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into roughly `about_bytes` of `text` to keep intermediate arrays small."""
    for batch in filter(len, batches):
        slice_ids = flatten_texts(batch["text"])[1][:-1] // about_bytes
        for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, with the total length appended."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + count) for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any key differs from its previous value, including the first index."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true flags, splitting runs at `offsets`."""
    continues_run = np.zeros(len(flags) + 1, bool)
    continues_run[1:-1] = flags[1:] & flags[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(flags & ~continues_run[:-1]),
        np.flatnonzero(flags & ~continues_run[1:]) + 1,
    )


def sliding_values(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the `dtype` value starting at each byte offset, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, using the SplitMix64 multipliers."""
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(29)
    return values


def hash_words(
    texts: pa.Array, word_byte_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and the offsets delimiting each text's words."""
    data, offsets = flatten_texts(texts)
    starts, ends = find_true_runs(
        np.frombuffer(data.tobytes().translate(word_byte_table), bool), offsets
    )
    n_chunks = (ends - starts + 7) // 8
    chunk_offsets = counts_to_offsets(n_chunks)
    chunk_starts = np.repeat(starts - 8 * chunk_offsets[:-1], n_chunks) + 8 * np.arange(
        chunk_offsets[-1]
    )
    remaining_bytes = (np.repeat(ends, n_chunks) - chunk_starts).view(np.uint64)
    chunks = sliding_values(data, "<u8")[chunk_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(mix64(chunks) + remaining_bytes))]
    )
    return np.diff(prefix_sums[chunk_offsets]), np.searchsorted(starts, offsets)


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of `length` symbols. Symbols may be bytes or hashes."""
    if len(symbols) < length:
        return np.zeros(0, np.uint64)
    if symbols.dtype == np.uint8 and length >= 8:
        hashes = sliding_values(symbols, "<u8")[: len(symbols) - 7].copy()
        hashed_length = 8
    else:
        hashes = symbols.astype(np.uint64)
        hashed_length = 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = mix64(hashes[:-step] + np.uint64(hashed_length)) + hashes[step:]
        hashed_length += step
    return mix64(hashes)
