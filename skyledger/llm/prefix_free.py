"""Suffix array construction for repetitive text using prefix-free parsing (Boucher, Gagie, Kuhnle, Manzini et al., 2019)."""

from __future__ import annotations

import numpy as np

from skyledger.llm.buffers import (
    counts_to_offsets,
    sliding_values,
    concat_ranges,
    find_run_starts,
)

# A trigger is a window of this many bytes whose hash falls in the lowest 1 / _PERIOD of the hash range.
_TRIGGER_BYTES = 8
_PERIOD = 96
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = 7


def suffix_array(text: np.ndarray, period: int = _PERIOD) -> np.ndarray:
    """Return the start offsets of all suffixes of a non-empty byte array, in lexicographic order.

    The text is split into phrases that extend from one trigger to the end of the next. Duplicate passages are
    therefore split identically, and phrase suffixes longer than a trigger form a prefix-free set. Text suffixes
    can then be ordered by their phrase suffix, with ties broken by the sequence of phrases that follows. Only
    the dictionary of distinct phrases and the short parse need to be suffix-sorted.
    """
    starts, dictionary, parse = _parse_phrases(text, period)
    lengths = np.array([len(phrase) for phrase in dictionary])
    offsets = counts_to_offsets(lengths)
    suffix_rank = _rank_dictionary_suffixes(
        b"".join(dictionary), np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])
    )
    parse_rank = _rank_suffixes(
        suffix_rank[offsets[parse]], np.arange(len(parse), 0, -1), depth=1
    )

    suffix_counts = np.diff(starts, append=len(text))
    next_rank = np.append(parse_rank[1:] + 1, 0)
    return np.argsort(
        suffix_rank[concat_ranges(offsets[parse], suffix_counts)] * (len(parse) + 1)
        + np.repeat(next_rank, suffix_counts)
    )


def _parse_phrases(
    text: np.ndarray, period: int
) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Return the phrase start offsets, the dictionary of distinct phrases, and each phrase's dictionary index."""
    # Reading each window as a single integer makes this a base-256 Karp-Rabin hash.
    rolling_hash = (
        sliding_values(text, ">u8")[1 : max(len(text) - _TRIGGER_BYTES + 1, 1)]
        * _MULTIPLIER
    )
    triggers = np.flatnonzero(~rolling_hash < (2**64 - 1) // period) + 1
    starts = np.append(0, triggers)
    ends = np.append(triggers + _TRIGGER_BYTES, len(text))
    raw, phrase_ids = text.tobytes(), {}
    parse = [
        phrase_ids.setdefault(raw[start:end], len(phrase_ids))
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return starts, list(phrase_ids), np.array(parse)


def _rank_dictionary_suffixes(phrases: bytes, suffix_lengths: np.ndarray) -> np.ndarray:
    """Rank every phrase suffix, using a short prefix and its length as the initial sort key."""
    prefix_lengths = np.minimum(suffix_lengths, _FIRST_BYTES).view(np.uint64)
    unused_bits = 64 - 8 * prefix_lengths
    prefixes = (
        sliding_values(np.frombuffer(phrases, np.uint8), ">u8")
        >> unused_bits
        << unused_bits
    )
    return _rank_suffixes(prefixes | prefix_lengths, suffix_lengths, _FIRST_BYTES)


def _rank_suffixes(
    keys: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the inverse suffix array of concatenated strings by prefix doubling. Equal suffixes share a rank.

    `keys` must order the suffixes by their first `depth` symbols.
    """
    rank = np.zeros(len(keys), np.int64)
    tied = np.arange(len(keys))
    slots = tied
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        group_starts = find_run_starts(keys[order])
        group_sizes = np.diff(group_starts, append=len(tied))
        rank[tied] = np.repeat(slots[group_starts], group_sizes)
        unresolved = np.repeat(
            (group_sizes > 1) & (suffix_lengths[tied[group_starts]] >= depth),
            group_sizes,
        )
        tied, slots = tied[unresolved], slots[unresolved]
        next_rank = np.where(
            suffix_lengths[tied] > depth, rank.take(tied + depth, mode="clip") + 1, 0
        )
        keys = rank[tied] * (len(rank) + 1) + next_rank
        depth *= 2
    return rank
