"""Hamming search on blocks of 64-bit fingerprints. By the pigeonhole principle, close fingerprints share a block."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np

from skyledger.llm.buffers import mix64, counts_to_offsets, concat_ranges

FINGERPRINT_BITS = 64


def build_block_masks(n_blocks: int) -> list[int]:
    """Return bit masks that split a fingerprint into blocks of nearly equal width."""
    boundaries = [FINGERPRINT_BITS * k // n_blocks for k in range(n_blocks + 1)]
    return [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]


def build_flip_masks(
    max_flips: int, block_mask: int = (1 << FINGERPRINT_BITS) - 1
) -> list[int]:
    """Return every submask of `block_mask` with at most `max_flips` bits set."""
    bits = [1 << k for k in range(FINGERPRINT_BITS) if block_mask >> k & 1]
    return [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]


def unpack_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits."""
    return np.unpackbits(
        hashes.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def majority_vote(bit_counts: np.ndarray, n_hashes: np.ndarray | int) -> np.ndarray:
    """Compute a SimHash from each row of 64 bit counts. A bit is set if more than half of the hashes have it set."""
    return np.packbits(
        bit_counts > np.reshape(n_hashes // 2, (-1, 1)), bitorder="little"
    ).view("<u8")


class MultiIndex:
    """Multi-index hash table that finds all fingerprints in a query's group within Hamming distance `radius`.

    Any match differs from the query by at most `radius // n_blocks` bits in at least one block. That distance is
    split between indexing and lookup: each block is indexed under its neighbors within half the distance, and a
    query probes its own neighbors within the other half.
    """

    def __init__(
        self,
        fingerprints: np.ndarray,
        group_ids: np.ndarray,
        radius: int,
        n_blocks: int,
    ):
        self._fingerprints = fingerprints
        self._classes = group_ids
        self._radius = radius
        self._tables = []
        for mask, index_flips, probe_flips in _iter_block_flip_masks(radius, n_blocks):
            n_slots = 2 << (len(fingerprints) * len(index_flips)).bit_length()
            slots = _slots(fingerprints & mask, group_ids, index_flips, n_slots)
            offsets = counts_to_offsets(np.bincount(slots, minlength=n_slots)).astype(
                np.int32
            )
            self._tables.append(
                (
                    mask,
                    probe_flips,
                    offsets,
                    (np.argsort(slots) // len(index_flips)).astype(np.int32),
                )
            )

    @staticmethod
    def entries_per_fingerprint(radius: int, n_blocks: int) -> int:
        """Return the number of index entries per fingerprint. Each entry takes at most 20 bytes."""
        return sum(
            len(index_flips)
            for _, index_flips, _ in _iter_block_flip_masks(radius, n_blocks)
        )

    def search(
        self, fingerprints: np.ndarray, group_ids: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return (distance, query index, stored index) for every pair within the radius, closest first."""
        matches = set()
        for mask, probe_flips, offsets, postings in self._tables:
            slots = _slots(
                fingerprints & mask, group_ids, probe_flips, len(offsets) - 1
            )
            counts = offsets[slots + 1] - offsets[slots]
            hits = np.flatnonzero(counts)
            query_idx = np.repeat(hits // len(probe_flips), counts[hits])
            stored_idx = postings[concat_ranges(offsets[slots[hits]], counts[hits])]
            distance = np.bitwise_count(
                fingerprints[query_idx] ^ self._fingerprints[stored_idx]
            )
            is_match = (distance <= self._radius) & (
                group_ids[query_idx] == self._classes[stored_idx]
            )
            matches.update(
                zip(
                    distance[is_match].tolist(),
                    query_idx[is_match].tolist(),
                    stored_idx[is_match].tolist(),
                )
            )
        return sorted(matches)


def _iter_block_flip_masks(
    radius: int, n_blocks: int
) -> Iterator[tuple[np.uint64, np.ndarray, np.ndarray]]:
    """Yield each block's mask, its flip masks for indexing and its flip masks for probing."""
    block_radius = radius // n_blocks
    for mask in build_block_masks(n_blocks):
        index_flips, probe_flips = (
            np.array(build_flip_masks(max_flips, mask), np.uint64)
            for max_flips in (block_radius - block_radius // 2, block_radius // 2)
        )
        yield np.uint64(mask), index_flips, probe_flips


def _slots(
    blocks: np.ndarray, group_ids: np.ndarray, flip_masks: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return the hash table slot for each block and flip mask pair. Collisions only add extra candidates."""
    keys = (blocks ^ mix64(group_ids.astype(np.uint64)))[:, None] ^ flip_masks
    return mix64(keys.ravel()).view(np.int64) & (n_slots - 1)
