"""Batch encoding of text to token ids."""

from __future__ import annotations

import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from skyledger.llm.buffers import flatten_texts, counts_to_offsets

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 600_000
_WORD_BATCH_SIZE = 256
_ASCII_WHITESPACE = list(b" \t\n\v\f\r")
# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def default_tokenizer_file() -> str:
    """Return the path of the 50k byte-level BPE tokenizer file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes text with a `tokenizers` JSON definition.

    No special tokens are added, and special-token strings in the input are encoded as ordinary text.

    A plain byte-level BPE never merges across word boundaries. For such tokenizers, each distinct word is encoded
    once and cached, which produces the same ids many times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(self._tokenizer)
        self._remembered: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text as packed bytes. Texts must be non-null."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ]
        data, offsets = flatten_texts(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        encoded_words = self._encode_words(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flatten_texts(
            pa.array(encoded_words, pa.large_binary()).take(words.indices)
        )
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(id_offsets[np.searchsorted(boundaries, offsets)])
        ]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded_words = list(map(self._remembered.get, words))
        cache_misses = [k for k, ids in enumerate(encoded_words) if ids is None]
        for start in range(0, len(cache_misses), _WORD_BATCH_SIZE):
            batch_indices = cache_misses[start : start + _WORD_BATCH_SIZE]
            for k, ids in zip(
                batch_indices, self._encode_afresh([words[k] for k in batch_indices])
            ):
                encoded_words[k] = ids
                if (
                    len(self._remembered) < _WORD_CACHE_SIZE
                    and len(ids) <= 16 * TOKEN_ID_DTYPE.itemsize
                ):
                    self._remembered[words[k]] = ids
        return encoded_words

    def _encode_afresh(self, words: list[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            [[word.decode() for word in words]],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        # Byte-level tokens cover each word exactly, so word boundaries can be recovered from token lengths.
        word_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]),
            counts_to_offsets(list(map(len, words))),
        )
        id_bytes = ids.tobytes()
        return [
            id_bytes[start:end]
            for start, end in pairwise(
                (word_offsets * TOKEN_ID_DTYPE.itemsize).tolist()
            )
        ]


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(
            tokenizer.token_to_id(char) is not None
            for char in pre_tokenizers.ByteLevel.alphabet()
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level pre-tokenizer always splits, regardless of the wider context.

    These are the first whitespace after a visible character, and any space followed by non-whitespace.
    """
    candidates = np.flatnonzero(data[1:-1] <= 0x20) + 1
    prev_byte = data[candidates - 1]
    curr_byte = data[candidates]
    next_byte = data[candidates + 1]
    ends_word = (
        (prev_byte > 0x20)
        & (prev_byte < 0x7F)
        & np.isin(curr_byte, _ASCII_WHITESPACE, kind="table")
    )
    starts_word = (curr_byte == 0x20) & ~np.isin(
        next_byte, _WHITESPACE_LEAD_BYTES, kind="table"
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[candidates[ends_word | starts_word & ~is_boundary[candidates + 1]]] = (
        True
    )
    return np.flatnonzero(is_boundary)
