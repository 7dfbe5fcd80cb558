"""Packing: an exact round trip under all three limits. The instructions are made up for the tests."""

import os
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.packing import (
    SequenceLimits,
    pack_bins_by_dot_product,
    pack,
    assemble_sequences,
)
from skyledger.llm.tokens import TOKEN_ID_DTYPE, Encoder, default_tokenizer_file
from tests.llm.corpora import make_documents_df, sort_rows, generate_text
from tests.support import connect_duckdb


def load_reference_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return load_reference_encoder(default_tokenizer_file())


def group_contiguous_pieces(pieces: list, key_col: str, offset_col: str) -> dict:
    """Group pieces by `key_col` and assert that each group is contiguous in `offset_col`, starting at 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [piece[offset_col] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group[:-1]),
        ]
    return groups


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = Random(2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [
        *"  \n\t\r\v\f\x1c\0\x7f'.aé1ßà",
        " ",
        " ",
        "　",
        "\x85",
        "'s",
        "the",
        "🌧",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)
    ] + ["a" * 5000]
    encoder = Encoder(Path(path).read_text(encoding="utf-8"))
    expected = list(map(load_reference_encoder(path), texts))
    for _ in range(2):
        assert [
            np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
            for ids in encoder.encode(pa.array(texts))
        ] == expected


def test_bin_packing_prefers_item_aligned_with_remaining_capacity():
    # The first item leaves capacity for 20 tokens and 38 loss tokens, so only one of the other two fits.
    demands = np.array([(80, 1, 2), (20, 1, 1), (15, 1, 15)])
    assert list(pack_bins_by_dot_product(demands, np.array([100, 4, 40]))) == [
        [0, 2],
        [1],
    ]
    loss_heavy, token_heavy = (36, 1, 36), (60, 1, 3)
    assert (
        len(
            list(
                pack_bins_by_dot_product(
                    np.array([loss_heavy] * 5 + [token_heavy] * 5),
                    np.array([100, 4, 40]),
                )
            )
        )
        == 5
    )


def test_instruction_packing_respects_all_sequence_limits(spark, encode):
    rng = Random(8)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    word_counts = [0, 1, 1, 3, 8, 30, 70]
    rows = [
        (
            k,
            generate_text(rng, rng.choice(word_counts)),
            generate_text(rng, rng.choice(word_counts)),
        )
        for k in range(300)
    ]
    rows += [(300, None, None), (None, "question", "answer")]
    examples_df = spark.createDataFrame(
        rows, "doc_id bigint, question string, text string"
    )
    pieces = pack(examples_df, limits, prompt="question", pool_size=100).collect()

    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, question, answer in rows:
        doc_pieces, target_ids = pieces_by_doc[doc_id], [*encode(answer), 0]
        assert (
            np.frombuffer(
                b"".join(piece.ids for piece in doc_pieces), TOKEN_ID_DTYPE
            ).tolist()
            == encode(question) + target_ids
        )
        loss_mask = [
            pos >= piece.length - piece.loss_tokens
            for piece in doc_pieces
            for pos in range(piece.length)
        ]
        assert loss_mask == [False] * len(encode(question)) + [True] * len(target_ids)
        assert (len(doc_pieces) == 1) == (
            len(loss_mask) <= limits.tokens and len(target_ids) <= limits.loss_tokens
        )
    sequence_usage = [
        (
            sum(piece.length for piece in group),
            len(group),
            sum(piece.loss_tokens for piece in group),
        )
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert np.max(sequence_usage, axis=0).tolist() == [128, 4, 48]
    repacked_df = pack(
        examples_df.repartition(5), limits, prompt="question", pool_size=100
    )
    assert sort_rows(repacked_df.collect()) == sort_rows(pieces)


def test_edge_case_documents_round_trip_through_sequences(spark, encode):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, generate_text(Random(1), 30_000)),
    ]
    actual = defaultdict(list)
    for sequence in assemble_sequences(pack(make_documents_df(spark, rows))).collect():
        for doc_id, offset, length, _ in sequence.segments:
            actual[doc_id] += np.frombuffer(sequence.ids, TOKEN_ID_DTYPE)[
                offset : offset + length
            ].tolist()
    expected = {
        doc_id: [*encode(text), 0] * (2 if doc_id == 3 else 1) for doc_id, text in rows
    }
    assert {key: sorted(ids) for key, ids in actual.items()} == {
        key: sorted(ids) for key, ids in expected.items()
    }


def test_empty_input_returns_no_pieces(spark):
    assert pack(make_documents_df(spark, [])).collect() == []


def test_query_packs_sample_with_low_padding(spark, sample_dir, encode):
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in (
        connect_duckdb(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        ids = np.array([*encode(text), 0], TOKEN_ID_DTYPE)
        assert sum(piece.length for piece in pieces_by_doc[doc_id]) == len(ids)
        for piece in pieces_by_doc[doc_id]:
            assert (piece.doc_tokens, piece.ids_crc32) == (
                len(ids),
                zlib.crc32(ids[piece.start :][: piece.length]),
            )
    lengths = [
        sum(piece.length for piece in group)
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert max(lengths) <= 1024 and sum(lengths) >= 0.98 * 1024 * len(lengths)


def test_heavily_duplicated_rows_are_spread_across_tasks(spark):
    rows = [(None, "the same again")] * 301 + [(7, "and this")] * 250 + [(None, "once")]
    rows += [(doc_id, f"text {doc_id}") for doc_id in range(100, 400)]
    pieces = pack(make_documents_df(spark, rows), pool_size=16).collect()
    assert sort_rows([piece.doc_id] for piece in pieces) == sort_rows(
        [doc_id] for doc_id, _ in rows
    )
    for doc_id, n_rows in ((None, 302), (7, 250)):
        task_ids = [
            piece.sequence_id >> 36 for piece in pieces if piece.doc_id == doc_id
        ]
        assert max(map(task_ids.count, set(task_ids))) < 0.6 * n_rows
