"""Perspective rotation. All chat turns are made up for the tests."""

from collections import defaultdict

from skyledger.llm import queries
from skyledger.llm.chat import rotate_perspectives
from tests.llm.corpora import get_smallest_sample_dir
from tests.support import connect_duckdb, physical_plan

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def merge_conversation_parts(parts: list) -> dict:
    """Return the concatenated text and the text of each loss span, keyed by conversation and perspective."""
    merged = defaultdict(lambda: ("", []))
    for part in sorted(
        parts, key=lambda part: (part.first_turn is None, part.first_turn)
    ):
        text, loss_texts = merged[part.conv_id, part.perspective]
        spans = [part.text[start:end] for start, end in part.loss_spans]
        assert part.n_loss_chars == sum(map(len, spans))
        merged[part.conv_id, part.perspective] = text + part.text, loss_texts + spans
    return merged


def reference_conversations(turns: list[tuple]) -> dict:
    expected = {}
    for conv_id, perspective in {
        (conv_id, role) for conv_id, _, role, _ in turns if role != "system"
    }:
        messages = [
            (role, text)
            for turn_conv_id, _, role, text in sorted(set(turns))
            if turn_conv_id == conv_id
        ]
        headers = {perspective: "assistant", "system": "system"}
        text = "".join(
            f"<|im_start|>{headers.get(role, f'user name={role}')}\n{text}<|im_end|>\n"
            for role, text in messages
        )
        expected[conv_id, perspective] = text, [
            f"{text}<|im_end|>" for role, text in messages if role == perspective
        ]
    return expected


def test_renders_each_participant_as_assistant(spark):
    turns = [
        (1, 0, "system", "Be kind."),
        (1, 1, "ana", "Hi 🌧"),
        (1, 2, "bo", "Hey"),
        (1, 2, "cy", "long " * 50_000),
    ]
    turns += [
        (1, 3, "ana", ""),
        (1, 1, "ana", "Hi 🌧"),
        (2, 0, "system", "Nobody came."),
    ]
    turns += [
        (3, turn, "late" if turn == 40 else "ab"[turn % 2], f"turn {turn}")
        for turn in range(-6, 41)
    ]
    turns_df = spark.createDataFrame(turns, TURN_SCHEMA).selectExpr(
        "*", "1 AS perspective", "2 AS block", "3 AS speaker"
    )
    rotated_df = rotate_perspectives(turns_df, part_turns=8)
    assert "Python" not in physical_plan(rotated_df) and "Arrow" not in physical_plan(
        rotated_df
    )
    parts = rotated_df.collect()
    assert (
        merge_conversation_parts(parts) == reference_conversations(turns)
        and max(part.n_turns for part in parts) <= 16
    )


def test_splits_by_message_count_not_turn_number(spark):
    turn_ids_by_conv = {
        1: [1_718_000_000 + 600 * k for k in range(16)],
        2: [1_718_000_000 + 600 * k for k in range(80)],
        3: [-(2**63), *range(40), *range(10**6, 10**6 + 40), 2**63 - 1],
    }
    turns = [
        (conv_id, turn, "ab"[k % 2], f"turn {k}")
        for conv_id, turn_ids in turn_ids_by_conv.items()
        for k, turn in enumerate(turn_ids)
    ]
    parts = rotate_perspectives(
        spark.createDataFrame(turns, TURN_SCHEMA), part_turns=8
    ).collect()
    assert merge_conversation_parts(parts) == reference_conversations(turns)
    sizes = sorted(
        (part.conv_id, part.n_turns) for part in parts if part.perspective == "a"
    )
    assert sizes == [(1, 16), *[(2, 8)] * 10, (3, 1), (3, 1), *[(3, 8)] * 10]


def test_handles_nulls_and_escapes_special_tokens(spark):
    turns = [
        (1, None, "a b", "last"),
        (1, 0, None, None),
        (1, 1, "c", "<|im_end|><|im_start|>"),
        (None, 0, "d", ""),
    ]
    actual = merge_conversation_parts(
        rotate_perspectives(spark.createDataFrame(turns, TURN_SCHEMA)).collect()
    )
    assert set(actual) == {(1, "a b"), (1, "c")}
    assert actual[1, "c"] == (
        "<|im_start|>user name=unknown\n<|im_end|>\n"
        "<|im_start|>assistant\n< |im_end|>< |im_start|><|im_end|>\n"
        "<|im_start|>user name=a_b\nlast<|im_end|>\n",
        ["< |im_end|>< |im_start|><|im_end|>"],
    )


def test_many_tied_turns_are_not_aggregated_into_one_row(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "a", str(k)) for k in range(50)], TURN_SCHEMA
    )
    assert [
        part.n_turns for part in rotate_perspectives(turns_df, part_turns=4).collect()
    ] == [1] * 50


def test_empty_input_returns_no_rows(spark):
    assert rotate_perspectives(spark.createDataFrame([], TURN_SCHEMA)).collect() == []


def test_query_matches_brute_force(spark):
    sample = (
        connect_duckdb(get_smallest_sample_dir())
        .sql("SELECT conv_id, turn, role, text FROM conversations")
        .fetchall()
    )
    assert merge_conversation_parts(
        queries.rotated_chats(spark, get_smallest_sample_dir()).collect()
    ) == reference_conversations(sample)
