"""Chat formatting that renders a conversation as one training text per participant, entirely in Spark SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_exprs
from skyledger.llm.frames import MAX_ID, materialize
from skyledger.operators.skew import join_dimension, salted_join

_CHUNK_KEYS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `start`, a header, a newline, the content, `end` and a newline. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_speaker: str = "system"
    unknown_name: str = "unknown"


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 512,
) -> DataFrame:
    """Render each conversation in (conv_id, turn, `speaker_col`, text) once per participant.

    The participant in `perspective` gets the `assistant` role and everyone else gets `user name=...`. System
    messages keep their role. `loss_spans` holds the [start, end) code point ranges of `text` to train on: the
    participant's message contents and their end tokens. Special tokens inside content or names are escaped by
    inserting a space, so a speaker cannot inject a turn.

    Conversations with at most 2 * `part_turns` rows are rendered whole, regardless of turn numbering. To bound
    row and task size, longer ones are split into chunks of about `part_turns` messages. Concatenating the chunks
    in `first_turn` order gives the full text. If a single turn number exceeds the chunk size limit, each of its
    messages becomes a separate chunk.

    Rows are deduplicated, and ties are broken by speaker and text. Null turns sort last and null text is treated
    as empty. A null speaker is rendered as a user with an unknown name and is not a participant. Rows with a null
    `conv_id` and conversations without participants are dropped. Other columns are ignored.
    """
    messages = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.col(speaker_col).cast("string").alias("speaker"),
        *alias_exprs(
            turn="bigint(turn)",
            content="coalesce(text, '')",
            position=f"coalesce(bigint(turn), {MAX_ID})",
        ),
    )
    chunked_messages = _chunk_conversations(messages, part_turns)
    sorted_messages_expr = (
        "sort_array(collect_set(struct(isnull(turn) AS last, turn, speaker, content)))"
    )
    chunks = chunked_messages.groupBy(*_CHUNK_KEYS).agg(
        *alias_exprs(messages=sorted_messages_expr)
    )

    # Join only the chunk keys to participants, so the text is shuffled once, before it is replicated.
    participants = messages.filter(
        F.col("speaker") != template.system_speaker
    ).selectExpr("conv_id", "speaker AS perspective")
    perspectives = salted_join(
        materialize(chunked_messages.select(*_CHUNK_KEYS).distinct()),
        participants.distinct(),
        ["conv_id"],
        "part",
        "inner",
    )
    return _render_chunks(chunks.join(perspectives, _CHUNK_KEYS), template)


def _chunk_conversations(messages: DataFrame, part_turns: int) -> DataFrame:
    """Add a `part` column identifying each chunk of a conversation. Only turn number aggregates are shuffled.

    Each oversized chunk is split into three or more equal-width ranges of turn numbers. Evenly spaced turns need
    one pass, while clustered turns need a few.
    """
    salt_expr = "turn, speaker, content"
    chunk_stats = alias_exprs(
        n_rows="count(*)",
        low="min(position)",
        span="cast(max(position) AS decimal(20)) - min(position) + 1",
    )
    range_width = f"bigint(ceil(span / ceil(n_rows / {part_turns})))"
    range_start = (
        f"bigint(position - (cast(position AS decimal(20)) - low) % {range_width})"
    )
    chunked_messages = messages.selectExpr("*", "0L AS part")
    while True:
        oversized = materialize(
            chunked_messages.groupBy(*_CHUNK_KEYS)
            .agg(*chunk_stats)
            .filter(f"n_rows > {2 * part_turns}")
        )
        only_ties_remain = oversized.filter("span > 1").isEmpty()
        subchunk_id_expr = f"xxhash64({salt_expr})" if only_ties_remain else range_start
        chunked_messages = join_dimension(
            chunked_messages, oversized, _CHUNK_KEYS, salt_expr
        ).selectExpr(
            *messages.columns, f"if(isnull(n_rows), part, {subchunk_id_expr}) AS part"
        )
        if only_ties_remain:
            return chunked_messages


def _render_chunks(chunks: DataFrame, template: ChatTemplate) -> DataFrame:
    def build_segment(message: Column) -> Column:
        speaker = message["speaker"]
        is_assistant = speaker.eqNullSafe(F.col("perspective"))
        name = F.coalesce(
            _escape_special_tokens(F.regexp_replace(speaker, r"\s+", "_"), template),
            F.lit(template.unknown_name),
        )
        header = (
            F.when(is_assistant, "assistant")
            .when(speaker == template.system_speaker, "system")
            .otherwise(F.concat(F.lit("user name="), name))
        )
        return F.struct(
            F.concat(F.lit(template.start), header, F.lit("\n")).alias("head"),
            F.concat(
                _escape_special_tokens(message["content"], template),
                F.lit(template.end),
            ).alias("body"),
            is_assistant.alias("learned"),
        )

    loss_spans_expr = """aggregate(
        transform(segments, s -> named_struct('head', length(s.head), 'body', length(s.body), 'learned', s.learned)),
        named_struct('at', 0L, 'spans', cast(array() AS array<struct<start: bigint, end: bigint>>)),
        (done, s) -> named_struct(
            'at', done.at + s.head + s.body + 1,
            'spans', if(
                s.learned,
                concat(done.spans, array(named_struct('start', done.at + s.head, 'end', done.at + s.head + s.body))),
                done.spans)),
        done -> done.spans)"""
    return (
        chunks.select(
            "conv_id",
            "perspective",
            F.expr("messages[0].turn").alias("first_turn"),
            F.transform("messages", build_segment).alias("segments"),
        )
        .selectExpr(
            "* EXCEPT (segments)",
            "bigint(size(segments)) AS n_turns",
            r"concat_ws('', transform(segments, s -> concat(s.head, s.body, '\n'))) AS text",
            f"{loss_spans_expr} AS loss_spans",
        )
        .withColumn(
            "n_loss_chars",
            F.expr("aggregate(loss_spans, 0L, (n, span) -> n + span.end - span.start)"),
        )
    )


def _escape_special_tokens(text: Column, template: ChatTemplate) -> Column:
    for token in (template.start, template.end):
        text = F.replace(text, F.lit(token), F.lit(f"{token[0]} {token[1:]}"))
    return text
