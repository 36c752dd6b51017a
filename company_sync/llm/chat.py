"""Render each conversation as training text once per participant, with that participant as the assistant.

Uses only built-in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from company_sync.llm.expressions import let, cumulative_sums, total
from company_sync.llm.frames import text_or_empty
from company_sync.operators.sequences import add_row_number
from company_sync.sources.scratch import Scratch


@dataclass(frozen=True)
class ChatFormat:
    """Chat template for a message: `opening`, role, `` name=<speaker>`` (users only), newline, text and `closing`."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    #: The system speaker. It is not a participant: its turns keep their role and are never trained on.
    system: str = "system"
    #: Fallback name for a null or empty speaker.
    unnamed: str = "unknown"
    #: Maximum turns per part. Longer conversations are split into consecutive parts.
    part_turns: int = 1024

    def __post_init__(self) -> None:
        if min(len(self.opening), len(self.closing)) < 2 or self.part_turns < 1:
            raise ValueError(
                "the markers need two characters or more, and a part needs a turn"
            )


def rotate_perspectives(
    conversations_df: DataFrame,
    scratch: Scratch,
    chat_format: ChatFormat = ChatFormat(),
    *,
    speaker_col: str = "role",
) -> DataFrame:
    """Render conversations as training text, with one row per ``conv_id``, ``perspective`` and ``part``.

    The input needs ``conv_id``, ``turn``, `speaker_col` and ``text`` columns; other columns are ignored.

    In the output ``text``, the ``perspective`` speaker is the assistant and the other participants are named users.
    ``messages`` holds each turn's ``role``, ``name`` and the ``start`` and ``end`` offsets of its text plus closing
    marker (zero-based code points, end exclusive). ``loss_mask`` lists the assistant's spans, and
    ``n_trained_chars`` is their total length.

    Turns are sorted by turn number (nulls last), with ties broken by speaker and text. Duplicate rows are kept as
    separate turns. Null text is treated as empty, and text is never truncated. Markers inside a text or name are
    escaped with a space after their first character to prevent turn injection. Rows with a null ``conv_id`` form
    a single conversation. Conversations with only system turns produce no rows, and neither does empty input.
    """
    speaker = F.coalesce(
        F.nullif(text_or_empty(speaker_col), F.lit("")), F.lit(chat_format.unnamed)
    )
    text = text_or_empty("text")
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        speaker.alias("speaker"),
        text.alias("text"),
    )
    # Wrap the ID in a struct to make the joins null-safe.
    turns_df = conversations_df.select(
        F.struct("conv_id").alias("conversation"), turn.alias("turn")
    )
    counts_df = turns_df.groupBy("conversation").count()
    long_ids_df = scratch.keep(
        counts_df.filter(F.col("count") > chat_format.part_turns).select(
            "conversation"
        ),
        "long",
    )

    whole_df = _group_whole_conversations(
        turns_df.join(long_ids_df, "conversation", "left_anti")
    )
    split_df = _split_conversations(
        turns_df.join(long_ids_df, "conversation", "left_semi"),
        scratch,
        chat_format.part_turns,
    )
    perspectives_df = whole_df.unionByName(split_df).filter(
        F.col("perspective") != chat_format.system
    )
    messages = F.transform("turns", lambda x: _build_message(x, chat_format))
    rendered = let(
        messages, lambda bound_messages: _render_dialogue(bound_messages, chat_format)
    )
    return perspectives_df.select(
        "conversation.conv_id", "perspective", "part", F.inline(F.array(rendered))
    )


def _group_whole_conversations(turns_df: DataFrame) -> DataFrame:
    grouped_df = turns_df.groupBy("conversation").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    perspective = F.explode(F.array_distinct("turns.speaker"))
    return grouped_df.select(
        "*", F.lit(0).cast("long").alias("part"), perspective.alias("perspective")
    )


def _split_conversations(
    turns_df: DataFrame, scratch: Scratch, part_turns: int
) -> DataFrame:
    """Split long conversations into parts, numbering turns by range so no task holds more than one part at a time."""
    turns_df = add_row_number(turns_df, scratch, ["conversation", "turn"])
    speakers_df = turns_df.groupBy(
        "conversation", F.col("turn.speaker").alias("perspective")
    )
    speakers_df = scratch.keep(
        speakers_df.agg(F.min("position").alias("first")), "speakers"
    )
    offsets_df = scratch.keep(
        speakers_df.groupBy("conversation").agg(F.min("first").alias("first")), "firsts"
    )
    turns_df = turns_df.join(offsets_df, "conversation").withColumn(
        "part", F.expr(f"(position - first) div {part_turns}")
    )
    parts = turns_df.repartition("conversation", "part").groupBy("conversation", "part")
    return parts.agg(F.sort_array(F.collect_list("turn")).alias("turns")).join(
        speakers_df.drop("first"), "conversation"
    )


def _build_message(turn: Column, chat_format: ChatFormat) -> Column:
    """Build the message struct for a turn, assigning its role relative to the row's ``perspective``."""
    speaker = turn["speaker"]
    is_assistant = speaker == F.col("perspective")
    is_system = speaker == chat_format.system
    role = F.when(is_assistant, "assistant").when(is_system, "system").otherwise("user")
    name = F.when(
        role == "user",
        _strip_markers(F.regexp_replace(speaker, r"(?U)\s", "_"), chat_format),
    )
    header = F.concat(
        F.lit(chat_format.opening), F.concat_ws(" name=", role, name), F.lit("\n")
    )
    body = F.concat(
        _strip_markers(turn["text"], chat_format), F.lit(chat_format.closing)
    )
    return F.struct(
        role.alias("role"), name.alias("name"), header.alias("head"), body.alias("body")
    )


def _render_dialogue(messages: Column, chat_format: ChatFormat) -> Column:
    def render_message(message: Column) -> Column:
        return F.concat(message["head"], message["body"], F.lit(chat_format.separator))

    def to_span(message: Column, cumulative_length: Column) -> Column:
        end = cumulative_length - len(chat_format.separator)
        start = end - F.length(message["body"])
        return (
            message.dropFields("head", "body")
            .withField("start", start)
            .withField("end", end)
        )

    def build_result(segments: Column, spans: Column) -> Column:
        assistant_spans = F.filter(spans, lambda span: span["role"] == "assistant")
        return F.struct(
            F.size(spans).alias("n_turns"),
            F.array_join(segments, "").alias("text"),
            spans.alias("messages"),
            F.transform(
                assistant_spans, lambda span: span.dropFields("role", "name")
            ).alias("loss_mask"),
            total(
                F.transform(assistant_spans, lambda span: span["end"] - span["start"])
            ).alias("n_trained_chars"),
        )

    def assemble_dialogue(segments: Column) -> Column:
        ends = cumulative_sums(F.transform(segments, lambda segment: F.length(segment)))
        return let(
            F.zip_with(messages, ends, to_span),
            lambda spans: build_result(segments, spans),
        )

    return let(F.transform(messages, render_message), assemble_dialogue)


def _strip_markers(text: Column, chat_format: ChatFormat) -> Column:
    for marker in (chat_format.opening, chat_format.closing):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return text
