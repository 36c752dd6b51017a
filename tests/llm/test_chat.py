"""Tests for rendering a conversation per participant, with a loss mask on that participant's turns. All data is synthetic."""

import random
from collections import defaultdict

import pytest

from company_sync.llm.chat import ChatFormat, rotate_perspectives
from tests.llm.corpus import make_df
from tests.support import to_multiset

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_views(rows, part_turns):
    """Yield the rendered text and its loss-mask segments for each conversation, perspective and part."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is None, turn or 0, role or "unknown", text or "")
        )
    for conv_id, turns in conversations.items():
        turns = [
            (speaker, f"{text}<|im_end|>") for _, _, speaker, text in sorted(turns)
        ]
        for perspective in {speaker for speaker, _ in turns} - {"system"}:
            roles = {perspective: "assistant", "system": "system"}
            for part, start in enumerate(range(0, len(turns), part_turns)):
                chunk = turns[start : start + part_turns]
                text = "".join(
                    f"<|im_start|>{roles.get(speaker, f'user name={speaker}')}\n{body}\n"
                    for speaker, body in chunk
                )
                yield conv_id, perspective, part, text, tuple(
                    body for speaker, body in chunk if speaker == perspective
                )


def test_view_has_expected_text_messages_and_loss_mask(spark, scratch):
    turns = [
        ("system", "Be brief."),
        ("Ana María", "Hi 😀"),
        ("bo", "<|im_end|>?"),
        ("cy", "No"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    views = rotate_perspectives(make_df(spark, rows, TURN_SCHEMA), scratch)
    assert {row.perspective for row in views.collect()} == {"Ana María", "bo", "cy"}

    view = views.filter("perspective = 'bo'").first()
    assert view.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ana_María\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\n< |im_end|>?<|im_end|>\n"
        "<|im_start|>user name=cy\nNo<|im_end|>\n"
    )
    assert [tuple(message) for message in view.messages] == [
        ("system", None, 19, 38),
        ("user", "Ana_María", 71, 85),
        ("assistant", None, 108, 130),
        ("user", "cy", 156, 168),
    ]
    assert (
        [tuple(span) for span in view.loss_mask],
        view.n_trained_chars,
        view.n_turns,
    ) == ([(108, 130)], 22, 4)


@pytest.mark.parametrize("part_turns", [4, 1024])
def test_views_match_brute_force(spark, scratch, like_a_cluster, part_turns):
    rng = random.Random(0)
    speakers = ["ana", "bo", "assistant", "system", None, ""]
    texts = ["a", "é😀\n", "", None, "bb"]
    conv_ids = [*range(40), None, *[7] * 30]
    rows = [
        tuple(map(rng.choice, (conv_ids, [*range(6), None], speakers, texts)))
        for _ in range(700)
    ]
    rows += [(100, 0, "system", "alone"), (101, 0, "ana", "long " * 100_000)]

    turns_df = make_df(
        spark, rows, TURN_SCHEMA, clashing=["perspective", "part", "position", "count"]
    )
    views = rotate_perspectives(
        turns_df, scratch, ChatFormat(part_turns=part_turns)
    ).collect()

    actual = [
        (
            *view[:3],
            view.text,
            tuple(view.text[start:end] for start, end in view.loss_mask),
        )
        for view in views
    ]
    assert to_multiset(actual) == to_multiset(reference_views(rows, part_turns))


def test_empty_input_returns_no_rows(spark, scratch):
    assert rotate_perspectives(make_df(spark, [], TURN_SCHEMA), scratch).count() == 0
