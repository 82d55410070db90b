"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest

from legwork.llm.chat_format import ChatTemplate, chat_digests, format_chats, unescape
from legwork.sources.frames import create_literal_df
from tests.llm.corpora import EDGE_CASE_TEXTS, get_physical_plan

SCHEMA = "conv_id long, turn long, role string, text string"


def test_formatted_text_and_loss_mask(spark):
    turns = [(1, 1, "assistant", "é</turn>"), (1, 0, "user", "a\\b")]
    formatted_df = format_chats(
        create_literal_df(spark, turns, SCHEMA).selectExpr("*", "'x' AS part")
    )
    assert get_physical_plan(formatted_df).count("Exchange") == 1
    row = formatted_df.first()
    assert row.text == "<turn>user\na\\\\b</turn>\n<turn>assistant\né<\\/turn></turn>\n"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["é<\\/turn>"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|end|>")]
)
def test_arbitrary_content_round_trips_without_turn_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        "\\",
        "<",
        "\n",
        "é",
        "🙂",
        "assistant",
        template.opening,
        template.closing,
        "/turn>",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    chats = [
        [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(400)
    ]
    turns = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(turns)
    rows = format_chats(create_literal_df(spark, turns, SCHEMA), template).collect()
    assert len(rows) == len(chats)
    for row in rows:
        chat = chats[row.conv_id]
        assert template.read_turns(row.text) == chat
        assert (
            row.text.count(template.opening)
            == row.text.count(template.closing)
            == row.n_turns
        )
        loss_texts = [unescape(row.text[start:end]) for start, end in row.loss_spans]
        assert loss_texts == [text for role, text in chat if role == "assistant"]


def test_nulls_ties_and_duplicates(spark):
    turns = [
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, None, None, None),
    ] * 2
    (row,) = format_chats(create_literal_df(spark, turns, SCHEMA)).collect()
    expected = [("", "")] * 2 + [("user", "a")] * 2 + [("user", "b")] * 2
    assert (row.conv_id, row.loss_spans) == (None, [])
    assert ChatTemplate().read_turns(row.text) == expected
    assert chat_digests(format_chats(create_literal_df(spark, [], SCHEMA))).count() == 0


def test_splitting_large_conversation_preserves_digests(spark):
    texts = [text or "" for text in EDGE_CASE_TEXTS * 3]
    turns_df = create_literal_df(
        spark, [(5, i, "assistant", text) for i, text in enumerate(texts)], SCHEMA
    )
    parts_df = format_chats(turns_df, turns_per_block=12, bytes_per_part=200)
    assert parts_df.count() > 6
    (row,) = chat_digests(parts_df).collect()
    transcript = "".join(f"assistant\n{text}\n" for text in texts)
    assert (row.n_turns, row.turns_sha256) == (
        30,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )
    assert row.loss_sha256 == hashlib.sha256("".join(texts).encode()).hexdigest()
    assert row == chat_digests(format_chats(turns_df)).first()


@pytest.mark.parametrize(
    "markers", [("<", ">"), ("##a", "#b"), ("<a", "<ab"), ("<a\n", "<b")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
