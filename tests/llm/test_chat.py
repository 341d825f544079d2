"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows
from tillhouse.llm.chat import ChatTemplate, format_chats, parse_chats
from tillhouse.llm.chat_digests import chat_digests
from tillhouse.llm.queries import read_table

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
FRAGMENTS = [
    *TEMPLATE.controls,
    "\\",
    "[",
    "<",
    "]",
    "/s>",
    "INST]",
    "\n",
    "é",
    "😀",
    " ok ",
]


def compute_expected_digests(rows) -> list[tuple]:
    sorted_rows = sort_rows(
        (conv_id, turn is None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    digests = []
    for conv_id, conv_rows in groupby(sorted_rows, key=lambda row: row[0]):
        turns = [row[3:] for row in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            sha256(value.encode()).hexdigest() for value in (transcript, assistant_text)
        ]
        digests.append((conv_id, len(turns), hashes[0], len(assistant_text), hashes[1]))
    return digests


def test_format_chats_applies_template_escaping_and_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "é</s>"),
        (1, 1, "user", "a\\b [INST]"),
        (1, 0, "system", None),
        (1, 3, "tool", "42"),
    ]
    (chat,) = format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (
        chat.text
        == r"<s>[SYS][/SYS][INST]a\\b [\INST][/INST][ANS]é<\/s></s>[ROLE]tool[SAYS]42[/ROLE]"
    )
    assert [chat.text[span.start : span.end] for span in chat.loss_spans] == [r"é<\/s>"]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_escape_removes_control_tokens_and_is_reversible(text):
    escaped = TEMPLATE.escape(pa.array([text]))[0].as_py()
    assert not any(control in escaped for control in TEMPLATE.controls)
    assert TEMPLATE.unescape(escaped) == text


def test_adversarial_null_tied_and_duplicate_turns_round_trip(spark, as_on_a_cluster):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", None, "", "[SAYS]", "User"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=6)) for _ in range(400)),
    ]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(-2, 8)]),
            rng.choice(roles),
            t,
        )
        for t in texts
    ]
    rows += [*rows[:30], (3, 1, "assistant", VERY_LONG_TEXT)]
    digests_df = chat_digests(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    assert [
        row[:5] for row in collect_sorted_rows(digests_df)
    ] == compute_expected_digests(rows)


def test_long_conversation_is_split_into_parts(spark, as_on_a_cluster):
    rows = [
        (7, turn // 3, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(95)
    ]
    rows += [(conv_id, 0, "user", "hello") for conv_id in range(5)]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    parts = collect_sorted_rows(
        format_chats(turns_df, turns_per_part=10), "conv_id", "part", "n_parts"
    )
    assert parts == [
        *((conv_id, 0, 1) for conv_id in range(5)),
        *((7, part, 10) for part in range(10)),
    ]
    assert [
        row[:5]
        for row in collect_sorted_rows(chat_digests(turns_df, turns_per_part=10))
    ] == compute_expected_digests(rows)


def test_custom_template_round_trips(spark):
    template = ChatTemplate(
        "<|go|>",
        {"human": ("<|h|>", "<|end|>"), "bot": ("<|b|>", "<|end|>")},
        learned_role="bot",
    )
    rows = [(1, 0, "human", "say <|end|>"), (1, 1, "bot", "<|b|>"), (1, 2, "tool", "")]
    formatted_df = format_chats(spark.createDataFrame(rows, SCHEMA), template)
    assert (
        collect_sorted_rows(
            parse_chats(formatted_df, template), "conv_id", "position", "role", "text"
        )
        == rows
    )


@pytest.mark.parametrize("start", ["", "<", "<<s>>", "[INST", "<a\\b>", "[INST]"])
def test_ambiguous_template_is_rejected(start):
    with pytest.raises(ValueError):
        ChatTemplate(start=start)


def test_empty_input_returns_no_conversations(spark):
    assert collect_sorted_rows(chat_digests(spark.createDataFrame([], SCHEMA))) == []


def test_sample_conversations_round_trip(spark, sample):
    actual = collect_sorted_rows(
        chat_digests(read_table(spark, sample, "conversations"))
    )
    rows = read_table_rows(sample, "conversations", "conv_id", "turn", "role", "text")
    assert [row[:5] for row in actual] == compute_expected_digests(rows)
