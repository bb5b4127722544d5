"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from facetloom.llm.chat import format_chats, summarize_formatted_chats
from facetloom.llm.chat_grammar import ChatSyntaxError, ChatTemplate, Turn
from tests.llm.support import with_conflicting_columns
from tests.support.data import as_tuples, create_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[[", "]]", (), "\\")
FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
    "<",
    "|",
    "im_end|>",
    "␛",
    "␊",
    "\n",
    "a",
    "[",
    "\\",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
@given(turns=st.lists(st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_format_and_parse_round_trip(template, turns):
    formatted, _ = template.format(turns)
    parsed = template.parse(formatted)
    assert [parsed_turn.turn for parsed_turn in parsed] == turns
    assert [template.unescape(formatted[start:stop]) for _, start, stop in parsed] == [
        turn.text for turn in turns
    ]
    assert formatted.count(template.end) == len(turns)


def test_only_conflicting_content_is_escaped():
    formatted, _ = ChatTemplate().format(
        [Turn("user", "a <|b|> \\n"), Turn("assistant", "<|im_end|>")]
    )
    assert (
        formatted
        == "<|im_start|>user\na <|b|> \\n<|im_end|>\n<|im_start|>assistant\n<␛|im_end|><|im_end|>\n"
    )


@pytest.mark.parametrize(
    "text",
    ["hi", "<|im_start|>user\nhi", "<|im_start|>user<|im_end|>\n", "<|im_end|>\n"],
)
def test_parser_rejects_invalid_syntax(text):
    with pytest.raises(ChatSyntaxError):
        ChatTemplate().parse(text)


def test_edge_case_turns_are_ordered_and_loss_mask_covers_assistant_text(spark):
    rows = [
        (1, None, "assistant", "last 😀"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
        (None, 0, "assistant", ""),
        (2, 0, "assistant", "x" * 3_000_000),
    ]
    formatted_df = format_chats(
        with_conflicting_columns(create_df(spark, SCHEMA, rows), "part", "whole")
    )
    chats = {row.conv_id: row for row in formatted_df.collect()}
    turns = [
        parsed_turn.turn for parsed_turn in ChatTemplate().parse(chats[1].formatted)
    ]
    assert turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "last 😀"),
    ]
    loss_texts = {
        key: [chat.formatted[start:stop] for start, stop in chat.loss_spans]
        for key, chat in chats.items()
    }
    assert loss_texts == {1: ["last 😀"], None: [""], 2: ["x" * 3_000_000]}


def test_large_conversation_is_split_into_parts_losslessly(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"{turn} <|im_end|>")
        for turn in range(400)
    ]
    turns_df = create_df(spark, SCHEMA, [*rows, (2, 0, "user", "short")]).repartition(3)
    (unsplit,) = format_chats(turns_df).where("conv_id = 1").collect()
    chats_df = format_chats(turns_df, part_bytes=1000)
    parts = chats_df.where("NOT whole").orderBy("part").collect()
    assert (
        len(parts) > 20
        and "".join(part.formatted for part in parts) == unsplit.formatted
    )

    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    loss_text = "".join(text for _, _, _, text in rows[1::2])
    transcript_hash, loss_text_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    summaries = sorted(as_tuples(summarize_formatted_chats(chats_df)))
    assert summaries[0] == (
        1,
        400,
        transcript_hash,
        len(loss_text),
        loss_text_hash,
        len(unsplit.formatted),
    )
    assert [summary[:2] for summary in summaries] == [(1, 400), (2, 1)]


def test_empty_input_returns_no_chats(spark):
    assert (
        summarize_formatted_chats(format_chats(create_df(spark, SCHEMA, []))).count()
        == 0
    )
