from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit

from tests.support import collect_sorted_tuples
from yardstar.llm.chat import (
    ChatTemplate,
    check_turn_order,
    format_conversations,
    parse_turns,
    segment_turns,
    extract_loss_text,
)
from yardstar.llm.queries import conversation_digests

# All conversations in this module are synthetic.
BRACKET_TEMPLATE = ChatTemplate(
    turn_start="[[",
    role_end=": ",
    turn_end="<eot>",
    separator="",
    transitions={"start": {"human": "asked"}, "asked": {"bot": "answered"}},
    loss_roles=("bot",),
    loss_on_turn_end=True,
)


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(dict.fromkeys(["turns", "segments", "valid"], lit("clash")))


def test_segments_include_loss_flags(spark):
    rows = [(1, 1, "assistant", "😀 yes"), (1, 0, "user", "ok?")]
    (result,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert (
        result.text
        == "<|im_start|>user\nok?<|im_end|>\n<|im_start|>assistant\n😀 yes<|im_end|>\n"
    )
    assert "".join(segment.text for segment in result.segments) == result.text
    assert [segment.text for segment in result.segments if segment.loss] == ["😀 yes"]
    assert [result.text[start:end] for start, end in result.loss_spans] == ["😀 yes"]


def test_template_controls_markers_turn_order_and_loss(spark):
    (result,) = format_conversations(
        make_turns_df(spark, [(1, 0, "human", "a[[b"), (1, 1, "bot", "c")]),
        BRACKET_TEMPLATE,
    ).collect()
    assert (result.text, result.valid, result.complete) == (
        "[[human: a␛1b<eot>[[bot: c<eot>",
        True,
        True,
    )
    assert [result.text[start:end] for start, end in result.loss_spans] == [
        "c",
        "<eot>",
    ]
    with pytest.raises(ValueError):
        ChatTemplate(escape="|")


def test_state_machine_reports_first_out_of_order_turn(spark):
    cases = [
        (["system", "user", "assistant", "tool", "assistant"], (True, None, True)),
        (["user", "assistant", "user"], (True, None, False)),
        (["assistant", "user", "assistant"], (False, 0, False)),
        (["user", "user", "assistant"], (False, 1, False)),
        (["user", "assistant", "system"], (False, 2, False)),
        (["user", None], (False, 1, False)),
    ]
    rows = [
        (conv_id, turn, role, "x")
        for conv_id, (roles, _) in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    result_df = (
        format_conversations(make_turns_df(spark, rows))
        .orderBy("conv_id")
        .select("valid", "first_violation", "complete")
    )
    assert [tuple(row) for row in result_df.collect()] == [
        expected for _, expected in cases
    ]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<|im_",
        "end|>",
        "<|endoftext|>",
        "assistant",
        *"␛014\n",
    ]

    def random_text(num_fragments):
        return "".join(rng.choices(fragments, k=num_fragments))

    conversations = {
        conv_id: [
            (rng.choice(["assistant", random_text(3)]), random_text(rng.randrange(8)))
            for _ in range(1 + conv_id % 5)
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    text_col = col("text")
    formatted_df = format_conversations(make_turns_df(spark, rows))
    parsed_df = formatted_df.select(
        "conv_id",
        text_col,
        parse_turns(text_col),
        extract_loss_text(text_col, col("loss_spans")),
    )
    for conv_id, formatted_text, parsed_turns, loss_text in parsed_df.collect():
        messages = conversations[conv_id]
        assert (
            formatted_text.count("<|im_start|>")
            == formatted_text.count("<|im_end|>")
            == len(messages)
        )
        assert list(map(tuple, parsed_turns)) == messages
        assert loss_text == "".join(
            text for role, text in messages if role == "assistant"
        )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 10**6
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    (result,) = conversation_digests(
        make_turns_df(spark, [*rows, (1, 1, None, None), (None, 0, "user", "lost")])
    ).collect()
    expected = hashlib.sha256(
        f"user\na\nuser\na\nuser\nb\n\n\nassistant\n{long_text}\n".encode()
    ).hexdigest()
    assert (result.n_turns, result.turns_sha256, result.loss_chars, result.valid) == (
        5,
        expected,
        10**6,
        False,
    )
    assert conversation_digests(make_turns_df(spark, [])).collect() == []


def test_handles_conversation_with_many_turns(spark):
    texts = [f"{'😀é' * (turn % 40)} {turn}" for turn in range(40_000)]
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]
    (result,) = conversation_digests(make_turns_df(spark, rows)).collect()
    assert (result.n_turns, result.complete) == (len(texts), True)
    assert (
        result.loss_sha256 == hashlib.sha256("".join(texts[1::2]).encode()).hexdigest()
    )


def test_blockwise_turn_order_check_matches_single_pass_on_skewed_data(at_scale):
    rng = random.Random(0)
    rows = [(0, turn, ("user", "assistant")[turn % 2], "x") for turn in range(1_000)]
    rows += [
        (-1, turn, "system" if turn == 703 else role, text)
        for _, turn, role, text in rows
    ]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None]
    rows += [
        (rng.randint(1, 200), rng.choice([0, 1, 2, None]), rng.choice(roles), None)
        for _ in range(500)
    ]
    turns_df = make_turns_df(at_scale, [*rows, (None, 0, "user", "lost")])
    validation_columns = ("valid", "first_violation", "complete")
    actual = collect_sorted_tuples(check_turn_order(turns_df, block_turns=7))
    assert actual[:2] == [(-1, False, 703, False), (0, True, None, True)]
    assert actual == collect_sorted_tuples(
        format_conversations(turns_df), "conv_id", *validation_columns
    )
    assert check_turn_order(make_turns_df(at_scale, [])).collect() == []


def test_segments_turns_without_shuffle(spark, capsys):
    turns_df = make_turns_df(
        spark,
        [
            (1, 1, "assistant", "<|im_end|>"),
            (1, 0, None, None),
            (None, 0, "user", "lost"),
        ],
    )
    (conversation,), segmented_df = format_conversations(
        turns_df
    ).collect(), segment_turns(turns_df)
    assert [
        segment
        for _, segments in collect_sorted_tuples(segmented_df, "turn", "segments")
        for segment in segments
    ] == conversation.segments
    segmented_df.explain()
    assert "Exchange" not in capsys.readouterr().out
