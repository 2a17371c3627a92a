"""Tests for chat formatting. All turns are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import chatml
from tallyhouse.llm.chat import format_chats, render_continuation, render_with_spans
from tests.llm.corpus import generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIALOGUE = [
    ("user", "x"),
    ("assistant", "<think>hm</think>four"),
    ("user", " and? "),
    ("assistant", "<think>so</think>five"),
]
SPECIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from([chatml.START, chatml.END, *"\\<|\nnxy🙂"])
).map("".join)


def get_span_texts(rendering) -> list[str]:
    return [rendering.text[span.text_start : span.text_end] for span in rendering.spans]


@given(
    st.lists(
        st.tuples(SPECIAL_TEXT_STRATEGY, SPECIAL_TEXT_STRATEGY | st.text()), max_size=5
    )
)
def test_arbitrary_turns_round_trip_with_correct_spans(turns):
    rendering = render_with_spans(turns, chatml.render)
    assert chatml.parse(rendering.text) == turns and not rendering.rewrites_history
    assert (
        rendering.text.count(chatml.START)
        == rendering.text.count(chatml.END)
        == len(turns)
    )
    assert list(map(chatml.unescape, get_span_texts(rendering))) == [
        text for _, text in turns
    ]
    rendered_turns = [rendering.text[span.start : span.end] for span in rendering.spans]
    assert rendered_turns == [chatml.render([turn]) for turn in turns]


def test_finds_spans_when_template_adds_preamble_and_trims_text():
    def template(turns):
        role_formats = {"user": "[INST] {} [/INST]", "assistant": "{}</s>"}
        return "<s>" + "".join(
            role_formats[role].format(text.strip()) for role, text in turns
        )

    rendering = render_with_spans(DIALOGUE, template)
    assert get_span_texts(rendering) == [text.strip() for _, text in DIALOGUE]
    assert not rendering.rewrites_history


def test_history_rewriting_templates_are_detected_and_masked_correctly():
    def render_without_prior_reasoning(turns):
        history = [
            (role, re.sub("<think>.*</think>", "", text)) for role, text in turns[:-1]
        ]
        return chatml.render([*history, turns[-1]])

    expected = {
        render_without_prior_reasoning: ["x", "four", " and? ", DIALOGUE[3][1]],
        lambda turns: chatml.render(turns) + "<eos>": [text for _, text in DIALOGUE],
        lambda turns: chatml.render(turns[-2:]): ["", "", " and? ", DIALOGUE[3][1]],
    }
    for template, texts in expected.items():
        rendering = render_with_spans(DIALOGUE, template)
        assert rendering.rewrites_history and get_span_texts(rendering) == texts


def test_handles_edge_case_rows(spark):
    long_text = generate_text(100_000, 1)
    turns = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        *[(1, 2, "assistant", "b")] * 2,
    ]
    turns += [(1, 2, "assistant", "a"), (None, 0, "assistant", long_text)]
    parts_df = format_chats(
        with_conflicting_columns(spark.createDataFrame(turns, TURNS_SCHEMA), "block")
    )
    null_id_chat, chat = parts_df.orderBy("conv_id").collect()
    assistant_turns = [("assistant", text) for text in "abb"]
    assert chatml.parse(chat.text) == [("", ""), *assistant_turns, ("user", "last")]
    assert [chat.text[t.text_start : t.text_end] for t in chat.turns if t.loss] == list(
        "abb"
    )
    assert chatml.parse(null_id_chat.text) == [("assistant", long_text)]
    assert format_chats(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []


def test_long_conversation_is_split_into_bounded_parts_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    turns = [
        (1, min(n, 900), ("user", "assistant")[n >= 950], f"{n:04d}")
        for n in range(950)
    ]
    parts_df = format_chats(
        spark.createDataFrame(turns[::-1], TURNS_SCHEMA), turns_per_part=16
    )
    parts = (
        parts_df.withColumn("task", F.spark_partition_id())
        .orderBy("first_turn", "part")
        .collect()
    )
    assert "".join(part.text for part in parts) == chatml.render(
        [turn[2:] for turn in turns]
    )
    assert (
        max(len(part.turns) for part in parts) == 16
        and len({p.task for p in parts}) > 4
    )


@pytest.mark.parametrize("independent_turns", [False, True])
@pytest.mark.parametrize("broadcast_limit", ["-1", "1g"])
def test_concatenated_parts_match_full_rendering_for_any_turn_numbering(
    spark, output, configure, broadcast_limit, independent_turns
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    roles = ("user", "assistant")

    def render_strict(turns):
        if any(role != roles[n % 2] for n, (role, _) in enumerate(turns)):
            raise ValueError("roles must alternate")
        return "<s>Be brief." + "".join(f"[{role}]{text}</s>" for role, text in turns)

    single_part_cases = [range(5), range(3, 8), range(100, 600, 100), [7, 8, 9, None]]
    multi_part_cases = [
        range(23),
        range(40, 63),
        range(-9, 14),
        range(7, 700, 30),
        [*range(11), None],
    ]
    turn_numbers_by_conv = {
        None: range(23),
        **dict(enumerate(single_part_cases + multi_part_cases)),
    }
    input_rows = [
        (conv_id, turn, roles[n % 2], f"said {n}")
        for conv_id, turn_numbers in turn_numbers_by_conv.items()
        for n, turn in enumerate(turn_numbers)
    ]
    spark.createDataFrame(input_rows[::-1], TURNS_SCHEMA).write.parquet(output)
    input_df = spark.read.parquet(output)
    parts_df = format_chats(
        input_df, render_strict, turns_per_part=5, independent_turns=independent_turns
    )
    parts = parts_df.orderBy(F.asc_nulls_last("first_turn"), "part").collect()
    for conv_id, turn_numbers in turn_numbers_by_conv.items():
        turns = [turn[2:] for turn in input_rows if turn[0] == conv_id]
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        loss_texts = [
            p.text[t.text_start : t.text_end]
            for p in conv_parts
            for t in p.turns
            if t.loss
        ]
        assert "".join(part.text for part in conv_parts) == render_strict(turns)
        assert loss_texts == [text for _, text in turns[1::2]]
        assert (len(conv_parts) == 1) == (turn_numbers in single_part_cases)


@pytest.mark.parametrize("kind", ["numbers turns", "drops reasoning", "forgets late"])
def test_long_conversation_is_rendered_with_full_history(spark, kind):
    def template(turns):
        if kind == "numbers turns":
            return "".join(
                f"{n}. {role}: {text}\n" for n, (role, text) in enumerate(turns)
            )
        if kind == "forgets late":
            return chatml.render(turns[-135:])
        history = [
            (role, re.sub("<think>.*</think>", "", text)) for role, text in turns[:-1]
        ]
        return "<s>" + chatml.render([*history, turns[-1]])

    turns = DIALOGUE * 35
    input_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    parts = format_chats(input_df, template).orderBy("first_turn", "part").collect()
    span_texts = [p.text[t.text_start : t.text_end] for p in parts for t in p.turns]
    assert "".join(part.text for part in parts) == template(turns)
    assert span_texts == get_span_texts(render_with_spans(turns, template))
    assert {part.rewrites_history for part in parts} == {kind != "numbers turns"}


def test_continuation_falls_back_to_full_rendering_when_template_rewrites_history():
    def render_with_eos(turns):
        return f"<s>{chatml.render(turns)}<eos>"

    rendering = render_continuation(DIALOGUE[:1], render_with_eos)
    assert rendering.text == render_with_eos(DIALOGUE[:1])
    assert rendering.rewrites_history and get_span_texts(rendering) == ["x"]
