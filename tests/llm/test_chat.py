"""Tests for conversation formatting and parsing. All turns, including adversarial ones, are synthetic."""

import random
import time

import pytest
from pyspark.sql.functions import array_join, length, lit

from shotlake.llm.chat import Template, format_conversations, parse_conversations
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns
from tests.support import make_df, collect_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def decode_conversations(formatted_df) -> dict[int | None, tuple[list, list]]:
    """Map each conversation ID to its turns and the texts selected by its loss mask."""
    conversations = {}
    for row in parse_conversations(formatted_df).orderBy("part").collect():
        turns, loss_texts = conversations.setdefault(row.conv_id, ([], []))
        turns += map(tuple, row.turns)
        loss_texts += row.loss_texts
    return conversations


def test_formats_text_with_code_point_spans(spark):
    turns = make_df(
        spark, [(1, 1, "assistant", "😀 </s>"), (1, 0, "user", "é\\")], TURN_SCHEMA
    )
    text = r"<s>user<|text|>é\\</s><s>assistant<|text|>😀 <\/s></s>"
    span = {
        "start": text.index("😀"),
        "length": 7,
        "byte_start": text.index("😀") + 1,
        "byte_length": 10,
    }
    assert collect_rows(format_conversations(turns)) == [(1, 0, True, text, [span])]
    custom_template = Template(
        "<|open|>", "<|say|>", "<|close|>", (), ("user",), train_turn_end=True
    )
    ((*_, text, (span,)),) = collect_rows(format_conversations(turns, custom_template))
    assert text[span["start"] :][: span["length"]] == r"é\\<|close|>" and text.endswith(
        "😀 </s><|close|>"
    )


def test_adversarial_texts_round_trip_without_injecting_turn_delimiters(spark):
    rng = random.Random(0)
    fragments = [
        *Template().controls(),
        "\\",
        "<",
        "/s>",
        "[",
        "\n",
        "é",
        "😀",
        "$1",
        " ",
    ]

    def make_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (i // 5, i % 5, rng.choice(["user", "assistant", make_text()]), make_text())
        for i in range(1500)
    ]
    formatted_df = format_conversations(make_df(spark, rows, TURN_SCHEMA))
    for (text,) in collect_rows(formatted_df.select("text")):
        assert [text.count(control) for control in Template().controls()] == [
            5,
            5,
            5,
            0,
            0,
        ]
    conversations = decode_conversations(formatted_df)
    for conv_id in range(300):
        turns = [row[2:] for row in rows[5 * conv_id :][:5]]
        assert conversations[conv_id] == (
            turns,
            [text for role, text in turns if role == "assistant"],
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [
        (None, 0, "assistant", None),
        (None, 1, "assistant", LONG_TEXT),
        *[(2, 0, "assistant", "again")] * 2,
    ]
    turns = with_conflicting_columns(make_df(spark, rows, TURN_SCHEMA)).withColumns(
        dict.fromkeys(["part", "turns"], lit(7))
    )
    assert decode_conversations(format_conversations(turns)) == {
        1: ([("", ""), ("user", "a"), ("user", "b"), ("user", "last")], []),
        None: ([("assistant", ""), ("assistant", LONG_TEXT)], ["", LONG_TEXT]),
        2: ([("assistant", "again")] * 2, ["again"] * 2),
    }
    assert format_conversations(make_df(spark, [], TURN_SCHEMA)).isEmpty()


def test_splits_skewed_conversations_into_parts(spark, many_partitions):
    rows = [(1, i * 1000, "assistant", str(i)) for i in range(950)] + [
        (None, None, "user", "same")
    ] * 250
    formatted_df = format_conversations(
        make_df(spark, [*rows, (2, 0, "user", "short")], TURN_SCHEMA), part_turns=100
    )
    assert dict(collect_rows(formatted_df.groupBy("conv_id").count())) == {
        1: 10,
        None: 3,
        2: 1,
    }
    conversations = decode_conversations(formatted_df)
    assert (
        conversations[1][1] == list(map(str, range(950)))
        and len(conversations[None][0]) == 250
    )


def test_parts_are_bounded_in_bytes(spark, many_partitions):
    texts = [f"{i:04}" + "é" * (4000 if i != 500 else 200_000) for i in range(1000)]
    turns = make_df(
        spark, [(1, i, "assistant", text) for i, text in enumerate(texts)], TURN_SCHEMA
    )
    parts = (
        parse_conversations(format_conversations(turns, part_bytes=100_000))
        .orderBy("part")
        .collect()
    )
    assert [(row.part, row.is_last) for row in parts] == [
        (i, i == len(parts) - 1) for i in range(len(parts))
    ]
    assert all(len("".join(row.loss_texts[:-1]).encode()) <= 100_000 for row in parts)
    assert [text for row in parts for text in row.loss_texts] == texts


def test_parses_part_with_many_long_turns_in_linear_time(spark):
    turns = make_df(
        spark, [(1, i, "assistant", "é" * 4000) for i in range(3000)], TURN_SCHEMA
    )
    formatted_df = format_conversations(turns, part_turns=4000, part_bytes=1 << 30)
    start_time = time.monotonic()
    assert collect_rows(
        parse_conversations(formatted_df).select(length(array_join("loss_texts", "")))
    ) == [(12_000_000,)]
    # Rescanning the text for every span would take minutes.
    assert time.monotonic() - start_time < 40


@pytest.mark.parametrize("reserved", ["x", "a\\b", "<<SYS>>", "<s>x"])
def test_rejects_templates_that_cannot_round_trip(reserved):
    with pytest.raises(ValueError, match="control string"):
        Template(reserved=(reserved,))
