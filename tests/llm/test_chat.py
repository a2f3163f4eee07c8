"""Tests for chat layouts and formatting. All conversations are synthetic."""

import json

import pytest
from pyspark.sql.functions import col

from mashtun.llm.chat_format import (
    Template,
    format_conversations,
    format_turns,
    extract_loss_text,
    parse_turns,
)
from mashtun.llm.chat_layouts import Layout, Turn, as_records, normalize_turns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    get_physical_plan,
    random_texts,
    with_clashing_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def records(spark, payloads):
    texts = (
        payload if isinstance(payload, str | None) else json.dumps(payload)
        for payload in payloads
    )
    return spark.createDataFrame(enumerate(texts), "conv_id long, record string")


def round_trip(conversations_df, template=Template()) -> list[dict]:
    formatted = col("formatted")
    turns = parse_turns(formatted, template)
    loss_text = extract_loss_text(formatted, col("loss_spans"), template)
    rows = collect_sorted(
        conversations_df.withColumns({"turns": turns, "loss": loss_text}), "conv_id"
    )
    return [
        row | {"turns": [tuple(turn.values()) for turn in row["turns"]]} for row in rows
    ]


def test_normalizes_every_layout_to_canonical_turns(spark):
    cases = [
        (
            {
                "messages": [
                    {"role": role, "content": text, "id": 1} for role, text in EXCHANGE
                ]
            },
            EXCHANGE,
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"value": "A", "from": "gpt"},
                ]
            },
            EXCHANGE,
        ),
        (
            {"instruction": "Q", "input": "", "output": "A", "text": "all in one"},
            EXCHANGE,
        ),
        (
            {"instruction": "Q", "input": "I", "output": None},
            [("user", "Q\n\nI"), ("assistant", "")],
        ),
        (
            {"system": "S", "prompt": "Q", "completion": "A"},
            [("system", "S"), *EXCHANGE],
        ),
        (
            {
                "instruction": None,
                "output": None,
                "messages": None,
                "prompt": "Q",
                "response": "A",
            },
            EXCHANGE,
        ),
        ({"question": "Q", "answer": 42}, [("user", "Q"), ("assistant", "42")]),
        ({"role": None, "text": None}, [("", "")]),
        *(
            (unmapped, [])
            for unmapped in ({"prompt": "Q"}, {"messages": []}, [1], '{"cut', None)
        ),
    ]
    rows = round_trip(
        format_conversations(
            with_clashing_columns(records(spark, [record for record, _ in cases]))
        )
    )
    assert [(row["turns"], row["n_unmapped"]) for row in rows] == [
        (turns, int(not turns)) for _, turns in cases
    ]


def test_concatenates_content_parts_and_counts_unmapped_items(spark):
    parts = [{"type": "text", "text": "Look"}, {"type": "image", "url": "x"}, "here"]
    messages = [
        {"role": "user", "content": parts},
        {"from": "x", "value": "?"},
        {"role": "assistant", "content": "A"},
    ]
    (row,) = round_trip(format_conversations(records(spark, [{"messages": messages}])))
    assert (row["turns"], row["n_unmapped"], row["loss"]) == (
        [("user", "Look\nhere"), ("assistant", "A")],
        2,
        "A",
    )


def test_fingerprints_depend_only_on_field_paths_and_custom_layouts_are_supported(
    spark,
):
    payloads = [
        {"a": {"b": {"c": "Q"}}, "d": "A"},
        {"d": 1, "a": {"b": {"c": 2}}},
        {"a": {"b": {"e": "Q"}}, "d": "A"},
    ]
    nested_layout = Layout(
        "nested", ("a.b.c", "d"), (Turn("user", ("a.b.c",)), Turn("assistant", ("d",)))
    )
    rows = collect_sorted(
        normalize_turns(records(spark, payloads), [nested_layout]), "conv_id"
    )
    assert [(row["role"], row["text"]) for row in rows[:2]] == EXCHANGE
    assert [row["layout"] for row in rows] == ["nested"] * 4 + [None]
    assert rows[0]["fingerprint"] == rows[2]["fingerprint"] != rows[4]["fingerprint"]


@pytest.mark.parametrize(
    "template", [Template(), Template("[INST]", "[/INST]", "</s>", ("<s>",))]
)
def test_arbitrary_text_round_trips_without_control_token_injection(spark, template):
    parts = [
        *template.controls,
        "\\",
        "<",
        "[",
        "|>",
        "im_end|>",
        "/s>",
        "\n",
        "🍺",
        "$1",
        "﻿",
        "x",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + random_texts(600, parts, 6)
    roles = ["user", "assistant", "assistant", f"odd{template.end}"]
    turns = [(i % 50, i, roles[i // 50 % 4], text) for i, text in enumerate(texts)]
    conversations_df = format_conversations(
        as_records(spark.createDataFrame(turns[::-1], TURN_SCHEMA)), template
    )
    assert (
        "Python" not in get_physical_plan(conversations_df)
        and get_physical_plan(conversations_df).count("Exchange") == 1
    )
    for row in round_trip(conversations_df, template):
        expected = [
            (role, text)
            for conv_id, _, role, text in turns
            if conv_id == row["conv_id"]
        ]
        assert row["turns"] == expected
        assert row["loss"] == "".join(
            text for role, text in expected if role == "assistant"
        )
        markers = (template.start, template.separator, template.end)
        assert all(
            row["formatted"].count(token) == len(expected) * (token in markers)
            for token in template.controls
        )


def test_turn_order_is_deterministic_with_ties_nulls_and_duplicates(spark):
    turns = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]
    turns_df = spark.createDataFrame([*turns, turns[1]], TURN_SCHEMA)
    (row,) = round_trip(format_conversations(as_records(turns_df)))
    assert row["turns"] == [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert format_conversations(as_records(turns_df.limit(0))).count() == 0


def test_formats_individual_turns_without_shuffle(spark):
    turns_df = format_turns(
        normalize_turns(records(spark, [{"prompt": "Q", "completion": "🍺</s>"}]))
    )
    assert "Exchange" not in get_physical_plan(turns_df)
    question, answer = collect_sorted(turns_df, "position")
    assert (question["segment"], question["loss_span"]) == (
        "<|im_start|>user<|im_sep|>Q<|im_end|>",
        None,
    )
    assert (
        answer["segment"][answer["loss_span"]["start"] : answer["loss_span"]["end"]]
        == "🍺<\\/s>"
    )


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError):
        Template(start="##", separator="#:", end="\n\n")
