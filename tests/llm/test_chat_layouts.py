"""Conversations in all known layouts give the same turns. All chat turns here are made up for the test."""

from __future__ import annotations

import pytest

from turnstile.llm.chat_format import canonical_turns, format_conversations, masked_text, read_turns

TURNS = [("user", "Hi </s>\nthere"), ("assistant", "[INST] no")]
ASKED, ANSWERED = TURNS[0][1], TURNS[1][1]
LISTED = "conv_id long, {} array<struct<{}: string, {}: string>>"
LAYOUTS = {
    "rows": ("conv_id long, turn int, role string, text string", [(1, i, *t) for i, t in enumerate(TURNS)]),
    "messages": (LISTED.format("messages", "role", "content"), [(1, TURNS)]),
    "conversations": (LISTED.format("conversations", "from", "value"), [(1, [("human", ASKED), ("gpt", ANSWERED)])]),
    "instruction": ("conv_id long, instruction string, input string, output string", [(1, "Hi </s>", "there", ANSWERED)]),
    "response": ("conv_id long, prompt string, response string", [(1, ASKED, ANSWERED)]),
    "completion": ("conv_id long, system string, prompt string, completion string", [(1, None, ASKED, ANSWERED)]),
}


def read_back(table) -> list:
    found = format_conversations(canonical_turns(table))
    return found.select(read_turns(found["formatted"]), masked_text(found["formatted"], found["loss_spans"])).collect()


@pytest.mark.parametrize("name", LAYOUTS)
def test_layout_gives_the_same_turns(spark, name):
    schema, rows = LAYOUTS[name]
    table = spark.createDataFrame(rows, schema)
    ((turns, masked),) = read_back(table)
    assert [tuple(t) for t in turns] == TURNS and masked == ANSWERED
    assert read_back(table.limit(0)) == []


@pytest.mark.parametrize("name", ["rows", "messages", "response"])
def test_columns_of_other_layouts_do_no_harm(spark, name):
    schema, rows = LAYOUTS[name]
    table = spark.createDataFrame([(*r, "other", "more") for r in rows], f"{schema}, instruction string, input string")
    ((turns, _),) = read_back(table)
    assert [tuple(t) for t in turns] == TURNS


def test_unknown_layout_is_refused(spark):
    with pytest.raises(ValueError, match="no known layout"):
        canonical_turns(spark.createDataFrame([(1, "x")], "conv_id long, prompt string"))
