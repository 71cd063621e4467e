"""Tests for event log replay and chat template round trips. All chat turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.llm.chat import ChatRules, digest_conversations, format_conversations
from ledgerline.llm.chat_template import CHATML, ChatTemplate
from tests.support import count_rows_by_value, make_df, records

EVENT_SCHEMA = (
    "conv_id long, turn long, message_id string, seq long, kind string, role string, text string, "
    "attempt long, start long, length long"
)
EDGE_CASE_FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "</turn>",
    "<|im_end|>",
    "<|im_start|>",
    ": ",
    "\n",
    "user",
    "<",
    "🙂",
]


def make_event(turn, seq, kind, text=None, **overrides) -> dict:
    return (
        dict(conv_id=1, turn=turn, message_id="m", seq=seq, kind=kind, text=text)
        | overrides
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from([ChatTemplate(), CHATML]),
    st.lists(
        st.tuples(
            *[st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=6).map("".join)]
            * 2
        )
    ),
)
def test_template_round_trips_turns_and_escapes_delimiters(template, turns):
    rendered = "".join("".join(template.render(*turn)) for turn in turns)
    assert list(template.parse(rendered)) == turns
    assert (
        rendered.count(template.opener) == rendered.count(template.closer) == len(turns)
    )


def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(spark):
    events = [
        make_event(0, 1, "message", "Whta is 🙂 + 2?", role="user"),
        make_event(1, 2, "message", role="assistant"),
        make_event(1, 3, "delta", "Five", attempt=0),
        make_event(0, 4, "edit", "at", start=2, length=2),
        make_event(0, 5, "edit", "2", start=8, length=1),
        make_event(1, 6, "regenerate", "It "),
        make_event(1, 7, "delta", ", I think", attempt=0),
        make_event(1, 8, "delta", "is ", attempt=1),
        make_event(1, 8, "delta", "is ", attempt=1),
        make_event(1, 9, "delta", "</turn>4"),
        make_event(2, 10, "message", "oops", role="user"),
        make_event(2, 11, "delete"),
        make_event(3, 12, "message", "thx", role="user"),
        make_event(3, 13, "edit", "Thanks"),
        make_event(3, 14, "reaction", "👍"),
    ]
    random.Random(0).shuffle(events)
    (row,) = records(format_conversations(make_df(spark, events, EVENT_SCHEMA)))
    assert row["text"] == (
        "### user: What is 2 + 2?</turn>\n"
        "### assistant: It is <\\/turn>4</turn>\n"
        "### user: Thanks</turn>\n"
    )
    assert (row["n_turns"], row["loss_spans"]) == (3, [{"start": 47, "end": 62}])


def test_large_conversation_is_chunked_without_data_loss(spark):
    turns = [
        (("user", "assistant")[turn % 2], f"### line {turn}") for turn in range(1000)
    ]
    turns[501] = ("assistant", "long\\" * 400_000)
    events = [
        make_event(turn, 0, "message", text, role=role)
        for turn, (role, text) in enumerate(turns)
    ]
    rules = ChatRules(turns_per_part=100, chars_per_chunk=2000)
    formatted_df = format_conversations(make_df(spark, events, EVENT_SCHEMA), rules)
    assert (
        len(count_rows_by_value(formatted_df, "part")) == 10
        and len(count_rows_by_value(formatted_df, "part", "chunk")) > 15
    )
    (digest,) = records(digest_conversations(formatted_df))
    loss_text = "".join(text for role, text in turns if role == "assistant")
    assert digest["turns_sha256"] == sha256(
        "".join(f"{role}\n{text}\n" for role, text in turns)
    )
    assert (digest["n_turns"], digest["loss_chars"]) == (1000, len(loss_text))
    assert digest["loss_sha256"] == sha256(loss_text)


def test_only_single_row_conversations_are_marked_whole(spark):
    conversations = {
        1: [(0, "a"), (1, "b")],
        2: [(0, "a"), (4, "in a later part")],
        3: [(-4, "in an earlier part"), (0, "b")],
        4: [(0, "a"), (None, "without a turn")],
        5: [(0, "a chunk of its own" * 9), (1, "b")],
        None: [(0, "a"), (9, "b")],
    }
    events = [
        make_event(turn, 0, "message", text, conv_id=conv_id, role="user")
        for conv_id, turns in conversations.items()
        for turn, text in turns
    ]
    rules = ChatRules(turns_per_part=4, chars_per_chunk=100)
    formatted_df = format_conversations(make_df(spark, events, EVENT_SCHEMA), rules)
    split_counts = {(conv_id, False): 2 for conv_id in conversations if conv_id != 1}
    assert count_rows_by_value(formatted_df, "conv_id", "whole") == {
        (1, True): 1,
        **split_counts,
    }
    assert count_rows_by_value(
        digest_conversations(formatted_df), "conv_id", "turns_sha256"
    ) == {
        (conv_id, sha256("".join(f"user\n{text}\n" for _, text in turns))): 1
        for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_and_missing_or_conflicting_columns(spark):
    events = [
        make_event(None, None, "message", "last", conv_id=None),
        make_event(
            0, 1, "message", "second", conv_id=None, message_id=None, role="user"
        ),
        make_event(0, 1, "delta", None, conv_id=None, role="tool"),
        make_event(0, 1, None, "no kind"),
    ]
    events_df = (
        make_df(spark, events, EVENT_SCHEMA)
        .drop("attempt", "start")
        .withColumn("part", F.lit("x"))
    )
    expected = "### tool: </turn>\n### user: second</turn>\n", "### : last</turn>\n"
    formatted_df = format_conversations(events_df)
    assert set(count_rows_by_value(formatted_df, "conv_id", "part", "text")) == {
        (None, 0, expected[0]),
        (None, None, expected[1]),
    }
    digest = count_rows_by_value(
        digest_conversations(formatted_df), "turns_sha256", "loss_sha256"
    )
    assert digest == {(sha256("tool\n\nuser\nsecond\n\nlast\n"), sha256("")): 1}
    assert digest_conversations(format_conversations(events_df.limit(0))).isEmpty()


def test_rejects_ambiguous_templates_and_malformed_text():
    with pytest.raises(ValueError):
        ChatTemplate(closer="]]")
    with pytest.raises(ValueError):
        list(ChatTemplate().parse("### user: no end"))
