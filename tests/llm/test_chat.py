"""All conversations here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from orderloom.llm.chat import (
    ChatTemplate,
    replay_events,
    format_conversations,
    turns_to_messages,
)
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, get_query_plan, collect_sorted_rows


def make_chat_log_df(spark, events):
    schema = "conv_id bigint, seq bigint, message_id bigint, kind string, role string, text string"
    return with_conflicting_columns(make_df(spark, schema, reversed(events)))


def test_replay_applies_deltas_edits_regenerations_and_deletions(spark):
    events = [
        (1, "message", "user", "Helo"),
        (2, "delta", "assistant", "Wh"),
        (2, "delta", None, "at?"),
        (1, "edit", None, "Hello"),
        (2, "regenerate", None, None),
        (2, "delta", None, "Hi"),
        (3, "message", "user", "oops"),
        (2, "delta", None, "!"),
        (2, "delta", None, "!"),
        (3, "delete", None, None),
        (3, "delta", None, "late piece"),
        (2, "rating", None, "good"),
    ]
    log = [(7, seq, *event) for seq, event in enumerate(events)]
    with_redeliveries = make_chat_log_df(spark, log + log[5:8])
    assert collect_sorted_rows(replay_events(with_redeliveries)) == [
        (7, 1, "user", "Hello"),
        (7, 2, "assistant", "Hi!!"),
    ]
    assert collect_sorted_rows(format_conversations(make_chat_log_df(spark, log))) == [
        (
            7,
            0,
            "<turn>user<text>Hello</turn>\n<turn>assistant<text>Hi!!</turn>\n",
            [(50, 4)],
        )
    ]


def test_handles_nulls_seq_ties_and_empty_log(spark):
    log = [
        (None,) * 6,
        (1, 5, 1, "delta", "user", "b"),
        (1, 5, 1, "delta", "user", "a"),
        (1, None, 1, None, None, ">"),
    ]
    assert collect_sorted_rows(replay_events(make_chat_log_df(spark, log))) == [
        (None, None, "", ""),
        (1, 1, "user", ">ab"),
    ]
    assert collect_sorted_rows(format_conversations(make_chat_log_df(spark, []))) == []


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|say $1|>", "<|end|>")]
)
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        template.start,
        template.body,
        template.end,
        "<",
        "/turn>",
        "&",
        "lt;",
        "amp;",
        "\\",
        "\n",
        "é📦",
        " ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(3000)
    ] + ["long " * 200_000]
    turns = [
        (rng.choice(["user", "assistant", "assistant", rng.choice(texts[:99])]), text)
        for text in texts
    ]
    log = make_chat_log_df(
        spark, [(1, seq, seq, "message", *turn) for seq, turn in enumerate(turns)]
    )
    parsed_columns = template.parse(F.col("formatted")), template.masked_texts(
        F.col("formatted"), F.col("loss_spans")
    )
    parsed, masked = format_conversations(log, template).select(*parsed_columns).first()
    assert parsed == turns
    assert masked == [text for role, text in turns if role == "assistant"]


def test_splits_long_conversation_into_parts(spark):
    log = make_chat_log_df(
        spark, [(1, seq, seq, "message", "assistant", str(seq)) for seq in range(10)]
    )
    parts = collect_sorted_rows(
        format_conversations(log, messages_per_part=4),
        "part",
        "formatted",
        "loss_spans",
    )
    assert (
        "".join(text for _, text, _ in parts)
        == format_conversations(log).first().formatted
    )
    assert [(part, spans[0]) for part, _, spans in parts] == [
        (0, (21, 1)),
        (1, (21, 1)),
        (2, (21, 1)),
    ]


def test_numbers_and_formats_completed_turns_in_one_shuffle(spark):
    turns = [
        (1, None, "user", "z"),
        (1, 0, "user", None),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    messages = turns_to_messages(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", turns)
    )
    assert collect_sorted_rows(messages, "message_id", "text") == [
        (1, "a"),
        (2, "a"),
        (3, None),
        (4, "z"),
    ]
    plan = get_query_plan(
        format_conversations(messages.selectExpr("*", "0 AS seq", "'message' AS kind"))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError):
        ChatTemplate(start="###")
