"""Rebuild conversations from their event logs and render them for training, with DataFrame functions only.

A log has the columns ``conv_id``, ``seq``, ``message_id``, ``kind``, ``role`` and ``text``. The event kinds are:

- ``message``, ``edit`` or ``regenerate``: overwrites the message text;
- ``delta``: appends a streamed chunk;
- ``delete``: removes the message, unless a later event overwrites it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.frames import evaluate_once

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")


@dataclass(frozen=True)
class ChatTemplate:
    """Markers for rendering a turn as ``start``, the role, ``body``, the text, ``end`` and a newline.

    Within roles and texts, a marker's ``<`` is escaped as ``&lt;``, and an ambiguous ``&`` as ``&amp;``.
    All other characters are unchanged.
    """

    start: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self):
        if len(set(astuple(self))) < 3 or not all(
            re.fullmatch("<[^<>&]+>", marker) for marker in astuple(self)
        ):
            raise ValueError(
                "a template needs three different markers of the form <name>"
            )

    def escape(self, text: Column) -> Column:
        text = F.regexp_replace(text, "&(?=lt;|amp;)", "&amp;")
        for marker in astuple(self):
            text = F.replace(text, F.lit(marker), F.lit(f"&lt;{marker[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        return F.replace(
            F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered conversation into an array of (``role``, ``text``) structs, one per turn."""

        def parse_turn(rendered: Column) -> Column:
            role = F.substring_index(rendered, self.body, 1)
            text = F.substring_index(
                F.substring_index(rendered, self.body, -1), self.end, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.filter(
                F.split(formatted, re.escape(self.start)), lambda part: part != ""
            ),
            parse_turn,
        )

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text covered by each span of a loss mask."""

        def extract_span(data: Column, span: Column) -> Column:
            return self.unescape(
                F.substring(data, span["start"] + 1, span["length"]).cast("string")
            )

        return evaluate_once(
            formatted.cast("binary"),
            lambda data: F.transform(spans, lambda span: extract_span(data, span)),
        )


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Assign a 1-based ``message_id`` to complete turns (conv_id, turn, role, text). Duplicate rows are kept.

    Each conversation is ordered by ``turn``, with ties broken by role and then text, and nulls last.
    """
    window = Window.partitionBy("conv_id").orderBy(
        *map(F.asc_nulls_last, ("turn", "role", "text"))
    )
    return turns.select(
        "conv_id", F.row_number().over(window).alias("message_id"), "role", "text"
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log and return the final messages: ``conv_id``, ``message_id``, ``role`` and ``text``.

    Events are deduplicated and applied in ``seq`` order, with nulls first and ties broken by kind, role and text.
    A null kind defaults to ``message``, and unknown kinds are skipped. The latest non-null role is used. A missing
    text or role becomes an empty string, and null ids are valid grouping keys. Other columns are ignored.
    """
    kind = F.coalesce("kind", F.lit("message"))
    sorted_events = F.sort_array(
        F.collect_set(F.struct("seq", kind.alias("kind"), "role", "text"))
    ).alias("log")
    message_logs = (
        events.filter(kind.isin(*EVENT_KINDS))
        .groupBy("conv_id", "message_id")
        .agg(sorted_events)
    )
    reset_positions = F.transform(
        "log",
        lambda event, index: F.when(event["kind"] != "delta", index + 1).otherwise(1),
    )
    latest_state = message_logs.withColumn(
        "live", F.slice("log", F.array_max(reset_positions), F.size("log"))
    )
    role = F.coalesce(
        F.try_element_at(F.array_compact("log.role"), F.lit(-1)), F.lit("")
    )
    return latest_state.filter(F.col("live")[0]["kind"] != "delete").select(
        "conv_id",
        "message_id",
        role.alias("role"),
        F.array_join("live.text", "").alias("text"),
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    messages_per_part: int | None = None,
) -> DataFrame:
    """Replay a log (see :func:`replay_events` for edge cases) and render each conversation in ``message_id`` order.

    Returns ``conv_id``, ``part``, the ``formatted`` text and ``loss_spans``: the zero-based ``start`` and ``length``,
    in UTF-8 bytes, of each text whose role is in ``loss_roles``. By default a conversation is one row, in part 0.
    For conversations too long for one row, ``messages_per_part`` splits them by numeric message id range into parts
    distributed across tasks. A conversation with no events, or only deleted messages, produces no rows.
    """
    part = (
        F.expr(f"message_id div {messages_per_part}")
        if messages_per_part
        else F.lit(0).cast("long")
    )
    messages = replay_events(events).select(
        "conv_id",
        part.alias("part"),
        "message_id",
        F.col("role").isin(*loss_roles).alias("in_loss"),
        F.concat(
            F.lit(template.start), template.escape(F.col("role")), F.lit(template.body)
        ).alias("head"),
        template.escape(F.col("text")).alias("text"),
    )
    rendered = F.concat("head", "text", F.lit(f"{template.end}\n"))
    cumulative_bytes = F.sum(F.octet_length(rendered)).over(
        Window.partitionBy("conv_id", "part").orderBy("message_id")
    )
    start = (cumulative_bytes - F.octet_length(rendered) + F.octet_length("head")).cast(
        "int"
    )
    span = F.when(
        F.col("in_loss"),
        F.struct(start.alias("start"), F.octet_length("text").alias("length")),
    )
    turns = F.sort_array(
        F.collect_list(F.struct("message_id", rendered.alias("rendered")))
    )
    return (
        messages.withColumn("span", span)
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(turns["rendered"], "").alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )
