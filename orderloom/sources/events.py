"""Parse order events from JSON Lines. Both parsers skip blank lines and flag any that are not a single JSON object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.json_values import (
    json_field,
    json_number,
    json_string,
    json_text,
    json_exact_integer,
    json_truncated_integer,
    with_json_object,
)
from orderloom.functions.text import read_double, read_integer
from orderloom.schemas import EVENT_FIELDS, EVENT_TEXT_FIELDS

_KEY_FIELDS = ("order_id", "customer_id", "product_id")


def _parse_non_blank_lines(lines: DataFrame) -> DataFrame:
    return with_json_object(lines.filter(F.col("line").rlike(r"[^ \t]")), EVENT_FIELDS)


def parse_events_with_schema(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse events with the declared schema. A field with the wrong JSON type becomes null without affecting others.

    With ``strict``, a malformed line fails the job with an error that includes its position.
    """
    parsed = _parse_non_blank_lines(lines)
    is_malformed = F.col("json").isNull()
    if strict:
        message = F.concat(
            F.lit("malformed JSON at line "), F.col("seq").cast("string")
        )
        parsed = parsed.filter(F.assert_true(~is_malformed, message).isNull())
    return parsed.select(
        "seq",
        is_malformed.alias("malformed"),
        *[json_string(json_field(name)).alias(name) for name in EVENT_TEXT_FIELDS],
        json_number(json_field("revenue")).try_cast("double").alias("revenue"),
        json_exact_integer(json_field("quantity")).alias("quantity"),
    )


def parse_events_with_coercion(lines: DataFrame) -> DataFrame:
    """Parse loosely typed events, casting quoted measures to numbers and truncating fractional quantities toward zero.

    Keys must be strings. Non-string values in other text fields are preserved as JSON text.
    """
    revenue = json_field("revenue")
    quantity = json_field("quantity")
    parsers = {
        name: json_string if name in _KEY_FIELDS else json_text
        for name in EVENT_TEXT_FIELDS
    }
    return _parse_non_blank_lines(lines).select(
        "seq",
        F.col("json").isNull().alias("malformed"),
        *[parse(json_field(name)).alias(name) for name, parse in parsers.items()],
        F.coalesce(
            json_number(revenue).try_cast("double"), read_double(json_string(revenue))
        ).alias("revenue"),
        F.coalesce(
            json_truncated_integer(quantity),
            read_integer(json_string(quantity), "bigint"),
        ).alias("quantity"),
    )
