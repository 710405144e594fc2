"""Strict JSON parsing that preserves each value's JSON type and literal text, distinguishing ``12.5`` from ``"12.5"``.

Spark can read any JSON value as a string, but loses its type and reformats numbers. Values are therefore tagged
before parsing: the string ``x`` becomes the string ``$x``, and the number ``1e2`` becomes the string ``1e2$``.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomised so that input cannot forge the sentinel and make a partially parsed line look complete.
_END_SENTINEL = f"end_{secrets.token_hex(12)}"
_STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"


def _with_parsed_object(lines: DataFrame, object_type: str) -> DataFrame:
    """Add a ``json`` column: ``line`` tagged and parsed as ``object_type``, or null unless it is one JSON object.

    Spark's parser ignores content after the first value, so parse ``[line, {sentinel}]`` and require the sentinel to
    be the second element. Using ``explode`` stops the optimiser from inlining the parse into each downstream filter.
    """
    tagged = F.regexp_replace(
        "line", rf'"({_STRING_BODY_PATTERN})"|({_NUMBER_PATTERN})(?!\s*+:)', r'"$2\$$1"'
    )
    wrapped = F.concat(F.lit("["), tagged, F.lit(f',{{"{_END_SENTINEL}":""}}]'))
    parsed = lines.withColumn(
        "json",
        F.explode(
            F.array(F.from_json(wrapped, f"array<{object_type}>", _STRICT_JSON_OPTIONS))
        ),
    )
    is_single_object = (F.size("json") == 2) & F.get("json", 1)[
        _END_SENTINEL
    ].isNotNull()
    return parsed.withColumn("json", F.when(is_single_object, F.get("json", 0)))


def with_json_object(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a ``json`` column, null unless ``line`` is one JSON object. Access its ``fields`` with :func:`json_field`."""
    fields_ddl = ", ".join(f"`${name}`: string" for name in fields)
    return _with_parsed_object(lines, f"struct<{fields_ddl}, {_END_SENTINEL}: string>")


def json_field(name: str) -> Column:
    """Return a top-level field as a tagged value for the functions below; null if it is absent or JSON null."""
    return F.col("json")[f"${name}"]


def explode_field_types(lines: DataFrame) -> DataFrame:
    """Explode each JSON object ``line`` to a row per top-level ``field_name``, with its last value's ``json_type``."""
    parsed = _with_parsed_object(lines, "map<string, string>").withColumn(
        "_names", F.map_keys("json")
    )
    parsed = parsed.withColumn(
        "_repeats", F.size(F.array_distinct("_names")) < F.size("_names")
    )
    fields = parsed.select("*", F.posexplode("json").alias("_index", "_name", "_value"))
    later_names = F.slice("_names", F.col("_index") + 2, F.size("_names"))
    first_char = F.substring("_value", 1, 1)
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == "$", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return fields.filter(
        ~(F.col("_repeats") & F.array_contains(later_names, F.col("_name")))
    ).select(
        *lines.columns,
        json_string(F.col("_name")).alias("field_name"),
        json_type.alias("json_type"),
    )


def json_string(value: Column) -> Column:
    """Return the untagged value if it is a JSON string, else null."""
    return F.when(value.startswith("$"), F.substr(value, F.lit(2)))


def json_text(value: Column) -> Column:
    """Return strings as is and other values as compact JSON. Numbers and keys keep their original text."""
    untagged = F.regexp_replace(
        value, rf'(")\$({_STRING_BODY_PATTERN}")|"?({_NUMBER_PATTERN})\$"?', "$1$2$3"
    )
    return F.coalesce(json_string(value), untagged)


def json_number(value: Column) -> Column:
    """Return a JSON number as a castable string, else null. Scientific notation is limited to double precision."""
    literal = _extract_number_literal(value)
    return F.when(
        _has_exponent(value), literal.try_cast("double").cast("string")
    ).otherwise(literal)


def json_truncated_integer(value: Column) -> Column:
    """Return a JSON number truncated toward zero if it fits in 64 bits, else null."""
    literal = _extract_number_literal(value)
    as_double = literal.try_cast("double")
    as_bigint = F.when(F.abs(as_double) < 2.0**63, as_double.try_cast("bigint"))
    return F.when(_has_exponent(value), as_bigint).otherwise(
        F.substring_index(literal, ".", 1).try_cast("bigint")
    )


def json_exact_integer(value: Column) -> Column:
    """Return the value if it is an integral JSON number (including 2.0) that fits in 64 bits, else null."""
    has_fraction = F.when(
        _has_exponent(value), _extract_number_literal(value).try_cast("double") % 1 != 0
    )
    return F.when(
        ~has_fraction.otherwise(value.rlike(r"\.0*[1-9]")),
        json_truncated_integer(value),
    )


def _extract_number_literal(value: Column) -> Column:
    return F.when(
        value.endswith("$") & ~value.startswith("$"), F.substring_index(value, "$", 1)
    )


def _has_exponent(value: Column) -> Column:
    return value.contains("e") | value.contains("E")
