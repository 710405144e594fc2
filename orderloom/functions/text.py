"""Lenient parsers for exported text: surrounding spaces are trimmed and malformed values become null.

Spark's casts accept formats that are invalid in an export ('1e3', '2026-01', tabs), so a regex guards each cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.money import to_cents
from orderloom.functions.times import parse_iso_date

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_PLAIN_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_NUMERIC_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _trim_as_string(value: Column) -> Column:
    return F.trim(value.cast("string"))


def is_plain_decimal(value: Column) -> Column:
    """Check whether the text consists of an optional sign, digits and an optional fractional part."""
    return _trim_as_string(value).rlike(_PLAIN_DECIMAL_PATTERN)


def is_negative_decimal(value: Column) -> Column:
    """Check whether the text is a negative plain decimal of any magnitude; false for null."""
    text = _trim_as_string(value)
    return F.coalesce(
        text.startswith("-") & is_plain_decimal(value) & text.rlike("[1-9]"),
        F.lit(False),
    )


def read_money(value: Column) -> Column:
    """Parse a plain decimal and round it to cents."""
    return F.when(is_plain_decimal(value), to_cents(_trim_as_string(value)))


def read_double(value: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double, without rounding."""
    text = _trim_as_string(value)
    return F.when(text.rlike(_NUMERIC_PATTERN), text.try_cast("double"))


def read_integer(value: Column, integer_type: str = "int") -> Column:
    """Parse an integer; null if it overflows ``integer_type``."""
    text = _trim_as_string(value)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def read_date(value: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return parse_iso_date(_trim_as_string(value))
