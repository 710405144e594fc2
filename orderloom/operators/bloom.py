"""A Bloom filter built from DataFrame functions, used to prefilter large history tables at scan time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.sizing import estimated_bytes

# 64 MB, for a 2% false positive rate at 50 million keys. More keys only raise that rate.
_MAX_WORDS = 1 << 23
_WORDS_PER_PAGE = 4096
_KEY_BYTES_PER_WORD = 8
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5


def might_contain(keys: DataFrame, key: str, key_count: int | None = None) -> Column:
    """Return a predicate on the column ``key`` that matches every value in ``keys``, with few false positives.

    The filter is a scalar subquery of bounded size. Each key sets a few bits of one 64-bit word. Without a
    ``key_count``, the filter is sized generously from the estimated byte size of ``keys``.
    """
    required_words = (
        estimated_bytes(keys) // _KEY_BYTES_PER_WORD
        if key_count is None
        else key_count // _KEYS_PER_WORD
    )
    num_words = min(max(required_words, _WORDS_PER_PAGE), _MAX_WORDS)
    word_index = F.pmod(F.xxhash64(key), num_words).cast("int")
    mask = _bits(key)
    zero_words = keys.sparkSession.range(num_words).select(
        F.col("id").cast("int").alias("word"), F.lit(0).alias("bits")
    )
    words = (
        zero_words.union(keys.select(word_index, mask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    pages = words.groupBy(F.floor(F.col("word") / _WORDS_PER_PAGE).alias("page")).agg(
        _collect_sorted_bits("word").alias("bits")
    )
    return (
        F.get(pages.agg(F.flatten(_collect_sorted_bits("page"))).scalar(), word_index)
        .bitwiseAND(mask)
        .eqNullSafe(mask)
    )


def _bits(key: str) -> Column:
    # A 64-bit shift uses only the low six bits of the shift amount, so no masking is needed.
    shifts = (F.shiftright(F.hash(key), 6 * i) for i in range(_BITS_PER_KEY))
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), shift)
            for shift in shifts
        ),
    )


def _collect_sorted_bits(sort_column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(sort_column, "bits")))["bits"]
