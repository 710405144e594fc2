"""Deduplicate rows by key using arrival order.

These operators use aggregations rather than windows: partial aggregation reduces each key to one row per input task
before the shuffle, so heavily duplicated keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.bloom import might_contain
from orderloom.operators.grouping import aggregate_high_cardinality
from orderloom.operators.joins import lookup, prefilter_keys
from orderloom.operators.sizing import coalesce_if_tiny
from orderloom.sources.scratch import ScratchSpace

_MIN_SEQ = -(2**63)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    # Structs compare field by field, so min or max selects one whole row, ordered by seq first.
    row_struct = F.struct(
        "seq", *[name for name in rows.columns if name not in (*keys, "seq")]
    )
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(agg_func(row_struct).alias("_row"), *agg_columns)
        .select(*keys, "_row.*", *aggregates)
    )


def first_arrival(rows: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    """Return the row with the lowest ``seq`` per key, plus any ``aggregates`` computed over all of the key's rows."""
    return _deduplicate_by_key(rows, keys, F.min, aggregates)


def keep_last_arrival(rows: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    """Like :func:`first_arrival`, but keep the row with the highest ``seq``. A null ``seq`` sorts first."""
    return _deduplicate_by_key(rows, keys, F.max, aggregates)


def might_be_duplicate(rows: DataFrame, key: str, scratch: ScratchSpace) -> Column:
    """Return a predicate on the column ``key`` that matches nulls and all duplicated values, with few false positives.

    Only the keys are shuffled. Rows that do not match have unique keys and can skip the deduplication shuffle.
    """
    keys = rows.select(key).dropna()
    counts = aggregate_high_cardinality(
        keys, [key], [F.count("*").alias("_rows")], rows.count(), scratch
    )
    duplicate_keys = scratch.keep(counts.filter(F.col("_rows") > 1).select(key))
    return F.col(key).isNull() | might_contain(
        duplicate_keys, key, duplicate_keys.count()
    )


def find_conflicting_keys(
    rows: DataFrame,
    key: str,
    is_eligible: Column | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Return the keys that recur after their first accepted occurrence, with its numeric ``seq`` as ``taken``.

    That occurrence is the one in ``history``, or else the first row matching ``is_eligible``. Null keys are ignored.
    """
    eligible_seq = (
        F.col("seq") if is_eligible is None else F.when(is_eligible, F.col("seq"))
    )
    occurrences = rows.dropna(subset=key).select(
        key, "seq", eligible_seq.alias("taken")
    )
    if history is not None:
        existing_keys = prefilter_keys(history, rows, key).withColumn(
            "taken", F.lit(_MIN_SEQ)
        )
        occurrences = occurrences.unionByName(existing_keys, allowMissingColumns=True)
    seq_ranges = (
        coalesce_if_tiny(occurrences)
        .groupBy(key)
        .agg(F.min("taken").alias("taken"), F.max("seq").alias("latest"))
    )
    return seq_ranges.filter(F.col("latest") > F.col("taken")).drop("latest")


def flag_duplicates(
    rows: DataFrame,
    conflicting_keys: DataFrame,
    flag_column: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Keep every row and add ``flag_column``: whether ``seq`` exceeds ``taken`` from :func:`find_conflicting_keys`."""
    is_duplicate = F.coalesce(F.col("seq") > F.col("taken"), F.lit(False))
    joined = lookup(
        rows,
        conflicting_keys,
        conflicting_keys.columns[0],
        probe=probe,
        spread_by=["seq"],
    )
    return joined.withColumn(flag_column, is_duplicate).drop("taken")
