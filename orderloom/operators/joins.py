"""Joins that broadcast only after a size check, and otherwise salt hot keys to avoid skew."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.bloom import might_contain
from orderloom.operators.sizing import estimated_bytes, fits_broadcast, coalesce_if_tiny
from orderloom.session import shuffle_partitions
from orderloom.sources.scratch import ScratchSpace

_SALTS_PER_TASK = 4
_SAMPLE_FRACTION = 0.01
_HASHED_BYTES_PER_TASK = 32 * 1024 * 1024


def _salt_count(rows: DataFrame, key: str, total_salts: int) -> Column:
    """Return each key's number of salts, based on its sampled frequency. This never affects the join result."""
    counts = (
        rows.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0).rollup(key).count()
    )
    counts = dict(counts.orderBy(F.desc("count"), key).take(total_salts + 1))
    sample_size = counts.pop(None, 0)
    keys_by_salt_count = defaultdict(list)
    for value, count in counts.items():
        keys_by_salt_count[
            1 << (count * total_salts // sample_size).bit_length()
        ].append(value)
    cases = [
        F.when(F.col(key).isin(values), num_salts)
        for num_salts, values in keys_by_salt_count.items()
        if num_salts > 1
    ]
    return F.coalesce(*cases, F.lit(1))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    probe: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join rows to a lookup table with one row per key, using any join type that drops unmatched table rows.

    A small table is broadcast. Otherwise each hot key (one with more than a fraction of a task's rows) is salted
    across as many tasks as it needs, and only those keys' table rows are replicated. Detecting hot keys takes an extra
    scan of the rows, or of a cheaper ``probe`` with the same keys. ``spread_by`` names columns to hash into the salt,
    so that a hot key is split even if it comes from few input partitions.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    total_salts = _SALTS_PER_TASK * shuffle_partitions(rows.sparkSession)
    num_salts = F.when(F.col(key).isNull(), total_salts).otherwise(
        _salt_count(rows if probe is None else probe, key, total_salts)
    )
    # The input partition ID is stable across task retries, and it separates even identical rows.
    salt = F.pmod(F.hash(F.spark_partition_id(), *spread_by), num_salts)
    table = table.filter(F.col(key).isNotNull())
    salt_values = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        rows.withColumn("_salt", salt)
        .join(table.withColumn("_salt", salt_values), [key, "_salt"], how)
        .drop("_salt")
    )


def with_shuffle_hash_hint(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for :func:`lookup` if the table is too large to broadcast but small per partition.

    The other side is then streamed without sorting, which avoids spills and keeps adjacent rows together.
    """
    partition_bytes = estimated_bytes(table) // shuffle_partitions(table.sparkSession)
    return (
        table
        if fits_broadcast(table) or partition_bytes > _HASHED_BYTES_PER_TASK
        else table.hint("shuffle_hash")
    )


def materialise_for_lookup(
    rows: DataFrame, tables: Sequence[DataFrame], scratch: ScratchSpace | None = None
) -> DataFrame:
    """Materialise rows that are expensive to compute if :func:`lookup` would read them twice."""
    return (
        rows
        if all(map(fits_broadcast, tables))
        else (scratch or ScratchSpace(rows.sparkSession)).keep(rows)
    )


def materialise_for_size_estimate(
    table: DataFrame, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Materialise a selective result whose estimated size is too large to broadcast, since its actual size may fit."""
    return materialise_for_lookup(table, [table], scratch)


def flag_known_keys(
    rows: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Add ``known_customer`` and ``known_product``. Null keys are unknown; duplicate dimension keys cause no fan-out.

    With a ``scratch``, the keys missing from a large dimension are materialised there and joined instead. This scans
    the rows' keys once more, but the rows are shuffled only if the unknown keys are also too large to broadcast.
    """
    flagged = rows
    spread_by = ["seq"] if "seq" in rows.columns else []
    for name, dimension in {"customer": customers, "product": products}.items():
        key, flag = f"{name}_id", f"known_{name}"
        if scratch and not fits_broadcast(dimension.select(key)):
            unknown_keys = scratch.keep(
                rows.select(key)
                .dropna()
                .distinct()
                .join(dimension.select(key), key, "left_anti")
            )
            flagged = lookup(
                flagged,
                unknown_keys.withColumn(flag, F.lit(False)),
                key,
                probe=rows,
                spread_by=spread_by,
            )
            flagged = flagged.withColumn(flag, F.coalesce(flag, F.col(key).isNotNull()))
        else:
            known_keys = coalesce_if_tiny(
                prefilter_keys(dimension, rows, key)
            ).distinct()
            flagged = lookup(
                flagged,
                known_keys.withColumn(flag, F.lit(True)),
                key,
                probe=rows,
                spread_by=spread_by,
            )
    return flagged.fillna(False, ["known_customer", "known_product"])


def prefilter_keys(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Like :func:`prefilter_rows`, but return only the key column."""
    return prefilter_rows(history.select(key), batch, key)


def prefilter_rows(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large history or dimension table to a superset of the rows whose key appears in ``batch``.

    The filter is applied at scan time, so that a later shuffle scales with the batch size. It uses a semi join if the
    batch's keys can be broadcast, and a Bloom filter otherwise.
    """
    existing = history.dropna(subset=key)
    batch_keys = batch.select(key)
    if fits_broadcast(existing):
        return existing
    if fits_broadcast(batch_keys):
        return existing.join(F.broadcast(batch_keys), key, "left_semi")
    return (
        existing.filter(might_contain(batch_keys, key))
        if estimated_bytes(existing) > estimated_bytes(batch_keys)
        else existing
    )


def filter_new_rows(rows: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``history``. Expects at most one row per ``key``."""
    return rows.join(prefilter_keys(history, rows, key), key, "left_anti")


def full_join(existing: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Full outer join on a unique key, avoiding Spark's shuffle of the whole large table when ``changes`` is small."""
    if fits_broadcast(existing) or not fits_broadcast(changes):
        return existing.join(changes, key, "full")
    left_joined = existing.join(F.broadcast(changes), key, "left")
    return left_joined.unionByName(
        filter_new_rows(changes, existing, key), allowMissingColumns=True
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two aggregates on their grouping columns using null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` that holds the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
