"""DataFrame helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.sources.scratch import keep

# About 64 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it inside each lambda."""
    return F.transform(F.array(value), func)[0]


def null_safe_join_key(column_name: str) -> Column:
    """Build a join key from a label column so that nulls match each other."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(column_name).cast("string")), F.lit("")
    )


def semi_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is in ``ids``. Text is shuffled only if ``ids`` is too large to broadcast."""
    return docs.join(_broadcast_ids_if_small(ids), "doc_id", "left_semi")


def anti_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is not in ``ids``, the complement of :func:`semi_join_documents`."""
    return docs.join(_broadcast_ids_if_small(ids), "doc_id", "left_anti")


def _broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    ids = keep(ids.select("doc_id"))
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows, filtering first to keep the sort small."""
    fraction = min(2 * size / max(df.count(), 1), 1)
    key_hash = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(2**40))
    return df.filter(key_hash < fraction * 2**40).orderBy(key_hash, key).limit(size)
