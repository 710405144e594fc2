"""SCD Type 1 upsert: the latest change per key overwrites the target row, and rows with no change are retained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge ``changes``, ordered by ``seq``, into a target with one row per key, using a single shuffle.

    Changes with a null key are skipped. The result has the target's columns and an ``action`` of 'inserted',
    'updated' or 'unchanged'.
    """
    values = F.struct(*[name for name in target.columns if name != key])
    old_rows = target.select(key, values.alias("old"))
    new_rows = changes.filter(F.col(key).isNotNull()).select(
        key, "seq", values.alias("new")
    )
    merged = (
        old_rows.unionByName(new_rows, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.first("old", ignorenulls=True).alias("old"),
            F.max_by("new", "seq").alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    return merged.select(
        key, F.coalesce(new, old).alias("row"), action.alias("action")
    ).select(key, "row.*", "action")
