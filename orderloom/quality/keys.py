"""Duplicate key and orphan foreign key detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null key with its row count and distinct row count (1 for exact duplicates)."""
    distinct_rows = (
        df.dropna(subset=key).groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    )
    return (
        distinct_rows.groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("occurrences"), F.count("*").alias("variants"))
        .filter(F.col("occurrences") > 1)
    )


def find_orphan_keys(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return each key in ``df`` that has no match in the dimension, including null, with its row count."""
    key_counts = df.groupBy(key).agg(F.count("*").alias("orphan_rows"))
    return key_counts.join(
        dimension.select(key).distinct(), key, "left_anti"
    ).withColumnRenamed(key, "key_value")
