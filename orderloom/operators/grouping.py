"""Group by high-cardinality keys with a bounded number of groups per task.

A plain aggregation holds every key of an input split, and then every key of one of a fixed number of partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.sources.scratch import ScratchSpace

ROWS_PER_TASK = 1_000_000
_FREQUENT_KEYS = 20_000


def repartition_for_grouping(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to group ``row_count`` rows. Spark sizes small shuffles itself."""
    if row_count <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(math.ceil(row_count / ROWS_PER_TASK), parallelism), *keys
    )


def aggregate_high_cardinality(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    row_count: int,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Compute ``rows.groupBy(*keys).agg(*aggregates)`` for about ``row_count`` rows whose keys may all be distinct.

    Only hot keys are partially aggregated before the shuffle, to prevent skew. The remaining rows are shuffled first.
    Hot keys are detected by sampling, which never affects the result. A large input is read three times.
    """
    if row_count <= ROWS_PER_TASK:
        return rows.groupBy(*keys).agg(*aggregates)
    key_hash = F.xxhash64(*keys).alias("_hash")
    sample_counts = (
        rows.sample(ROWS_PER_TASK / 4 / row_count, seed=0).groupBy(key_hash).count()
    )
    top_counts = (
        sample_counts.filter(F.col("count") > 1)
        .orderBy(F.desc("count"), "_hash")
        .limit(_FREQUENT_KEYS)
    )
    hot_hashes = F.broadcast(
        (scratch or ScratchSpace(rows.sparkSession)).keep(top_counts.select("_hash"))
    )
    hot_rows, cold_rows = (
        rows.select("*", key_hash).join(hot_hashes, "_hash", how).drop("_hash")
        for how in ("semi", "anti")
    )
    results = [
        df.groupBy(*keys).agg(*aggregates)
        for df in (hot_rows, repartition_for_grouping(cold_rows, keys, row_count))
    ]
    return results[0].union(results[1])
