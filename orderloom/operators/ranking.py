"""Global ranks and running totals that avoid a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.sources.scratch import keep


def with_running_totals(
    rows: DataFrame, order: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Add each measure's inclusive running total as ``<name>`` and its grand total as ``<name>_total``.

    ``order`` must have no ties. Rows are range-partitioned by it, and each partition is offset by the sum of the
    preceding ones. The partitions are materialised first, because Spark would resample the bounds for each consumer.
    """
    partitioned = keep(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    subtotals = partitioned.groupBy("_range").agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    range_window = Window.orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # These unpartitioned windows process only one row per shuffle partition, regardless of table size.
    offsets = subtotals.select(
        "_range",
        *[
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in measures
        ],
        *[F.sum(name).over(total_window).alias(f"{name}_total") for name in measures],
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.col(name) + F.sum(measure).over(window)
        for name, measure in measures.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns(running_totals)
        .drop("_range")
    )


def with_rank(
    rows: DataFrame, order: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a global 1-based rank as ``rank_col``. ``order`` must have no ties."""
    return with_running_totals(rows, order, **{rank_col: F.lit(1)}).drop(
        f"{rank_col}_total"
    )
