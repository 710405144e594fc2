"""Exact per-group quantiles, computed without collecting all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import join_null_safe

MEDIAN = Fraction(1, 2)
_BAND_WIDTH = 128


def exact_quantiles(
    histogram: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    fractions: Mapping[str, Fraction],
    size: str | None = None,
) -> DataFrame:
    """Return, per group and fraction, the value at rank ceiling(fraction * n) of its n values in ascending order.

    ``histogram`` is ``rows.groupBy(*group_keys, value_column).count()`` over non-null integers or cents. Values are
    bucketed by range to locate the bucket containing each rank, and only those buckets are then sorted. ``size``
    names an optional output column for n.
    """

    def target_rank(fraction: Fraction) -> Column:
        return F.expr(
            f"(_n * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
        )

    bucketed = histogram.withColumn("_band", F.floor(F.col(value_column) / _BAND_WIDTH))
    window = Window.partitionBy(*group_keys)
    buckets = (
        bucketed.groupBy(*group_keys, "_band")
        .agg(F.sum("count").alias("_size"))
        .withColumns(
            {
                "_through": F.sum("_size").over(window.orderBy("_band")),
                "_n": F.sum("_size").over(window),
            }
        )
        .withColumn("_before", F.col("_through") - F.col("_size"))
    )
    contains_rank = [
        target_rank(fraction).between(F.col("_before") + 1, F.col("_through"))
        for fraction in fractions.values()
    ]
    candidates = join_null_safe(
        bucketed, buckets.filter(reduce(or_, contains_rank)), [*group_keys, "_band"]
    )
    cumulative_count = F.col("_before") + F.sum("count").over(
        Window.partitionBy(*group_keys, "_band").orderBy(value_column)
    )
    aggregates = [
        F.min(
            F.when(F.col("_reached") >= target_rank(fraction), F.col(value_column))
        ).alias(name)
        for name, fraction in fractions.items()
    ]
    if size:
        aggregates.append(F.max("_n").alias(size))
    return (
        candidates.withColumn("_reached", cumulative_count)
        .groupBy(*group_keys)
        .agg(*aggregates)
    )
