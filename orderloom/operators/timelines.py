"""Time series operators. Inputs have one row per key and day or month, so the date range bounds the rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add a zero-filled row for each missing period in each group. ``period_col`` must be a date or integer column.

    Each group spans ``first`` to ``last``, which default to its own earliest and latest periods.
    """
    period = F.col(period_col)
    window = Window.partitionBy(*group_cols).orderBy(period_col)
    start = (
        period
        if first is None
        else F.when(F.lag(period).over(window).isNull(), first).otherwise(period)
    )
    end = F.coalesce(F.lead(period).over(window) - 1, period if last is None else last)
    spans = df.withColumns({"_start": start, "_end": end})
    exploded = spans.withColumn("_period", F.explode(F.sequence("_start", "_end")))
    measures = [name for name in df.columns if name not in (*group_cols, period_col)]
    zero_filled = [
        F.when(F.col("_period") == period, F.col(name)).otherwise(0).alias(name)
        for name in measures
    ]
    return exploded.select(
        *group_cols, F.col("_period").alias(period_col), *zero_filled
    )


def as_of(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, valid_from: str
) -> DataFrame:
    """As-of join each row to its key's latest version on or before ``date_col``. Unmatched rows get nulls.

    The inputs are unioned and versions are forward-filled per key, so no row matches more than one version.
    """
    attributes = F.struct(
        *[name for name in versions.columns if name not in (key, valid_from)]
    )
    changes = versions.dropna(subset=key).select(
        key, F.col(valid_from).alias(date_col), attributes.alias("_version")
    )
    is_fact = F.col("_version").isNull()
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, is_fact)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(changes, allowMissingColumns=True)
        .withColumn("_current", F.last("_version", ignorenulls=True).over(window))
        .filter(is_fact)
        .select(*df.columns, "_current.*")
    )
