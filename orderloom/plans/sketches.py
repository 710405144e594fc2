"""Approximate aggregations using bounded-size sketches, for dashboards where shuffling every key is too slow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.orders import is_completed
from orderloom.operators.joins import lookup
from orderloom.plans.reports import (
    order_count,
    order_month,
    sum_columns,
    with_month_label,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# The quantile rank error is at most 1/2000 of the row count.
_QUANTILE_ACCURACY = 2_000
# With this many counters, the error in a frequent value's count is less than 0.1% of the row count.
_MAX_TRACKED_VALUES = 3_000
# Midpoint between the frequencies that must (1%) and must not (0.5%) be reported.
_HOT_KEY_THRESHOLD = 0.0075
_MERGE_GROUPS = 256


def customer_sketches(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of ``customers`` per month and category."""
    # Hash first so that empty IDs are counted; the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_PRECISION_BITS).alias(
        "customers"
    )
    enriched = lookup(
        facts, products.select("product_id", "category"), "product_id", "inner"
    )
    return with_month_label(
        enriched.groupBy(order_month(), "category").agg(order_count(), sketch)
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per month and category, per month, per category and overall."""
    level = F.array(*map(F.lit, ("month_category", "month", "category", "all")))[
        F.grouping_id().cast("int")
    ]
    customer_count = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return (
        sketches.cube("month", "category")
        .agg(
            level.alias("level"),
            *sum_columns("orders"),
            customer_count.alias("approx_customers"),
        )
        .select("level", "month", "category", "orders", "approx_customers")
    )


def order_value_quantiles(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of completed order value per category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        F.col("revenue").cast("double"), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        lookup(
            facts.filter(is_completed()),
            products.select("product_id", "category"),
            "product_id",
            "inner",
        )
        .groupBy("category")
        .agg(order_count(), estimates.alias("estimates"))
        .select(
            "category",
            "orders",
            *[
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ],
        )
    )


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's hot keys with estimated counts: all values in at least 1% of rows, and none under 0.5%.

    Each task sketches its rows in one pass. The sketches are merged in two stages, so that no task reads them all.
    """
    max_tracked = F.lit(_MAX_TRACKED_VALUES)
    sketches = (
        df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.count("*").alias("total_rows"),
            *[
                F.call_function(
                    "approx_top_k_accumulate", F.col(name), max_tracked
                ).alias(name)
                for name in columns
            ],
        )
        # Group by a constant so that an empty input, which has no sketch to read, produces no rows.
        .groupBy(F.lit(True))
        .agg(
            *sum_columns("total_rows"),
            *[
                F.call_function("approx_top_k_combine", F.col(name), max_tracked).alias(
                    name
                )
                for name in columns
            ],
        )
    )
    top_k = F.lit(int(1 / _HOT_KEY_THRESHOLD) * 2)
    estimates = sketches.select(
        "total_rows",
        *[
            F.call_function("approx_top_k_estimate", F.col(name), top_k).alias(name)
            for name in columns
        ],
    )
    return (
        estimates.unpivot("total_rows", list(columns), "column_name", "values")
        .select(
            "column_name",
            F.inline("values").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("approx_rows") >= F.col("total_rows") * _HOT_KEY_THRESHOLD)
        )
    )
