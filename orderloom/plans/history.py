"""Point-in-time dimensions. Feeds are deduplicated to the latest row per key and day before any window is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.orders import estimated_profit, is_completed, total_cost
from orderloom.functions.text import read_money
from orderloom.operators.dedup import keep_last_arrival
from orderloom.operators.timelines import as_of
from orderloom.plans.reports import (
    net_revenue,
    order_count,
    order_month,
    sum_columns,
    with_month_label,
)


def _daily_versions(feed: DataFrame, key: str, *attributes: str) -> DataFrame:
    records = feed.dropna(subset=key).select("seq", key, "delivered_on", *attributes)
    return keep_last_arrival(records, key, "delivered_on").drop("seq")


def build_customer_scd2(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per change of region or segment. ``valid_to`` is exclusive."""
    window = Window.partitionBy("customer_id").orderBy("delivered_on")
    attributes = F.struct("region", "segment")
    changes = (
        _daily_versions(feed, "customer_id", "region", "segment")
        .withColumn("repeats", attributes.eqNullSafe(F.lag(attributes).over(window)))
        .filter(~F.col("repeats"))
    )
    return changes.select(
        "customer_id",
        F.row_number().over(window).alias("version"),
        "region",
        "segment",
        F.col("delivered_on").alias("valid_from"),
        F.lead("delivered_on").over(window).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def point_in_time_segment_sales(
    facts: DataFrame, customer_feed: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by each customer's segment as of the order date."""
    daily = facts.groupBy("customer_id", "order_date").agg(order_count(), net_revenue())
    versions = _daily_versions(customer_feed, "customer_id", "segment")
    monthly = (
        as_of(daily, versions, "customer_id", "order_date", "delivered_on")
        .groupBy("customer_id", order_month(), "segment")
        .agg(*sum_columns("orders", "net_revenue"))
        .groupBy("month", "segment")
        .agg(
            *sum_columns("orders"),
            F.count("*").alias("active_customers"),
            *sum_columns("net_revenue"),
        )
    )
    return with_month_label(monthly)


def point_in_time_profit(facts: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Compute monthly profit on completed orders per category, using the category and cost as of the order date."""
    completed = facts.filter(is_completed())
    daily = completed.groupBy("product_id", "order_date").agg(
        order_count(), *sum_columns("revenue", "quantity")
    )
    costs = product_feed.withColumn("unit_cost", read_money(F.col("unit_cost")))
    versions = _daily_versions(costs, "product_id", "category", "unit_cost")
    has_cost = F.col("unit_cost").isNotNull()
    monthly = (
        as_of(daily, versions, "product_id", "order_date", "delivered_on")
        .groupBy(order_month(), "category")
        .agg(
            *sum_columns("orders"),
            F.sum(F.when(has_cost, 0).otherwise(F.col("orders"))).alias(
                "uncosted_orders"
            ),
            F.sum(F.when(has_cost, F.col("revenue"))).alias("costed_revenue"),
            F.sum(total_cost()).alias("total_cost"),
            F.sum(estimated_profit()).alias("estimated_profit"),
        )
    )
    return with_month_label(monthly)
