"""Net revenue reports. Net revenue is completed minus returned revenue; other statuses contribute zero.

Orders are pre-aggregated per customer or product before dimension joins, to avoid skew from hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import exact_percent, exact_ratio
from orderloom.functions.orders import is_completed, is_returned, signed_revenue
from orderloom.functions.times import format_month_index, to_month_index


def order_month() -> Column:
    """Return ``month`` as a numeric index for grouping; format it afterwards with :func:`with_month_label`."""
    return to_month_index(F.col("order_date")).alias("month")


def with_month_label(df: DataFrame, column: str = "month") -> DataFrame:
    return df.withColumn(column, format_month_index(F.col(column)))


def order_count() -> Column:
    return F.count("*").alias("orders")


def net_revenue() -> Column:
    return F.sum(signed_revenue()).alias("net_revenue")


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each pre-aggregated column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def _return_count() -> Column:
    return F.count_if(is_returned()).alias("returns")


def _revenue_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("revenue")).otherwise(0))


def daily_totals(facts: DataFrame) -> DataFrame:
    """Aggregate the additive measures used by the daily sales report."""
    return facts.groupBy("order_date").agg(
        order_count(),
        F.count_if(is_completed()).alias("completed_orders"),
        _return_count(),
        _revenue_where(is_completed()).alias("completed_revenue"),
        net_revenue(),
    )


def daily_sales_from_totals(totals: DataFrame) -> DataFrame:
    avg_order_value = exact_ratio(
        F.col("completed_revenue"), F.col("completed_orders")
    ).alias("avg_order_value")
    return totals.select(
        "order_date", "orders", "net_revenue", avg_order_value, "returns"
    ).orderBy("order_date")


def daily_sales(facts: DataFrame) -> DataFrame:
    """Compute order count, net revenue, average completed order value and returns per day."""
    return daily_sales_from_totals(daily_totals(facts))


def category_performance(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Rank categories by net revenue, with returns as a percentage of all their orders."""
    per_product = facts.groupBy("product_id").agg(
        order_count(), net_revenue(), _return_count()
    )
    return (
        per_product.join(products, "product_id")
        .groupBy("category")
        .agg(
            *sum_columns("orders", "net_revenue"),
            exact_percent(F.sum("returns"), F.sum("orders")).alias("return_rate_pct"),
        )
        .orderBy(F.desc("net_revenue"), "category")
    )


def value_per_customer(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute net revenue for each customer in the dimension with at least one order."""
    per_customer = facts.groupBy("customer_id").agg(net_revenue())
    return per_customer.join(customers, "customer_id").select(
        "segment", "region", "customer_id", "net_revenue"
    )


def customer_segments(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank segment and region pairs by net revenue. Customers with only cancelled orders still count as active."""
    return (
        value_per_customer(facts, customers)
        .groupBy("segment", "region")
        .agg(F.count("*").alias("active_customers"), *sum_columns("net_revenue"))
        .withColumn(
            "revenue_per_customer",
            exact_ratio(F.col("net_revenue"), F.col("active_customers")),
        )
        .orderBy(F.desc("net_revenue"), "segment", "region")
    )


def monthly_growth(facts: DataFrame) -> DataFrame:
    """Compute monthly net revenue and its growth over the most recent prior month with orders."""
    monthly = with_month_label(facts.groupBy(order_month()).agg(net_revenue()))
    growth = exact_percent(F.col("net_revenue") - F.col("previous"), F.col("previous"))
    # The unpartitioned window is safe because there is only one row per month.
    return (
        monthly.withColumn(
            "previous", F.lag("net_revenue").over(Window.orderBy("month"))
        )
        .select("month", "net_revenue", growth.alias("mom_growth_pct"))
        .orderBy("month")
    )


def revenue_bridge(facts: DataFrame) -> DataFrame:
    """Break down monthly gross revenue by status to reconcile it with net revenue."""
    monthly = facts.groupBy(order_month()).agg(
        F.sum("revenue").alias("gross_revenue"),
        _revenue_where(is_completed()).alias("completed_revenue"),
        _revenue_where(is_returned()).alias("returned_revenue"),
        _revenue_where(~is_completed() & ~is_returned()).alias("other_revenue"),
        net_revenue(),
    )
    return with_month_label(monthly)
