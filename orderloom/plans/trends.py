"""Sales time series with missing dates filled in. Window functions run on daily aggregates, not individual orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.operators.timelines import fill_gaps
from orderloom.plans.reports import net_revenue, order_count
from orderloom.sources.scratch import keep

BASELINE_WEEKS = 8
ALERT_FACTOR = 2


def daily_category_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate net revenue by category and order date, omitting dates without orders."""
    categorised = lookup(
        facts, products.select("product_id", "category"), "product_id", "inner"
    )
    return categorised.groupBy("category", "order_date").agg(net_revenue())


def rolling_totals(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute net revenue per category for every calendar day, with 7-day, 28-day and month-to-date totals."""
    totals = keep(daily_category_revenue(facts, products))
    date_range = totals.agg(
        F.struct(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    ).scalar()
    daily_revenue = fill_gaps(
        totals, ["category"], "order_date", date_range["first"], date_range["last"]
    )
    category_window = Window.partitionBy("category").orderBy("order_date")
    mtd_window = Window.partitionBy("category", F.trunc("order_date", "month")).orderBy(
        "order_date"
    )
    return daily_revenue.withColumns(
        {
            "net_revenue_7d": F.sum("net_revenue").over(
                category_window.rowsBetween(-6, 0)
            ),
            "net_revenue_28d": F.sum("net_revenue").over(
                category_window.rowsBetween(-27, 0)
            ),
            "net_revenue_mtd": F.sum("net_revenue").over(mtd_window),
        }
    )


def volume_alerts(facts: DataFrame) -> DataFrame:
    """Flag days whose order count is over twice or under half the same-weekday median of the previous eight weeks."""
    daily_counts = fill_gaps(
        facts.groupBy("order_date").agg(order_count()), [], "order_date"
    )
    window = (
        Window.partitionBy(F.dayofweek("order_date"))
        .orderBy("order_date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    baseline = F.col("recent")
    orders = F.col("orders")
    expected = F.col("expected_orders")
    mid = BASELINE_WEEKS // 2
    median = F.when(
        F.size(baseline) == BASELINE_WEEKS,
        (F.get(baseline, mid - 1) + F.get(baseline, mid)) / 2,
    )
    alert = F.when(orders > expected * ALERT_FACTOR, "spike").when(
        orders < expected / ALERT_FACTOR, "drop"
    )
    return (
        daily_counts.withColumn(
            "recent", F.sort_array(F.collect_list(orders).over(window))
        )
        .select("order_date", orders, median.alias("expected_orders"))
        .withColumn("alert", alert)
    )
