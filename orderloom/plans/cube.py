"""Sales cube over month, category and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.grouping import (
    aggregate_high_cardinality,
    repartition_for_grouping,
)
from orderloom.operators.joins import lookup
from orderloom.plans.reports import (
    net_revenue,
    order_count,
    order_month,
    sum_columns,
    with_month_label,
)
from orderloom.sources.tables import StarSchema

_MONEY_COLUMNS = ("gross_revenue", "net_revenue")
_LEVELS_PER_CUSTOMER = 4


def build_sales_cube(star: StarSchema) -> DataFrame:
    """Aggregate sales over all eight grouping sets, with exact distinct customer counts.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for category and 1 for segment.

    Each customer has one segment, so customer counts are additive across segments. Only month and category are
    therefore cubed per customer, reusing the customer join's partitioning, and segment is rolled up from the
    aggregated cells. The partition count scales with the number of orders.
    """
    row_count = star.orders.count()
    orders = star.orders.select(
        "customer_id", "product_id", order_month(), "status", "revenue"
    )
    enriched = lookup(
        orders, star.products.select("product_id", "category"), "product_id"
    )
    measures = [order_count(), F.sum("revenue").alias("gross_revenue"), net_revenue()]
    customer_totals = aggregate_high_cardinality(
        enriched, ["customer_id", "month", "category"], measures, row_count
    )
    sales = (
        repartition_for_grouping(
            customer_totals, ["customer_id"], _LEVELS_PER_CUSTOMER * row_count
        )
        .join(star.customers.select("customer_id", "segment"), "customer_id", "left")
        .withColumn("rolled_up", F.lit(0))
    )
    keys = ("rolled_up", "month", "category", "segment")
    cells = (
        _with_subtotals(_with_subtotals(sales, "month", 4), "category", 2)
        .groupBy("customer_id", *keys)
        .agg(*sum_columns("orders", *_MONEY_COLUMNS))
        .groupBy(*keys)
        .agg(
            *sum_columns("orders"),
            F.count("*").alias("customers"),
            *sum_columns(*_MONEY_COLUMNS),
        )
    )
    cube = (
        _with_subtotals(cells, "segment", 1)
        .groupBy(*keys)
        .agg(*sum_columns("orders", "customers", *_MONEY_COLUMNS))
    )
    return with_month_label(cube)


def _with_subtotals(df: DataFrame, column: str, flag: int) -> DataFrame:
    """Emit each row plus a subtotal copy with ``column`` set to null and ``flag`` added to ``rolled_up``.

    Unlike ``cube``, this preserves the partitioning.
    """
    exploded = df.withColumn("_flag", F.explode(F.array(F.lit(0), F.lit(flag))))
    updates = {
        column: F.when(F.col("_flag") == 0, F.col(column)),
        "rolled_up": F.col("rolled_up") + F.col("_flag"),
    }
    return exploded.withColumns(updates).drop("_flag")
