"""The daily sales report, stored as a table partitioned by month.

It holds only sums and counts, so late-arriving orders are added to their dates without rescanning the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import format_month_index, to_month_index
from orderloom.plans.reports import daily_totals
from orderloom.sources.store import Snapshot, Transaction

TABLE = "daily_sales"
SCHEMA = (
    "order_date date, orders bigint, completed_orders bigint, returns bigint, added_orders bigint, "
    "completed_revenue decimal(38,2), net_revenue decimal(38,2), refresh_no int"
)
_REFRESH_NO_KEY = f"{TABLE}.refresh_no"
_COUNT_COLUMNS = ("orders", "completed_orders", "returns", "added_orders")
_AMOUNT_COLUMNS = ("completed_revenue", "net_revenue")


def add_orders(txn: Transaction, orders: DataFrame) -> None:
    """Add orders that the report has not counted yet, rewriting only the affected month partitions."""
    month = format_month_index(to_month_index(F.col("order_date")))
    totals = daily_totals(orders).withColumn("added_orders", F.col("orders"))
    if txn.has(TABLE):
        affected_months = (
            orders.select(F.trunc("order_date", "month").alias("order_date"))
            .distinct()
            .select(month)
            .collect()
        )
        existing_totals = txn.read(TABLE, periods=[row[0] for row in affected_months])
        totals = totals.unionByName(
            existing_totals.drop("refresh_no").withColumn("added_orders", F.lit(0))
        )
    txn.notes[_REFRESH_NO_KEY] = txn.notes.get(_REFRESH_NO_KEY, 0) + 1
    restated_totals = totals.groupBy("order_date").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        *[F.sum(name).cast("decimal(38,2)").alias(name) for name in _AMOUNT_COLUMNS],
        F.lit(txn.notes[_REFRESH_NO_KEY]).alias("refresh_no"),
    )
    txn.replace_periods(TABLE, restated_totals, month)


def get_latest_restatement(snapshot: Snapshot) -> DataFrame:
    """Return every stored day with the order count added by the latest refresh and a ``state``: kept, new or restated."""
    added_orders = F.when(
        F.col("refresh_no") == snapshot.notes[_REFRESH_NO_KEY], F.col("added_orders")
    ).otherwise(0)
    state = (
        F.when(added_orders == 0, "kept")
        .when(added_orders == F.col("orders"), "new")
        .otherwise("restated")
    )
    return snapshot.read(TABLE).select(
        "order_date",
        "orders",
        added_orders.alias("added_orders"),
        "net_revenue",
        state.alias("state"),
    )
