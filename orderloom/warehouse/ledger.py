"""Revenue ledger of dated, signed entries. A return reverses its sale once; later events never change earlier entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.functions.money import MONEY_TYPE
from orderloom.functions.orders import is_completed
from orderloom.operators.joins import filter_new_rows
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import Transaction

TABLE = "revenue_ledger"
_PARTITION_KEYS = ["range", "order_id"]


def rebuild_revenue_ledger(txn: Transaction, events: DataFrame) -> DataFrame:
    """Rebuild the ledger from the stored facts and any valid ``events`` not yet in the fact table.

    An order's balance is its revenue while its status is completed, and 0 otherwise. Each balance change produces an
    entry, posted on the order's running maximum date. Order states are range-partitioned to handle skew: an order
    with many events spans several tasks, each starting from the previous partition's carryover.
    """
    facts = txn.read("fact_orders")
    balance = (
        F.when(is_completed(), F.col("revenue"))
        .otherwise(0)
        .cast(MONEY_TYPE)
        .alias("balance")
    )
    states = facts.unionByName(
        filter_new_rows(events, facts, "event_id"), allowMissingColumns=True
    )
    with ScratchSpace(txn.spark) as scratch:
        states = scratch.keep(
            states.select(
                "order_id", "seq", "event_id", "status", "order_date", balance
            )
        )
        states = scratch.keep(
            states.repartitionByRange("order_id", "seq").withColumn(
                "range", F.spark_partition_id()
            )
        )
        # Safe to broadcast: the carryover has at most two rows per shuffle partition, regardless of ledger size.
        with_carryover = states.join(
            F.broadcast(_compute_range_carryover(states)), _PARTITION_KEYS, "left"
        )
        previous_balance = F.coalesce(
            F.lag("balance").over(_range_order_window()), "opening", F.lit(0)
        )
        posted_on = F.greatest(
            F.max("order_date").over(_range_order_window()), "date_before"
        )
        entries = with_carryover.withColumns(
            {"amount": F.col("balance") - previous_balance, "posted_on": posted_on}
        )
        entry_no = (
            F.row_number().over(_range_order_window())
            + F.coalesce("entries_before", F.lit(0))
        ).cast("int")
        columns = (
            "order_id",
            entry_no.alias("entry_no"),
            "event_id",
            "status",
            "posted_on",
            "amount",
            "balance",
        )
        return txn.replace(TABLE, entries.filter("amount != 0").select(*columns))


def _range_order_window() -> WindowSpec:
    return Window.partitionBy(*_PARTITION_KEYS).orderBy("seq")


def _compute_range_carryover(states: DataFrame) -> DataFrame:
    """Return the balance, latest date and entry count carried into each range partition for its boundary orders."""
    boundary_orders = states.groupBy("range").agg(
        F.explode(F.array(F.min("order_id"), F.max("order_id"))).alias("order_id")
    )
    range_stats = (
        states.join(F.broadcast(boundary_orders), _PARTITION_KEYS, "left_semi")
        .withColumn(
            "changes", F.col("balance") != F.lag("balance").over(_range_order_window())
        )
        .groupBy(*_PARTITION_KEYS)
        .agg(
            F.min_by("balance", F.struct("seq")).alias("first"),
            F.max_by("balance", F.struct("seq")).alias("last"),
            F.max("order_date").alias("date"),
            F.count_if("changes").alias("changes"),
        )
    )
    order_window = Window.partitionBy("order_id").orderBy("range")
    preceding_window = order_window.rowsBetween(Window.unboundedPreceding, -1)
    entry_count = F.col("changes") + (F.col("first") != F.col("opening")).cast("int")
    return range_stats.withColumn(
        "opening", F.lag("last", 1, 0).over(order_window)
    ).select(
        *_PARTITION_KEYS,
        "opening",
        F.max("date").over(preceding_window).alias("date_before"),
        F.sum(entry_count).over(preceding_window).alias("entries_before"),
    )
