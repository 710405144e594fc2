"""Quarantine and reprocess orders rejected only because of a late-arriving customer or product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.medallion.silver import (
    UNKNOWN_CUSTOMER,
    UNKNOWN_PRODUCT,
    to_silver_schema,
    deduplicate_order_events,
    unknown_key_reason,
)
from orderloom.operators.joins import flag_known_keys
from orderloom.parallel import run_concurrently
from orderloom.sources.store import Transaction

HELD, RELEASED = "held_orders", "released_orders"


def held_orders(
    events: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the orders that Silver rejects only for an unknown customer or product key."""
    deduplicated = deduplicate_order_events(events, customers, products)
    return to_silver_schema(
        deduplicated.filter(F.col("reason").isin(UNKNOWN_CUSTOMER, UNKNOWN_PRODUCT))
    )


def reprocess(txn: Transaction, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Release quarantined orders whose keys now exist, and return every retried order with its ``outcome``."""
    quarantined = txn.read(HELD)
    outcome = F.coalesce(unknown_key_reason(), F.lit("released")).alias("outcome")
    retried = flag_known_keys(quarantined, customers, products).select(
        *quarantined.columns, outcome
    )
    is_released = F.col("outcome") == "released"
    released, still_quarantined = run_concurrently(
        txn.spark,
        lambda: txn.append(
            RELEASED, retried.filter(is_released), audit_columns=["outcome"]
        ),
        lambda: txn.replace(
            HELD, retried.filter(~is_released), audit_columns=["outcome"]
        ),
    )
    return released.unionByName(still_quarantined)
