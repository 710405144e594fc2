"""Row-level business rules for orders. Every predicate returns true or false, never null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.money import MONEY_LIMIT

COMPLETED, RETURNED, CANCELLED = STATUSES = ("completed", "returned", "cancelled")
MAX_QUANTITY = 2**31 - 1


def _null_as_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def is_completed() -> Column:
    return F.col("status").eqNullSafe(COMPLETED)


def is_returned() -> Column:
    return F.col("status").eqNullSafe(RETURNED)


def has_id(column: str) -> Column:
    """Check that an id is neither null nor empty."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def has_valid_status() -> Column:
    return _null_as_false(F.col("status").isin(*STATUSES))


def has_valid_revenue() -> Column:
    """Check that revenue is non-negative and below ``MONEY_LIMIT``. NaN sorts above the limit, so it fails too."""
    return _null_as_false((F.col("revenue") >= 0) & (F.col("revenue") < MONEY_LIMIT))


def has_valid_quantity() -> Column:
    return _null_as_false(F.col("quantity").between(1, MAX_QUANTITY))


def signed_revenue() -> Column:
    """Return an order's contribution to net revenue: added if completed, subtracted if returned, otherwise zero."""
    revenue = F.col("revenue")
    return F.when(is_completed(), revenue).when(is_returned(), -revenue).otherwise(0)


def total_cost() -> Column:
    return F.col("quantity") * F.col("unit_cost")


def estimated_profit() -> Column:
    """Return revenue minus the cost of goods sold; null if the cost is missing."""
    return F.col("revenue") - total_cost()
