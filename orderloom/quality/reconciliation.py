"""Reconciliation of data mart totals against their source fact table."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import union_with_label
from orderloom.operators.sizing import coalesce_if_tiny


def reconcile(
    fact: DataFrame, marts: Mapping[str, DataFrame], tolerance: Decimal = Decimal(0)
) -> DataFrame:
    """Return one row per mart with its totals, the ``fact`` totals and a ``failed`` flag.

    Order counts must match exactly, and monetary totals within the tolerance. A null total fails, so an empty mart
    never passes.
    """
    return _compare_totals(
        fact.agg(F.struct(*fact_totals())).scalar(), marts, tolerance
    )


def reconcile_totals(
    totals: Mapping[str, Any], marts: Mapping[str, DataFrame], tolerance: Decimal
) -> DataFrame:
    """Like :func:`reconcile`, but use the :func:`fact_totals` observed at write time to avoid a fact table scan."""
    return _compare_totals(
        F.struct(*[F.lit(value).alias(name) for name, value in totals.items()]),
        marts,
        tolerance,
    )


def fact_totals() -> list[Column]:
    """Return the aggregate expressions for the sales fact totals that each mart must match."""
    return _total_columns(F.count("*"), "revenue")


def _total_columns(order_count: Column, revenue_col: str) -> list[Column]:
    profit = F.sum("estimated_profit").alias("total_profit")
    return [
        order_count.alias("total_orders"),
        F.sum(revenue_col).alias("total_revenue"),
        profit,
    ]


def _compare_totals(
    expected_totals: Column, marts: Mapping[str, DataFrame], tolerance: Decimal
) -> DataFrame:
    def matches(name: str, max_diff: Decimal) -> Column:
        return F.coalesce(
            F.abs(F.col(name) - F.col("fact")[name]) <= max_diff, F.lit(False)
        )

    total_exprs = _total_columns(F.sum("total_orders"), "total_revenue")
    mart_totals = {
        name: coalesce_if_tiny(mart).agg(*total_exprs) for name, mart in marts.items()
    }
    passed = (
        matches("total_orders", Decimal(0))
        & matches("total_revenue", tolerance)
        & matches("total_profit", tolerance)
    )
    return (
        union_with_label("mart_name", mart_totals)
        .withColumn("fact", expected_totals)
        .withColumn("failed", ~passed)
    )
