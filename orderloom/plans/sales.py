"""Denormalised sales fact shared by the lake and the modelled marts. Revenue is gross and includes all statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.functions.orders import estimated_profit, total_cost
from orderloom.operators.joins import lookup
from orderloom.sources.tables import StarSchema

SALES_COLUMNS = (
    "order_id",
    "event_id",
    "order_date",
    "order_status",
    "customer_id",
    "region",
    "customer_segment",
    "product_id",
    "category",
    "quantity",
    "revenue",
    "unit_cost",
    "total_cost",
    "estimated_profit",
)


def with_costs(
    orders: DataFrame, products: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Enrich orders with product attributes, cost and profit. This is sufficient for daily and category marts."""
    enriched = lookup(orders, products, "product_id", probe=probe)
    return enriched.withColumns(
        {"total_cost": total_cost(), "estimated_profit": estimated_profit()}
    )


def sales_fact(star: StarSchema, *extra_cols: str) -> DataFrame:
    """Enrich orders with customer and product attributes, cost and profit, passing through ``extra_cols``.

    Orders with no matching dimension row are retained with null attributes.
    """
    enriched = lookup(star.orders, star.customers, "customer_id")
    return with_costs(enriched, star.products, probe=star.orders).select(
        *SALES_COLUMNS, *extra_cols
    )
