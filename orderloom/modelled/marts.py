"""Data marts built from the sales fact table. Revenue is gross and includes orders of every status."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import exact_percent, exact_ratio


def _volume_aggregates(units_alias: str) -> list[Column]:
    return [
        F.count("*").alias("total_orders"),
        F.sum("quantity").alias(units_alias),
        F.sum("revenue").alias("total_revenue"),
    ]


def _total(column: str) -> Column:
    return F.sum(column).alias(column)


def _average_order_value() -> Column:
    return exact_ratio(F.sum("revenue"), F.count("revenue")).alias(
        "average_order_value"
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_date").agg(
        *_volume_aggregates("total_units_sold"),
        _total("total_cost"),
        _total("estimated_profit"),
        _average_order_value(),
    )


def category_performance(fact: DataFrame) -> DataFrame:
    margin = exact_percent(F.sum("estimated_profit"), F.sum("revenue")).alias(
        "estimated_profit_margin_pct"
    )
    return fact.groupBy("category").agg(
        *_volume_aggregates("units_sold"),
        _total("total_cost"),
        _total("estimated_profit"),
        margin,
    )


def customer_segments(fact: DataFrame) -> DataFrame:
    customer_count = F.count_distinct("customer_id")
    return fact.groupBy("customer_segment").agg(
        customer_count.alias("total_customers"),
        *_volume_aggregates("total_units_sold"),
        _total("estimated_profit"),
        _average_order_value(),
        exact_ratio(F.sum("revenue"), customer_count).alias("revenue_per_customer"),
    )


MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "mart_daily_sales": daily_sales,
    "mart_category_performance": category_performance,
    "mart_customer_segments": customer_segments,
}
