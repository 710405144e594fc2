"""Staging models: lenient type coercion and string normalisation. No rows are dropped, and id values are unchanged."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import read_date, read_integer, read_money
from orderloom.quality.data_tests import not_null, relationships, unique
from orderloom.sources.tables import StarSchema

ORDERS, CUSTOMERS, PRODUCTS = MODEL_NAMES = (
    "stg_orders",
    "stg_customers",
    "stg_products",
)

TESTS = (
    unique(ORDERS, "order_id"),
    not_null(ORDERS, "order_id"),
    not_null(ORDERS, "customer_id"),
    relationships(ORDERS, "customer_id", CUSTOMERS),
    not_null(ORDERS, "product_id"),
    relationships(ORDERS, "product_id", PRODUCTS),
    not_null(ORDERS, "order_date"),
    not_null(ORDERS, "revenue"),
    not_null(ORDERS, "quantity"),
    unique(CUSTOMERS, "customer_id"),
    not_null(CUSTOMERS, "customer_id"),
    unique(PRODUCTS, "product_id"),
    not_null(PRODUCTS, "product_id"),
)


def _ids(*names: str) -> list[Column]:
    return [F.col(name).cast("string") for name in names]


def _coerce_column(
    df: DataFrame, name: str, data_type: str, parser: Callable[[Column], Column]
) -> Column:
    """Return the column unchanged if it already has ``data_type`` (as in a warehouse table); otherwise parse it."""
    return (
        F.col(name)
        if (name, data_type) in df.dtypes
        else parser(F.col(name)).alias(name)
    )


def stage_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        *_ids("order_id", "event_id", "customer_id", "product_id"),
        _coerce_column(orders, "order_date", "date", read_date),
        F.lower(F.trim("status")).alias("order_status"),
        _coerce_column(orders, "revenue", "decimal(18,2)", read_money),
        _coerce_column(orders, "quantity", "int", read_integer),
    )


def stage_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        *_ids("customer_id"),
        F.trim("region").alias("region"),
        F.trim("segment").alias("customer_segment"),
    )


def stage_products(products: DataFrame) -> DataFrame:
    unit_cost = _coerce_column(products, "unit_cost", "decimal(18,2)", read_money)
    return products.select(
        *_ids("product_id"), F.trim("category").alias("category"), unit_cost
    )


def stage_exports(exports: StarSchema) -> StarSchema:
    return StarSchema(
        stage_orders(exports.orders),
        stage_customers(exports.customers),
        stage_products(exports.products),
    )


def register_temp_view(name: str, model: DataFrame) -> DataFrame:
    """Register a model as a session-scoped temp view and return it. The view is evaluated lazily."""
    model.createOrReplaceTempView(name)
    return model
