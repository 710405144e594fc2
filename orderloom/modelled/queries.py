"""Queries that build the modelled layer from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import money_as_double
from orderloom.modelled import build, marts, seeds, staging
from orderloom.plans.sales import sales_fact, with_costs
from orderloom.quality.data_tests import run_tests
from orderloom.sources.scratch import new_folder
from orderloom.sources.store import TableStore
from orderloom.sources.tables import (
    StarSchema,
    read_star_schema,
    read_table,
    read_tables,
)


def csv_read_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored star schema as CSV, load the files with schema inference, and return the loaded orders."""
    export_dir = new_folder(spark)
    store = TableStore(spark, new_folder(spark))
    build.write_exports(read_star_schema(spark, data_dir), export_dir)
    seeds.load_seeds(store, export_dir)
    # Cast to the expected types, since inference may differ for numeric-looking ids and all-null columns.
    orders = store.read("fact_orders")
    column_types = {"order_date": "date", "revenue": "double", "quantity": "bigint"}
    return orders.select(
        *[F.col(name).cast(column_types.get(name, "string")) for name in orders.columns]
    )


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order export as the view ``stg_orders``, with lenient type coercion and a normalised status."""
    export = read_table(spark, data_dir, "order_export")
    return money_as_double(
        staging.register_temp_view(staging.ORDERS, staging.stage_orders(export))
    )


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the customer feed as the view ``stg_customers``, with a trimmed region and segment."""
    return staging.register_temp_view(
        staging.CUSTOMERS,
        staging.stage_customers(read_table(spark, data_dir, "customer_feed")),
    )


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the product feed as the view ``stg_products``, with a trimmed category and a numeric unit cost."""
    feed = read_table(spark, data_dir, "product_feed")
    return money_as_double(
        staging.register_temp_view(staging.PRODUCTS, staging.stage_products(feed))
    )


def modelled_staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw export and feeds, and return the failure count of each staging test."""
    staged = staging.stage_exports(
        StarSchema(
            *read_tables(
                spark, data_dir, "order_export", "customer_feed", "product_feed"
            )
        )
    )
    return run_tests(dict(zip(staging.MODEL_NAMES, staged)), staging.TESTS)


def _build_fact_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_fact(
        staging.stage_exports(read_star_schema(spark, data_dir, "order_export"))
    )


def _export_with_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    export, products = read_tables(spark, data_dir, "order_export", "dim_product")
    return with_costs(staging.stage_orders(export), staging.stage_products(products))


def _publish_model(name: str, model: DataFrame) -> DataFrame:
    return money_as_double(
        TableStore(model.sparkSession, new_folder(model.sparkSession)).publish(
            name, model
        )
    )


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the exported orders, enriched with customer and product attributes, cost and profit."""
    return _publish_model(build.FACT, _build_fact_from_export(spark, data_dir))


def mart_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return gross sales per day from the order export."""
    return _publish_model(
        "mart_daily_sales", marts.daily_sales(_export_with_costs(spark, data_dir))
    )


def mart_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return gross sales and margin per category from the order export."""
    return _publish_model(
        "mart_category_performance",
        marts.category_performance(_export_with_costs(spark, data_dir)),
    )


def mart_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the customer count and gross sales per segment from the order export."""
    return _publish_model(
        "mart_customer_segments",
        marts.customer_segments(_build_fact_from_export(spark, data_dir)),
    )


def modelled_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the models directly from the stored star schema, and return all 16 test results (null if skipped)."""
    store = TableStore(spark, new_folder(spark))
    build.build_models(read_star_schema(spark, data_dir), store)
    return store.read(build.TEST_RESULTS)


def modelled_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored star schema as CSV, rebuild and test all models from it, and summarise each model."""
    work_dir = new_folder(spark)
    build.write_exports(read_star_schema(spark, data_dir), f"{work_dir}/exports")
    result = build.build_models(
        build.read_exports(spark, f"{work_dir}/exports"),
        TableStore(spark, f"{work_dir}/models"),
    )
    return money_as_double(build.summarise_build(spark, result))
