"""Medallion queries over a directory of input tables. Queries that write data use an isolated lake."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import money_as_double
from orderloom.medallion import gold, quarantine, silver
from orderloom.medallion.job import summarise_published_datasets, run_lake
from orderloom.medallion.lake import Lake, preview
from orderloom.operators.joins import materialise_for_lookup, union_with_label
from orderloom.operators.sizing import repartition_if_small
from orderloom.parallel import run_concurrently
from orderloom.schemas import CUSTOMER_COLUMNS
from orderloom.sources.csv_files import empty_as_null, write_csv
from orderloom.sources.events import parse_events_with_schema
from orderloom.sources.landing import (
    to_json_lines,
    land_batches,
    land_delivery,
    land_lines,
)
from orderloom.sources.scratch import new_folder
from orderloom.sources.tables import (
    StarSchema,
    read_star_schema,
    read_table,
    read_tables,
    records_to_dataframe,
)
from orderloom.sources.text_files import with_row_numbers, scan_lines


def create_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_folder(spark))


def create_lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake and load Bronze with the input events as gzipped JSON lines and the dimensions as CSV."""
    lake, (events, customers, products) = create_lake(spark), read_star_schema(
        spark, data_dir, "order_events"
    )
    land_delivery(
        to_json_lines(events), customers, products, lake.path("bronze"), compressed=True
    )
    return lake


def bronze_read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the event lines as text files and parse them with the declared schema, preserving line numbers."""
    path = create_lake(spark).bronze.events
    land_lines(read_table(spark, data_dir, "event_lines"), path)
    return parse_events_with_schema(
        with_row_numbers(scan_lines(spark, path))
    ).withColumnRenamed("seq", "line_no")


def bronze_read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the customer feed as spreadsheet-style CSV (CRLF), and read the required columns back by name."""
    lake = create_lake(spark)
    feed = read_table(spark, data_dir, "customer_feed")
    write_csv(
        feed.select("segment", "delivered_on", "customer_id", "seq", "region"),
        lake.bronze.customers,
        "\r\n",
    )
    customers = empty_as_null(
        lake.read_csv("bronze", "customers", ["seq", *CUSTOMER_COLUMNS])
    )
    return customers.withColumn("seq", F.col("seq").cast("bigint"))


def bronze_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each batch in its own directory, publish the manifest, and return the file count and size per batch."""
    lake = create_lake(spark)
    land_batches(read_table(spark, data_dir, "event_lines"), lake.bronze.events)
    batch_no = (
        F.regexp_extract("path", r"/batch_no=(-?[0-9]+)/[^/]+$", 1)
        .cast("int")
        .alias("batch_no")
    )
    manifest = lake.publish_manifest("bronze")
    return manifest.groupBy(batch_no).agg(
        F.count("*").alias("files"), F.sum("size").alias("total_bytes")
    )


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and first record of each source table."""
    id_columns = {
        "order_events": "event_id",
        "customer_feed": "customer_id",
        "product_feed": "product_id",
    }
    return union_with_label(
        "source",
        {
            name: preview(read_table(spark, data_dir, name), column)
            for name, column in id_columns.items()
        },
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver from the typed events, and return the clean orders."""
    lake = create_lake(spark)
    silver.publish_silver(
        lake.silver, *read_star_schema(spark, data_dir, "order_events")
    )
    return lake.silver.read(silver.CLEAN_ORDERS)


def silver_from_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver from loosely typed JSON lines, and return the clean orders."""
    lake, (lines, customers, products) = create_lake(spark), read_star_schema(
        spark, data_dir, "event_lines"
    )
    silver.publish_silver_from_lines(
        lake.silver, repartition_if_small(lines), customers, products
    )
    return lake.silver.read(silver.CLEAN_ORDERS)


def silver_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that Silver rejects, each with its first failed validation rule."""
    return silver.rejected_events(*read_star_schema(spark, data_dir, "order_events"))


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orders with unknown keys, retry them against the dimensions plus feeds, and return the outcomes."""
    lake = create_lake(spark)
    bronze = read_star_schema(spark, data_dir, "order_events")
    customer_feed, product_feed = read_tables(
        spark, data_dir, "customer_feed", "product_feed"
    )
    lake.silver.publish(quarantine.HELD, quarantine.held_orders(*bronze))
    customers = bronze.customers.select("customer_id").union(
        customer_feed.select("customer_id")
    )
    products = bronze.products.select("product_id").union(
        product_feed.select("product_id")
    )
    with lake.silver.begin() as txn:
        retried = quarantine.reprocess(txn, customers, products)
    return retried.select(
        "order_id", "event_id", "customer_id", "product_id", "outcome"
    )


def gold_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver, then Gold if the quality gate passes. Return the sales fact even on failure, for debugging."""
    lake, (events, customers, products) = create_lake(spark), read_star_schema(
        spark, data_dir, "order_events"
    )
    silver.publish_silver(lake.silver, events, customers, products)
    if gold.publish_gold(lake, customers, products).refusal:
        return money_as_double(
            gold.build_gold_fact(
                StarSchema(lake.silver.read(silver.CLEAN_ORDERS), customers, products)
            )
        )
    return money_as_double(lake.gold.read(gold.FACT))


def _build_unpublished_silver(spark: SparkSession, data_dir: str) -> StarSchema:
    events, customers, products = read_star_schema(spark, data_dir, "order_events")
    orders = silver.clean_orders(
        events.drop("event_id", "ingested_at", "status"), customers, products
    )
    return StarSchema(materialise_for_lookup(orders, [products]), customers, products)


def gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, gross revenue and estimated profit per day."""
    return money_as_double(
        gold.daily_sales(
            gold.build_product_sales(_build_unpublished_silver(spark, data_dir))
        )
    )


def gold_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, gross revenue and estimated profit per product category."""
    return money_as_double(
        gold.category_performance(
            gold.build_product_sales(_build_unpublished_silver(spark, data_dir))
        )
    )


def gold_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, gross revenue and estimated profit per customer segment."""
    orders, customers, products = _build_unpublished_silver(spark, data_dir)
    fact = gold.build_gold_fact(
        StarSchema(materialise_for_lookup(orders, [customers]), customers, products)
    )
    return money_as_double(gold.customer_segments(fact))


def gold_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Gold quality gate separately for the stored dimensions and the raw feeds, without publishing Gold."""
    lake, (events, customers, products) = create_lake(spark), read_star_schema(
        spark, data_dir, "order_events"
    )
    silver.publish_silver(lake.silver, events, customers, products)
    orders = lake.silver.read(silver.CLEAN_ORDERS)
    sources = {
        "dimensions": StarSchema(orders, customers, products),
        "feeds": StarSchema(
            orders, *read_tables(spark, data_dir, "customer_feed", "product_feed")
        ),
    }
    reports = run_concurrently(
        spark,
        *[
            partial(gold.stage_gold, lake.gold.begin(), star)
            for star in sources.values()
        ],
    )
    records = [
        {"source": source, **asdict(report), "first_failure": report.first_failure}
        for source, report in zip(sources, reports)
    ]
    counts_schema = "silver_rows bigint, gold_rows bigint, duplicate_orders bigint, missing_attributes bigint"
    return records_to_dataframe(
        spark, records, f"source string, {counts_schema}, first_failure string"
    )


def medallion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full medallion pipeline from Bronze files, and return a summary of the published datasets."""
    lake = create_lake_with_bronze(spark, data_dir)
    run_lake(spark, lake.root)
    return money_as_double(summarise_published_datasets(lake).drop("from_run"))
