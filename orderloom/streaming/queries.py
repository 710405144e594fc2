"""Backfill the streaming jobs from a folder of input tables. Each query returns its stream's output table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.functions.money import money_as_double
from orderloom.medallion.silver import CLEAN_ORDERS
from orderloom.operators.sizing import task_count
from orderloom.plans.reports import daily_sales_from_totals
from orderloom.schemas import CUSTOMER_FEED, ORDER_EVENTS
from orderloom.session import build_stateful_session
from orderloom.sources.landing import DeliveryPaths, land_dimensions, land_lines
from orderloom.sources.scratch import new_folder
from orderloom.sources.store import TableStore
from orderloom.sources.tables import read_star_schema, read_table, read_tables
from orderloom.streaming import loads, reports
from orderloom.streaming.backfill import backfill, stream_table
from orderloom.warehouse import daily_report
from orderloom.warehouse.dimensions import CUSTOMERS
from orderloom.warehouse.load import open_warehouse


def _backfill_events(
    spark: SparkSession,
    data_dir: str,
    build_writer: Callable[..., DataStreamWriter],
    store: TableStore,
) -> None:
    events, customers, products = read_star_schema(spark, data_dir, "order_events")
    backfill(
        events,
        lambda landing_dir: build_writer(
            stream_table(spark, landing_dir, ORDER_EVENTS), customers, products, store
        ),
    )


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event lines into an empty warehouse, and return its fact table."""
    folder = new_folder(spark)
    inputs = DeliveryPaths.in_folder(f"{folder}/input")
    warehouse = open_warehouse(spark, f"{folder}/warehouse")
    land_dimensions(
        *read_tables(spark, data_dir, "customer_feed", "product_feed"), inputs
    )
    lines = read_table(spark, data_dir, "event_lines")
    backfill(
        lines,
        lambda landing_dir: loads.load_warehouse(
            warehouse, replace(inputs, events=landing_dir)
        ),
        land_lines,
    )
    return money_as_double(warehouse.read("fact_orders"))


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events into Silver, and return the clean orders."""
    silver = TableStore(spark, new_folder(spark), loads.SILVER_TABLES)
    _backfill_events(spark, data_dir, loads.load_silver, silver)
    return silver.read(CLEAN_ORDERS)


def stream_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer feed into the customer dimension, and return the updated table."""
    store = TableStore(spark, new_folder(spark))
    customers, feed = read_tables(spark, data_dir, "dim_customer", "customer_feed")
    store.publish(
        CUSTOMERS.table, customers.withColumn("last_seq", F.lit(None).cast("bigint"))
    )
    backfill(
        feed,
        lambda landing_dir: loads.load_dimension(
            stream_table(spark, landing_dir, CUSTOMER_FEED), CUSTOMERS, store
        ),
    )
    return store.read(CUSTOMERS.table)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events into the daily sales report, and return it."""
    store = TableStore(spark, new_folder(spark), reports.REPORT_TABLES)
    _backfill_events(spark, data_dir, reports.track_daily_sales, store)
    return money_as_double(daily_sales_from_totals(store.read(daily_report.TABLE)))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events into hourly counts of data quality faults, and return the counts."""
    store = TableStore(spark, new_folder(spark), reports.REPORT_TABLES)
    _backfill_events(spark, data_dir, reports.track_feed_health, store)
    return store.read(reports.FEED_HEALTH)


def stream_return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events, matching returns to their sales, and return the matches."""
    store = TableStore(spark, new_folder(spark), reports.REPORT_TABLES)
    events = read_table(spark, data_dir, "order_events")
    session = build_stateful_session(spark, task_count(events))
    backfill(
        events,
        lambda landing_dir: reports.track_returns(
            stream_table(session, landing_dir, ORDER_EVENTS), store
        ),
    )
    return store.read(reports.RETURN_MATCHES)
