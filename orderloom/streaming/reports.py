"""Incrementally updated streaming reports. Each ``track_*`` function returns a writer for the caller to start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.functions.orders import (
    has_id,
    has_valid_quantity,
    has_valid_revenue,
    has_valid_status,
    is_completed,
    is_returned,
)
from orderloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    format_epoch_hour,
)
from orderloom.operators.joins import prefilter_keys, filter_new_rows, flag_known_keys
from orderloom.parallel import run_concurrently
from orderloom.plans.reports import sum_columns
from orderloom.schemas import WAREHOUSE_TABLES
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import TableStore, Transaction
from orderloom.streaming.sink import commit_each_batch
from orderloom.warehouse import daily_report
from orderloom.warehouse.increments import get_new_orders
from orderloom.warehouse.validation import (
    deduplicate_and_validate_events,
    filter_valid_events,
)

SEEN_EVENTS = "seen_events"
FEED_HEALTH = "feed_health"
RETURN_MATCHES = "return_matches"
RETURN_WINDOW_SECONDS = 30 * SECONDS_PER_DAY
REPORT_TABLES = {
    "fact_orders": WAREHOUSE_TABLES["fact_orders"],
    daily_report.TABLE: daily_report.SCHEMA,
    SEEN_EVENTS: "event_id string",
    FEED_HEALTH: (
        "ingest_hour string, received bigint, missing_ids bigint, "
        "bad_measures bigint, bad_status bigint, unknown_keys bigint"
    ),
    RETURN_MATCHES: "order_id string, sale_seq bigint, return_seq bigint, seconds_to_return bigint",
}


def track_daily_sales(
    events: DataFrame, customers: DataFrame, products: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Add each order's first valid event to the daily report under its order date, however late it arrives."""

    def update_report(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        seen_ids = prefilter_keys(txn.read(SEEN_EVENTS), batch_df, "event_id")
        with ScratchSpace(txn.spark) as scratch:
            new_events = scratch.keep(
                deduplicate_and_validate_events(batch_df, customers, products).join(
                    seen_ids, "event_id", "left_anti"
                )
            )
            new_orders = get_new_orders(
                filter_valid_events(new_events), txn.read("fact_orders")
            )
            run_concurrently(
                txn.spark,
                lambda: txn.append(SEEN_EVENTS, new_events.select("event_id")),
                lambda: daily_report.add_orders(
                    txn, txn.append("fact_orders", new_orders)
                ),
            )

    return commit_each_batch(events, store.declaring(REPORT_TABLES), update_report)


def count_hourly_faults(
    events: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count events and data quality faults per UTC ingestion hour. An event can have several faults."""
    hour = F.floor(epoch_seconds(F.col("ingested_at")) / SECONDS_PER_HOUR).alias(
        "ingest_hour"
    )
    counts = (
        flag_known_keys(events, customers, products)
        .groupBy(hour)
        .agg(
            F.count("*").alias("received"),
            F.count_if(~(has_id("event_id") & has_id("order_id"))).alias("missing_ids"),
            F.count_if(~(has_valid_revenue() & has_valid_quantity())).alias(
                "bad_measures"
            ),
            F.count_if(~has_valid_status()).alias("bad_status"),
            F.count_if(~(F.col("known_customer") & F.col("known_product"))).alias(
                "unknown_keys"
            ),
        )
    )
    return counts.withColumn("ingest_hour", format_epoch_hour(F.col("ingest_hour")))


def track_feed_health(
    events: DataFrame, customers: DataFrame, products: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Add each batch's :func:`count_hourly_faults` result to the stored counts."""

    def update_counts(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        counts = count_hourly_faults(batch_df, customers, products).unionByName(
            txn.read(FEED_HEALTH)
        )
        txn.replace(
            FEED_HEALTH,
            counts.groupBy("ingest_hour").agg(*sum_columns(*counts.columns[1:])),
        )

    return commit_each_batch(events, store.declaring(REPORT_TABLES), update_counts)


def match_returns(events: DataFrame) -> DataFrame:
    """Match each order's first return to its first sale, if it follows within 30 days. Supports batch and streaming.

    When streaming, this aggregation keeps four numbers per order in Spark's state store, whereas a stream-stream join
    would retain every event, including duplicates.
    """

    def first_event_aggs(condition: Column, prefix: str) -> list[Column]:
        seq = F.when(condition, F.col("seq"))
        return [
            F.min(seq).alias(f"{prefix}_seq"),
            F.min_by("second", seq).alias(f"{prefix}_second"),
        ]

    return (
        events.filter(has_id("order_id") & (is_completed() | is_returned()))
        .withColumn("second", epoch_seconds(F.col("event_time")))
        .dropna(subset="second")
        .groupBy("order_id")
        .agg(
            *first_event_aggs(is_completed(), "sale"),
            *first_event_aggs(is_returned(), "return"),
        )
        .withColumn("seconds_to_return", F.col("return_second") - F.col("sale_second"))
        .drop("sale_second", "return_second")
        .filter(F.col("seconds_to_return").between(0, RETURN_WINDOW_SECONDS))
    )


def track_returns(events: DataFrame, store: TableStore) -> DataStreamWriter:
    """Store each match from :func:`match_returns` once, even though a later duplicate of either event re-emits it.

    Order state never expires, so read ``events`` with a session from ``build_stateful_session``.
    """

    def append_new_matches(txn: Transaction, matches: DataFrame, batch_id: int) -> None:
        with ScratchSpace(txn.spark) as scratch:
            txn.append(
                RETURN_MATCHES,
                filter_new_rows(
                    scratch.keep(matches), txn.read(RETURN_MATCHES), "order_id"
                ),
            )

    return commit_each_batch(
        match_returns(events), store.declaring(REPORT_TABLES), append_new_matches
    ).outputMode("update")
