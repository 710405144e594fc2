"""Streaming loads for the warehouse, the Silver layer and the customer dimension.

State from earlier batches is stored in a table and committed atomically with the output. Each load function returns
a writer, so the caller chooses the trigger and starts the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderloom.functions.orders import has_id
from orderloom.medallion.silver import (
    CLEAN_ORDERS,
    deduplicate_order_events,
    select_clean_orders,
    outcome_counts,
)
from orderloom.operators.dedup import keep_last_arrival
from orderloom.operators.joins import prefilter_keys
from orderloom.parallel import run_concurrently
from orderloom.sources.files import Location
from orderloom.sources.landing import DeliveryPaths
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import TableStore, Transaction
from orderloom.sources.tables import records_to_dataframe
from orderloom.sources.text_files import stream_lines
from orderloom.streaming.sink import BatchRejectedError, commit_each_batch
from orderloom.warehouse.dimensions import Dimension
from orderloom.warehouse.load import export_summary, stage_run

REJECTED_ORDERS = "rejected_orders"
BATCH_COUNTS = "batch_counts"
_FAILED_BATCHES = "_failed_batches"
_MAX_APPENDS = 500
SILVER_TABLES = {
    CLEAN_ORDERS: (
        "order_id string, event_id string, customer_id string, product_id string, "
        "event_time string, ingested_at string, status string, revenue double, quantity int"
    ),
    REJECTED_ORDERS: "order_id string, reason string",
    BATCH_COUNTS: "batch_id bigint, raw bigint, clean bigint, rejected bigint, duplicates bigint",
}


def load_warehouse(
    warehouse: TableStore, inputs: DeliveryPaths, max_files: int | None = None
) -> DataStreamWriter:
    """Load JSON Lines files from ``inputs.events`` in arrival order, with one warehouse run per micro-batch.

    Each batch reads at most ``max_files`` files and defers the rest. A batch that would insert a duplicate order
    commits nothing, and writes its summary and file list under ``_failed_batches``. Those files can be fixed and
    reloaded as a delivery, since loading skips anything already archived.
    """

    def load_batch(txn: Transaction, lines: DataFrame, batch_id: int) -> None:
        summary = stage_run(txn, lines, inputs, batch_no=batch_id)
        if not summary.succeeded:
            files = sorted(
                row["file"] for row in lines.select("file").distinct().collect()
            )
            export_summary(
                warehouse.spark,
                summary,
                f"{warehouse.root}/{_FAILED_BATCHES}/{batch_id}.json",
                files=files,
            )
            raise BatchRejectedError

    return commit_each_batch(
        stream_lines(warehouse.spark, inputs.events, max_files), warehouse, load_batch
    )


def failed_batches(warehouse: TableStore) -> list[str]:
    """Return the summary file paths for the batches rejected by :func:`load_warehouse`."""
    folder = f"{warehouse.root}/{_FAILED_BATCHES}"
    return [
        f"{folder}/{name}" for name in Location(warehouse.spark, folder).names("*.json")
    ]


def load_silver(
    events: DataFrame, customers: DataFrame, products: DataFrame, silver: TableStore
) -> DataStreamWriter:
    """Append each new order's first event if it is valid. Rejected orders are recorded and never reprocessed."""

    def load_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        processed_ids = (
            txn.read(CLEAN_ORDERS)
            .select("order_id")
            .union(txn.read(REJECTED_ORDERS).select("order_id"))
        )
        processed_flags = prefilter_keys(
            processed_ids, batch_df, "order_id"
        ).withColumn("decided", F.lit(True))
        is_new = F.col("decided").isNull()
        observation = Observation()
        first_events = deduplicate_order_events(batch_df, customers, products).join(
            processed_flags, "order_id", "left"
        )
        with ScratchSpace(txn.spark) as scratch:
            new_orders = scratch.keep(
                first_events.observe(observation, *outcome_counts(is_new)).filter(
                    is_new & has_id("order_id")
                )
            )
            counts = records_to_dataframe(
                txn.spark,
                [{"batch_id": batch_id, **observation.get}],
                SILVER_TABLES[BATCH_COUNTS],
            )
            run_concurrently(
                txn.spark,
                lambda: txn.append(CLEAN_ORDERS, select_clean_orders(new_orders)),
                lambda: txn.append(
                    REJECTED_ORDERS, new_orders.select("order_id", "reason").dropna()
                ),
                lambda: txn.append(BATCH_COUNTS, counts),
            )

    return commit_each_batch(events, silver.declaring(SILVER_TABLES), load_batch)


def load_dimension(
    feed: DataFrame, dimension: Dimension, store: TableStore
) -> DataStreamWriter:
    """Upsert feed rows that may arrive out of order, storing ``last_seq`` per key so that stale rows are ignored.

    Each batch appends only its own rows. The table is compacted once the appended rows outnumber the compacted rows,
    or the number of appends reaches ``_MAX_APPENDS``.
    """

    def upsert_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = keep_last_arrival(
            dimension.typed(batch_df.dropna(subset=dimension.key)), dimension.key
        )
        updates = latest_df.select(*dimension.columns, F.col("seq").alias("last_seq"))
        txn.upsert(dimension.table, updates, [dimension.key], ["last_seq"])
        compacted_count, *appended_counts = txn.written_rows(dimension.table)
        if (
            sum(appended_counts) > (compacted_count or 0)
            or len(appended_counts) >= _MAX_APPENDS
        ):
            txn.compact(dimension.table)

    return commit_each_batch(feed, store, upsert_batch)
