"""Load a delivery in one transaction: upsert dimensions, archive raw events, quarantine rejects and append facts."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.joins import materialise_for_size_estimate, prefilter_keys
from orderloom.operators.sizing import coalesce_if_tiny
from orderloom.parallel import run_concurrently
from orderloom.schemas import FACT_COLUMNS, WAREHOUSE_TABLES
from orderloom.sources.exports import export_json
from orderloom.sources.landing import DeliveryPaths
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import Snapshot, TableStore, Transaction
from orderloom.sources.tables import StarSchema, records_to_dataframe
from orderloom.sources.text_files import with_source_line_numbers, scan_lines
from orderloom.warehouse.dimensions import CUSTOMERS, PRODUCTS
from orderloom.warehouse.validation import (
    DUPLICATE,
    INSERTED,
    REJECTED,
    classify_lines,
    parse_lines,
)

log = logging.getLogger(__name__)

COUNT_METRIC_TABLES = {
    "logged_runs": "pipeline_runs",
    "archived_events": "raw_events",
    "fact_orders": "fact_orders",
}


@dataclass(frozen=True)
class RunSummary:
    """Row counts for one load. A run with ``conflicting_orders`` fails and commits nothing."""

    run_id: int | None
    received: int
    inserted: int
    duplicates: int
    rejected: int
    fact_orders: int
    archived_events: int
    conflicting_orders: int = 0

    @property
    def succeeded(self) -> bool:
        return self.conflicting_orders == 0

    @property
    def status(self) -> str:
        return "succeeded" if self.succeeded else "failed"


def open_warehouse(spark: SparkSession, root: str) -> TableStore:
    """Open the warehouse at ``root``. Its tables read as empty before the first run."""
    return TableStore(spark, root, WAREHOUSE_TABLES)


def read_star_schema(snapshot: Snapshot) -> StarSchema:
    return StarSchema(
        snapshot.read("fact_orders"),
        snapshot.read("dim_customer"),
        snapshot.read("dim_product"),
    )


def count_stored_rows(snapshot: Snapshot) -> DataFrame:
    """Count the logged runs, archived events and facts visible to readers by querying the tables directly."""
    counts = [
        snapshot.read(table).agg(F.count("*")).scalar().alias(name)
        for name, table in COUNT_METRIC_TABLES.items()
    ]
    return snapshot.spark.range(1, numPartitions=1).select(*counts)


def load_delivery(
    warehouse: TableStore,
    delivery: DeliveryPaths,
    output_dir: str | None = None,
    batch_no: int | None = None,
) -> RunSummary:
    """Load a delivery as one run, and write ``run_summary.json`` to ``output_dir`` whether or not it succeeds."""
    txn = warehouse.begin()
    summary = stage_run(
        txn, scan_lines(warehouse.spark, delivery.events), delivery, batch_no
    )
    if summary.succeeded:
        txn.commit()
    if output_dir:
        export_summary(warehouse.spark, summary, f"{output_dir}/run_summary.json")
    return summary


def export_summary(
    spark: SparkSession, summary: RunSummary, path: str, **details: object
) -> None:
    export_json(spark, {"status": summary.status, **asdict(summary), **details}, path)


def stage_run(
    txn: Transaction,
    lines: DataFrame,
    delivery: DeliveryPaths,
    batch_no: int | None = None,
) -> RunSummary:
    """Stage the writes for scanned ``lines`` and the delivery's dimension files. The caller commits on success.

    Lines are read and parsed once. Classification drops the raw text, which is joined back on ``seq`` where needed.
    """
    spark = txn.spark
    with ScratchSpace(spark) as scratch:
        parsed, _, _ = run_concurrently(
            spark,
            lambda: with_source_line_numbers(parse_lines(lines), scratch),
            lambda: CUSTOMERS.merge_files(txn, delivery.customers),
            lambda: PRODUCTS.merge_files(txn, delivery.products),
        )
        star_schema = read_star_schema(txn)
        observation = Observation()
        classified = classify_lines(
            parsed,
            star_schema.customers,
            star_schema.products,
            txn.read("raw_events"),
            scratch,
        )
        classified = scratch.keep(classified.observe(observation, *_count_aggregates()))
        facts = classified.filter(F.col("outcome") == INSERTED).select(*FACT_COLUMNS)
        not_inserted = materialise_for_size_estimate(
            classified.filter(F.col("outcome") != INSERTED).select(
                "seq", "archived", "reason"
            ),
            scratch,
        )
        first_seen = parsed.join(
            not_inserted.filter(~F.col("archived")), "seq", "left_anti"
        )
        rejects = parsed.join(not_inserted.dropna(subset="reason"), "seq")

        uncommitted_summary, summary = _build_run_summaries(txn, **observation.get)
        conflict_count, *_ = run_concurrently(
            spark,
            lambda: _count_conflicts(facts, star_schema.orders),
            lambda: quarantine_rejected_lines(txn, rejects),
            lambda: archive_raw_lines(txn, first_seen),
            lambda: txn.append("fact_orders", facts),
            lambda: _append_run_log(txn, summary, batch_no),
        )
    if conflict_count:
        log.error("run failed: %d order ids would be stored twice", conflict_count)
        return replace(uncommitted_summary, conflicting_orders=conflict_count)
    log.info("staged %s", summary)
    return summary


def archive_raw_lines(txn: Transaction, first_seen: DataFrame) -> None:
    """Append raw lines to the archive unmodified, preserving any extra fields the producer adds."""
    txn.append(
        "raw_events",
        first_seen.select(
            "event_id", "seq", "ingested_at", F.col("line").alias("payload")
        ),
    )


def quarantine_rejected_lines(txn: Transaction, rejects: DataFrame) -> None:
    """Upsert rejected lines keyed by event id, falling back to ``line_no``, and keep the latest line per key.

    A line without an id is only overwritten by a replay: the same text from the same ``source``. Each run writes
    only its own rejects; the table's ``history`` retains all of them, with their sources.
    """
    source = (
        F.col("source") if "source" in rejects.columns else F.lit(None).cast("string")
    )
    quarantined = rejects.select(
        F.coalesce(
            "event_id", F.concat(F.lit("line-"), F.col("line_no").cast("string"))
        ).alias("event_id"),
        "reason",
        F.col("line").alias("payload"),
        source.alias("source"),
        F.when(
            F.col("event_id").isNull(),
            F.sha2(F.concat(source, F.lit("\n"), "line"), 256),
        ).alias("line_key"),
        F.lit(txn.version).alias("version"),
        F.col("seq").alias("place"),
    )
    txn.upsert(
        "rejected_events",
        quarantined,
        ["event_id", "line_key"],
        ["version", "place"],
        hidden=quarantined.columns[3:],
    )


def _count_aggregates() -> list[Column]:
    outcomes = {"inserted": INSERTED, "duplicates": DUPLICATE, "rejected": REJECTED}
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(name)
        for name, outcome in outcomes.items()
    ]
    return [
        F.count("*").alias("received"),
        F.count_if("archived").alias("archived"),
        *counts,
    ]


def _count_conflicts(new_facts: DataFrame, stored_facts: DataFrame) -> int:
    order_ids = new_facts.select("order_id").unionByName(
        prefilter_keys(stored_facts, new_facts, "order_id")
    )
    return (
        coalesce_if_tiny(order_ids)
        .groupBy("order_id")
        .count()
        .filter(F.col("count") > 1)
        .count()
    )


def _build_run_summaries(
    txn: Transaction, archived: int, **line_counts: int
) -> tuple[RunSummary, RunSummary]:
    """Return the run's summary for both possible outcomes, as ``(uncommitted, committed)``."""
    fact_count = txn.row_count("fact_orders")
    event_count = txn.row_count("raw_events")
    run_id = txn.row_count("pipeline_runs") + 1
    return (
        RunSummary(
            None, **line_counts, fact_orders=fact_count, archived_events=event_count
        ),
        RunSummary(
            run_id,
            **line_counts,
            fact_orders=fact_count + line_counts["inserted"],
            archived_events=event_count + archived,
        ),
    )


def _append_run_log(
    txn: Transaction, summary: RunSummary, batch_no: int | None
) -> None:
    entry = {
        **asdict(summary),
        "batch_no": batch_no,
        "processed_at": datetime.now(timezone.utc).isoformat(),
    }
    txn.append(
        "pipeline_runs",
        records_to_dataframe(txn.spark, [entry], WAREHOUSE_TABLES["pipeline_runs"]),
    )
