"""Incrementally apply a batch of valid events to a large fact table without failing on existing orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import format_month_index, to_month_index
from orderloom.operators.dedup import (
    find_conflicting_keys,
    first_arrival,
    flag_duplicates,
)
from orderloom.operators.joins import (
    full_join,
    lookup,
    materialise_for_size_estimate,
    prefilter_keys,
    prefilter_rows,
    filter_new_rows,
)
from orderloom.operators.sizing import fits_broadcast
from orderloom.parallel import run_concurrently
from orderloom.schemas import FACT_COLUMNS
from orderloom.sources.scratch import ScratchSpace, keep
from orderloom.sources.store import Transaction

_CORRECTABLE_COLUMNS = ("event_id", "status", "revenue", "quantity")
_IMMUTABLE_COLUMNS = ("customer_id", "product_id", "order_date")


def materialize_batch_for_join(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Materialize a batch before joining it to a large fact table. A small batch then avoids shuffling the fact keys."""
    return events if fits_broadcast(facts.select("order_id")) else keep(events)


def find_key_conflicts(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the order ids that would be duplicated, failing the load, if all new events were appended."""
    order_stats = (
        filter_new_rows(events, facts, "event_id")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("new_events"),
            F.min_by("event_id", "seq").alias("first_event_id"),
            F.max_by("event_id", "seq").alias("last_event_id"),
        )
    )
    existing_ids = prefilter_keys(facts, events, "order_id").withColumn(
        "already_stored", F.lit(True)
    )
    return (
        order_stats.join(existing_ids, "order_id", "left")
        .fillna({"already_stored": False})
        .filter(F.col("already_stored") | (F.col("new_events") > 1))
        .select(
            "order_id",
            "new_events",
            "already_stored",
            "first_event_id",
            "last_event_id",
        )
    )


def get_new_orders(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the first event of each order not yet in the fact table, projected to the fact columns."""
    existing_ids = prefilter_keys(facts, events, "order_id")
    return (
        first_arrival(events, "order_id")
        .join(existing_ids, "order_id", "left_anti")
        .select(*FACT_COLUMNS)
    )


def append_new_events(txn: Transaction, events: DataFrame) -> DataFrame:
    """Append the first event of each new order, and return the appended rows.

    Events already in the fact table are skipped. Each later event for an order is written once to ``order_conflicts``.
    """
    facts = txn.read("fact_orders")
    with ScratchSpace(txn.spark) as scratch:
        new_events = filter_new_rows(events, facts, "event_id")
        if txn.has("order_conflicts"):
            new_events = new_events.join(
                txn.read("order_conflicts"), "event_id", "left_anti"
            )
        new_events = scratch.keep(new_events)
        flagged_df = flag_duplicates(
            new_events,
            scratch.keep(find_conflicting_keys(new_events, "order_id", history=facts)),
            "held_back",
        )
        appended_df, _ = run_concurrently(
            txn.spark,
            lambda: txn.append(
                "fact_orders",
                flagged_df.filter(~F.col("held_back")).select(*FACT_COLUMNS),
            ),
            lambda: txn.append(
                "order_conflicts",
                flagged_df.filter("held_back").select("seq", *FACT_COLUMNS),
            ),
        )
    return appended_df


def merge_corrections(txn: Transaction, events: DataFrame) -> DataFrame:
    """Upsert each order's latest event, and return the full fact table with each row's ``action``.

    An order's customer, product and date are immutable. The table is therefore partitioned by order month, and only
    partitions with changes, or with rows appended since the last merge, are rewritten. Replaced event ids are recorded
    in ``superseded_events``; otherwise a retry would treat them as new and revert the order.
    """
    facts = txn.read("fact_orders")
    applied_ids = facts.select("event_id")
    if txn.has("superseded_events"):
        applied_ids = applied_ids.unionByName(txn.read("superseded_events"))
    with ScratchSpace(txn.spark) as scratch:
        new_events = scratch.keep(filter_new_rows(events, applied_ids, "event_id"))
        audit_columns = ["action", "replaced_event_id", "applied_events"]
        unaffected_months = _get_unaffected_months(txn, new_events)
        merged_df = _merged(
            txn.read("fact_orders", txn.periods("fact_orders") - unaffected_months),
            new_events,
        )
        written_df = txn.replace_periods(
            "fact_orders",
            merged_df.select(*FACT_COLUMNS, *audit_columns),
            _month_partition(),
            audit_columns,
        )
        latest_ids = written_df.filter(F.col("applied_events") > 1).select(
            "order_id", F.col("event_id").alias("winner")
        )
        candidate_events = lookup(
            new_events,
            materialise_for_size_estimate(latest_ids, scratch),
            "order_id",
            "inner",
            spread_by=["seq"],
        )
        superseded_ids = candidate_events.filter(
            F.col("event_id") != F.col("winner")
        ).select("event_id")
        txn.append(
            "superseded_events",
            superseded_ids.union(written_df.select("replaced_event_id").dropna()),
        )
    unchanged_df = txn.read("fact_orders", unaffected_months).withColumn(
        "action", F.lit("kept")
    )
    return written_df.select(*FACT_COLUMNS, "action").unionByName(unchanged_df)


def _month_partition() -> Column:
    return F.coalesce(
        format_month_index(to_month_index(F.col("order_date"))), F.lit("undated")
    )


def _get_unaffected_months(txn: Transaction, events: DataFrame) -> set[str]:
    """Return the existing month partitions not affected by corrected orders, new orders or unpartitioned rows."""
    if not (months := txn.periods("fact_orders") - {None}):
        return months
    first_event_dates = events.groupBy("order_id").agg(
        F.min_by("order_date", "seq").alias("event_date")
    )
    existing_orders = prefilter_rows(
        txn.read("fact_orders").select("order_id", "order_date"), events, "order_id"
    )
    changed_dates = first_event_dates.join(existing_orders, "order_id", "left").select(
        F.coalesce("order_date", "event_date").alias("order_date")
    )
    affected_dates = changed_dates.union(
        txn.read("fact_orders", [None]).select("order_date")
    ).distinct()
    return months - {
        month
        for (month,) in affected_dates.select(_month_partition()).distinct().collect()
    }


def _merged(facts: DataFrame, events: DataFrame) -> DataFrame:
    changes = events.groupBy("order_id").agg(
        F.min_by(F.struct(*_IMMUTABLE_COLUMNS), "seq").alias("first"),
        F.max_by(F.struct(*_CORRECTABLE_COLUMNS), "seq").alias("last"),
        F.count("*").alias("applied_events"),
    )
    is_stored = F.col("stored").isNotNull()
    is_changed = F.col("last").isNotNull()
    merged_columns = {
        **{
            name: F.when(is_stored, F.col(name)).otherwise(F.col("first")[name])
            for name in _IMMUTABLE_COLUMNS
        },
        **{
            name: F.when(is_changed, F.col("last")[name]).otherwise(F.col(name))
            for name in _CORRECTABLE_COLUMNS
        },
        "action": F.when(~is_stored, "inserted")
        .when(is_changed, "updated")
        .otherwise("kept"),
        "replaced_event_id": F.when(is_changed, F.col("event_id")),
    }
    return full_join(
        facts.withColumn("stored", F.lit(True)), changes, "order_id"
    ).withColumns(merged_columns)
