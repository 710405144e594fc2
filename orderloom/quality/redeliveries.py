"""Deduplication diagnostics: conflicting redeliveries, lost corrections, linked IDs and validation mismatches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import to_cents
from orderloom.functions.orders import has_id
from orderloom.medallion.silver import failed_rule, with_rejection_reason
from orderloom.operators.components import connected_components
from orderloom.operators.dedup import find_conflicting_keys, flag_duplicates
from orderloom.operators.joins import (
    lookup,
    materialise_for_size_estimate,
    flag_known_keys,
)
from orderloom.sources.scratch import keep
from orderloom.warehouse.validation import is_dedup_eligible, is_loadable

CONTENT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "event_time",
    "status",
    "revenue",
    "quantity",
)


def find_conflicting_redeliveries(events: DataFrame) -> DataFrame:
    """Return the event IDs delivered with more than one distinct payload, and the fields that differ."""

    def has_conflict(name: str) -> Column:
        is_partly_null = (F.count(name) > 0) & (F.count(name) < F.count("*"))
        return is_partly_null | (F.min(name) != F.max(name))

    # Duplicate IDs are rare. Finding them from the ID column alone avoids shuffling the payloads of all other events.
    duplicate_ids = (
        events.groupBy("event_id").count().filter(F.col("count") > 1).select("event_id")
    )
    duplicates = lookup(
        events, materialise_for_size_estimate(duplicate_ids), "event_id", "left_semi"
    )
    variants = duplicates.groupBy("event_id", *CONTENT_COLUMNS).agg(
        F.count("*").alias("copies"), F.min("seq").alias("seq")
    )
    return (
        variants.groupBy("event_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.min("seq").alias("first_seq"),
            F.concat_ws(
                ",", *[F.when(has_conflict(name), name) for name in CONTENT_COLUMNS]
            ).alias("changed_fields"),
        )
        .filter(F.col("variants") > 1)
    )


def find_lost_corrections(
    events: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the orders whose first event fails Silver validation although a later event would have passed."""
    valid_seq = F.when(F.col("reason").isNull(), F.col("seq"))
    is_same_event = F.min_by("event_id", "seq") == F.min_by("event_id", valid_seq)
    return (
        with_rejection_reason(events.filter(has_id("order_id")), customers, products)
        .groupBy("order_id")
        .agg(
            F.min("seq").alias("first_seq"),
            F.min(valid_seq).alias("corrected_seq"),
            to_cents(F.min_by("revenue", valid_seq)).alias("lost_revenue"),
            F.coalesce(is_same_event, F.lit(False)).alias("same_event_id"),
        )
        .filter(F.col("corrected_seq") > F.col("first_seq"))
    )


def compare_validation_outcomes(
    events: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count events for each combination of warehouse and Silver validation outcomes."""
    flagged = flag_known_keys(events, customers, products)
    for entity, is_eligible in {
        "event": is_dedup_eligible(),
        "order": has_id("order_id"),
    }.items():
        conflicting_keys = materialise_for_size_estimate(
            find_conflicting_keys(events, f"{entity}_id", is_eligible)
        )
        flagged = flag_duplicates(
            flagged, conflicting_keys, f"old_{entity}", probe=events
        )
    warehouse = (
        F.when(F.col("old_event"), "duplicate")
        .when(is_loadable(), "accepted")
        .otherwise("rejected")
    )
    silver = (
        F.when(F.col("old_order"), "duplicate")
        .when(failed_rule().isNull(), "accepted")
        .otherwise("rejected")
    )
    by_outcome = flagged.groupBy(
        warehouse.alias("warehouse_outcome"), silver.alias("silver_outcome")
    )
    return by_outcome.agg(F.count("*").alias("event_count"))


def find_linked_event_groups(events: DataFrame) -> DataFrame:
    """Return connected components of events linked by shared IDs that span multiple event IDs or order IDs.

    Each distinct ``(event_id, order_id)`` pair is a node, identified by its minimum ``seq``. Nodes that share an ID
    link only to the lowest of them, so a shared ID adds one edge per node and a typical event with unique IDs adds
    none.
    """
    with_ids = events.filter(has_id("event_id") & has_id("order_id"))
    nodes = keep(
        with_ids.groupBy("event_id", "order_id").agg(
            F.min("seq").alias("node"), F.count("*").alias("rows")
        )
    )

    def build_edges(key: str) -> DataFrame:
        shared_ids = (
            nodes.groupBy(key)
            .agg(F.min("node").alias("a"), F.count("*").alias("pairs"))
            .filter(F.col("pairs") > 1)
        )
        return lookup(
            nodes,
            materialise_for_size_estimate(shared_ids),
            key,
            "inner",
            spread_by=["node"],
        ).select("a", F.col("node").alias("b"))

    components = connected_components(
        build_edges("event_id").union(build_edges("order_id"))
    )
    return (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(
            F.min("node").alias("first_seq"),
            F.sum("rows").alias("row_count"),
            F.count_distinct("event_id").alias("event_ids"),
            F.count_distinct("order_id").alias("order_ids"),
            F.min("order_id").alias("min_order_id"),
        )
        .drop("component")
    )
