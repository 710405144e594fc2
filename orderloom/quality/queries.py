"""Queries that run the data quality checks and diagnostics on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import money_as_double
from orderloom.operators.dedup import first_arrival
from orderloom.operators.joins import union_with_label
from orderloom.operators.sizing import repartition_if_small
from orderloom.quality import keys, lateness, profiling, redeliveries
from orderloom.schemas import EVENT_TEXT_FIELDS
from orderloom.sources.tables import read_star_schema, read_table, read_tables

_TEXT_EXPORT_KEYS = {
    "order_export": "order_id",
    "customer_feed": "customer_id",
    "product_feed": "product_id",
}


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the export and feeds, distinguishing exact duplicates from conflicting rows."""

    def find_duplicates(table: str, key: str) -> DataFrame:
        return keys.find_duplicate_keys(
            read_table(spark, data_dir, table).drop("seq", "delivered_on"), key
        )

    return union_with_label(
        "source",
        {
            table: find_duplicates(table, key)
            for table, key in _TEXT_EXPORT_KEYS.items()
        },
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product IDs in the events and export that are missing from the dimensions."""
    dimensions = dict(
        zip(
            ("customer_id", "product_id"),
            read_tables(spark, data_dir, "dim_customer", "dim_product"),
        )
    )

    def find_orphans(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return union_with_label(
            "column_name",
            {
                key: keys.find_orphan_keys(df, dim, key)
                for key, dim in dimensions.items()
            },
        )

    return union_with_label(
        "source",
        {table: find_orphans(table) for table in ("order_events", "order_export")},
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every export and feed column, with value counts by type to expose mismatches."""
    tables = {name: read_table(spark, data_dir, name) for name in _TEXT_EXPORT_KEYS}
    return union_with_label(
        "table_name",
        {name: profiling.infer_column_types(df) for name, df in tables.items()},
    )


def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column of the incoming events."""
    return profiling.profile_text_columns(
        repartition_if_small(read_table(spark, data_dir, "order_events")),
        EVENT_TEXT_FIELDS,
    )


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON fields and types in each batch and flag the new ones."""
    return profiling.detect_schema_drift(
        repartition_if_small(read_table(spark, data_dir, "event_lines"))
    )


def dedup_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by event ID, keeping the first record regardless of validity and counting its duplicates."""
    events = read_table(spark, data_dir, "order_events").dropna(subset="event_id")
    projected = events.select(
        "event_id", "seq", "order_id", "customer_id", "product_id", "status"
    )
    return first_arrival(projected, "event_id", duplicates=F.count("*") - 1)


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs that were redelivered with a different payload."""
    return redeliveries.find_conflicting_redeliveries(
        read_table(spark, data_dir, "order_events")
    )


def lost_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that Silver drops because deduplication keeps an invalid first event over a later valid one."""
    return money_as_double(
        redeliveries.find_lost_corrections(
            *read_star_schema(spark, data_dir, "order_events")
        )
    )


def validator_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the warehouse and Silver validation outcomes for the same events."""
    return redeliveries.compare_validation_outcomes(
        *read_star_schema(spark, data_dir, "order_events")
    )


def linked_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of events linked by shared event or order IDs, so each group can be repaired as a whole."""
    return redeliveries.find_linked_event_groups(
        read_table(spark, data_dir, "order_events")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event ingestion lag by order date."""
    return lateness.profile_arrival_lags(
        repartition_if_small(read_table(spark, data_dir, "order_events"))
    )
