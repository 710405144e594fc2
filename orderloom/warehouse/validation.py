"""Validation and deduplication rules for warehouse events.

Deduplication keeps the first occurrence of each event id that has an ``ingested_at``, whether or not it is valid.
All later records with that id are duplicates, including corrections.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.json_values import (
    json_field,
    json_number,
    json_string,
    json_exact_integer,
    with_json_object,
)
from orderloom.functions.money import to_cents
from orderloom.functions.orders import (
    has_valid_quantity,
    has_valid_revenue,
    has_valid_status,
)
from orderloom.functions.times import written_date
from orderloom.operators.dedup import (
    find_conflicting_keys,
    first_arrival,
    flag_duplicates,
)
from orderloom.operators.joins import materialise_for_size_estimate, flag_known_keys
from orderloom.schemas import EVENT_FIELDS, EVENT_TEXT_FIELDS, FACT_COLUMNS
from orderloom.sources.scratch import ScratchSpace

INSERTED = "inserted"
DUPLICATE = "duplicate"
REJECTED = "rejected"
_OUT_OF_RANGE_REASON = "invalid measure or status"


def is_dedup_eligible() -> Column:
    return F.col("event_id").isNotNull() & F.col("ingested_at").isNotNull()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the fact columns and ``ingested_at`` from JSON lines. Missing, mistyped or oversized fields become null.

    ``malformed``, ``given`` and ``negative_revenue`` preserve details lost in casting that rejection reasons need.
    """
    return with_json_object(lines, EVENT_FIELDS).select(
        *lines.columns, *_parsed_columns()
    )


@cache
def _parsed_columns() -> tuple[Column, ...]:
    revenue = json_number(json_field("revenue"))
    return (
        *[
            json_string(json_field(name)).alias(name)
            for name in EVENT_TEXT_FIELDS
            if name != "event_time"
        ],
        written_date(json_string(json_field("event_time"))).alias("order_date"),
        to_cents(revenue).alias("revenue"),
        json_exact_integer(json_field("quantity")).try_cast("int").alias("quantity"),
        F.col("json").isNull().alias("malformed"),
        F.struct(
            *[json_field(name).isNotNull().alias(name) for name in EVENT_FIELDS]
        ).alias("given"),
        (revenue.try_cast("double") < 0).alias("negative_revenue"),
    )


@cache
def _first_failure_reason() -> Column:
    def invalid_field_reason(field: str, column: str | None = None) -> Column:
        reason = F.when(F.col("given")[field], f"invalid type: {field}").otherwise(
            f"missing field: {field}"
        )
        return F.when(F.col(column or field).isNull(), reason)

    return F.coalesce(
        F.when(F.col("malformed"), "malformed json"),
        invalid_field_reason("event_id"),
        invalid_field_reason("ingested_at"),
        invalid_field_reason("revenue"),
        F.when(F.col("negative_revenue"), _OUT_OF_RANGE_REASON),
        invalid_field_reason("quantity"),
        F.when(~has_valid_quantity(), _OUT_OF_RANGE_REASON),
        invalid_field_reason("status"),
        F.when(~has_valid_status(), _OUT_OF_RANGE_REASON),
        invalid_field_reason("customer_id"),
        F.when(~F.col("known_customer"), "unknown customer"),
        invalid_field_reason("product_id"),
        F.when(~F.col("known_product"), "unknown product"),
        invalid_field_reason("order_id"),
        invalid_field_reason("event_time", "order_date"),
    )


def classify_lines(
    parsed: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    archive: DataFrame | None = None,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Assign each parsed line an ``outcome``, a ``reason`` if it is rejected, and an ``archived`` flag."""
    conflicting_keys = materialise_for_size_estimate(
        find_conflicting_keys(parsed, "event_id", is_dedup_eligible(), archive), scratch
    )
    lines = flag_duplicates(
        flag_known_keys(parsed, customers, products),
        conflicting_keys,
        "repeat",
        probe=parsed,
    )
    is_duplicate = F.col("repeat")
    reason = F.col("reason")
    outcome = (
        F.when(is_duplicate, DUPLICATE)
        .when(reason.isNotNull(), REJECTED)
        .otherwise(INSERTED)
    )
    return lines.withColumn(
        "reason", F.when(~is_duplicate, _first_failure_reason())
    ).select(
        "seq",
        *FACT_COLUMNS,
        outcome.alias("outcome"),
        reason,
        (is_dedup_eligible() & ~is_duplicate).alias("archived"),
    )


@cache
def is_loadable() -> Column:
    """Return the validation rules as a predicate on typed events. Requires the columns from ``flag_known_keys``."""
    has_required_fields = (
        is_dedup_eligible()
        & F.col("order_id").isNotNull()
        & written_date(F.col("event_time")).isNotNull()
    )
    has_known_keys = F.col("known_customer") & F.col("known_product")
    return (
        has_valid_revenue()
        & has_valid_quantity()
        & has_valid_status()
        & has_known_keys
        & has_required_fields
    )


def get_valid_events(
    events: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate typed events, and return the valid ones as fact rows with their ``seq``."""
    return filter_valid_events(
        deduplicate_and_validate_events(events, customers, products)
    )


def deduplicate_and_validate_events(
    events: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the first eligible typed event per event id, as a fact row with its ``seq`` and a ``valid`` flag."""
    validated = flag_known_keys(
        events.filter(is_dedup_eligible()), customers, products
    ).withColumn("valid", is_loadable())
    typed = validated.withColumns(
        {
            "order_date": written_date(F.col("event_time")),
            "revenue": to_cents(F.col("revenue")),
            "quantity": F.col("quantity").try_cast("int"),
        }
    )
    return first_arrival(typed.select("seq", *FACT_COLUMNS, "valid"), "event_id")


def filter_valid_events(deduplicated_events: DataFrame) -> DataFrame:
    return deduplicated_events.filter("valid").select("seq", *FACT_COLUMNS)
