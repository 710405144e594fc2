"""Silver layer: deduplicate to the first event per order, and keep it if it passes validation.

Deduplication runs before validation, so an order is rejected if its first event is invalid. Status and timestamps
are not validated.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderloom.functions.orders import has_id, has_valid_quantity, has_valid_revenue
from orderloom.operators.dedup import first_arrival, might_be_duplicate
from orderloom.operators.joins import flag_known_keys
from orderloom.operators.sizing import fits_broadcast
from orderloom.sources.events import parse_events_with_coercion
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import TableStore
from orderloom.sources.tables import DELTA_ENCODING_OPTIONS

log = logging.getLogger(__name__)

CLEAN_ORDERS = "clean_orders"
COUNTS_NOTE = f"{CLEAN_ORDERS}.counts"
MISSING_ORDER_ID = "missing order id"
UNKNOWN_CUSTOMER = "unknown customer"
UNKNOWN_PRODUCT = "unknown product"
_TEXT_COLUMNS = (
    "order_id",
    "event_id",
    "customer_id",
    "product_id",
    "event_time",
    "ingested_at",
    "status",
)


@dataclass(frozen=True)
class SilverCounts:
    """Event counts, where ``raw = clean + rejected + duplicates``. ``malformed`` lines are not counted in ``raw``."""

    raw: int
    clean: int
    rejected: int
    duplicates: int
    malformed: int = 0


def unknown_key_reason() -> Column:
    return F.when(~F.col("known_customer"), UNKNOWN_CUSTOMER).when(
        ~F.col("known_product"), UNKNOWN_PRODUCT
    )


@cache
def failed_rule() -> Column:
    """Return the first validation rule that an event fails, or null. Requires the ``flag_known_keys`` columns."""
    return (
        F.when(~has_id("order_id"), MISSING_ORDER_ID)
        .when(~has_valid_revenue(), "invalid revenue")
        .when(~has_valid_quantity(), "invalid quantity")
        .otherwise(unknown_key_reason())
    )


def with_rejection_reason(
    events: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    return flag_known_keys(events, customers, products, scratch).select(
        *events.columns, failed_rule().alias("reason")
    )


def deduplicate_order_events(
    events: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Return the first event per order id, with its rejection ``reason`` and the id's event count in ``events``.

    Null and empty ids also form groups, so the counts cover every row. If ``scratch`` is given, the events are scanned
    several times so that only their keys and the potential duplicates need to be shuffled.
    """
    is_malformed = F.col("malformed") if "malformed" in events.columns else F.lit(False)
    count_conditions = {"events": ~is_malformed, "malformed_lines": is_malformed}
    count_aggs = {
        name: F.count_if(condition) for name, condition in count_conditions.items()
    }
    validated = with_rejection_reason(events, customers, products, scratch)
    if scratch is None:
        return first_arrival(validated, "order_id", **count_aggs)
    is_duplicate_candidate = might_be_duplicate(events, "order_id", scratch)
    per_row_counts = {
        name: F.when(condition, 1).otherwise(0)
        for name, condition in count_conditions.items()
    }
    unique_events = validated.filter(~is_duplicate_candidate).withColumns(
        per_row_counts
    )
    return first_arrival(
        validated.filter(is_duplicate_candidate), "order_id", **count_aggs
    ).unionByName(unique_events)


def to_silver_schema(events: DataFrame) -> DataFrame:
    """Conform events with valid measures to the Silver schema, filling missing string columns with null."""
    string_columns = [
        (
            F.col(name)
            if name in events.columns
            else F.lit(None).cast("string").alias(name)
        )
        for name in _TEXT_COLUMNS
    ]
    return events.select(
        *string_columns,
        F.col("revenue").cast("double"),
        F.col("quantity").try_cast("int"),
    )


def select_clean_orders(deduplicated: DataFrame) -> DataFrame:
    return to_silver_schema(deduplicated.filter(F.col("reason").isNull()))


def clean_orders(
    events: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    return select_clean_orders(deduplicate_order_events(events, customers, products))


def rejected_events(
    events: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return every event without an order id, plus each order's first event if it fails validation."""
    columns = ("seq", "event_id", "order_id", "reason")
    events_without_id = (
        events.filter(~has_id("order_id"))
        .withColumn("reason", F.lit(MISSING_ORDER_ID))
        .select(*columns)
    )
    events_with_id = with_rejection_reason(
        events.filter(has_id("order_id")), customers, products
    ).select(*columns)
    return events_without_id.unionByName(
        first_arrival(events_with_id, "order_id").dropna(subset="reason")
    )


def outcome_counts(is_new: Column) -> list[Column]:
    """Build the aggregates that compute :class:`SilverCounts` from the output of :func:`deduplicate_order_events`.

    ``is_new`` is false for an order that has already been seen.
    """
    has_order_id = has_id("order_id")
    event_count = F.col("events")
    counts = {
        "raw": event_count,
        "clean": (is_new & F.col("reason").isNull()).cast("bigint"),
        "rejected": F.when(
            has_order_id, (is_new & F.col("reason").isNotNull()).cast("bigint")
        ).otherwise(event_count),
        "duplicates": F.when(has_order_id, event_count - is_new.cast("bigint")),
        "malformed": F.col("malformed_lines"),
    }
    return [
        F.coalesce(F.sum(count), F.lit(0)).alias(name) for name, count in counts.items()
    ]


def publish_silver(
    silver: TableStore, events: DataFrame, customers: DataFrame, products: DataFrame
) -> SilverCounts:
    """Overwrite the clean orders table. Counts are observed during the write and committed in the same transaction."""
    observation = Observation()
    with ScratchSpace(silver.spark) as scratch, silver.begin() as txn:
        deduplicated = deduplicate_order_events(
            events, customers, products, None if fits_broadcast(events) else scratch
        )
        txn.replace(
            CLEAN_ORDERS,
            select_clean_orders(
                deduplicated.observe(observation, *outcome_counts(F.lit(True)))
            ),
        )
        counts = SilverCounts(**observation.get)
        txn.notes[COUNTS_NOTE] = asdict(counts)
    log.log(
        logging.WARNING if counts.malformed else logging.INFO, "published %s", counts
    )
    return counts


def publish_silver_from_lines(
    silver: TableStore, lines: DataFrame, customers: DataFrame, products: DataFrame
) -> SilverCounts:
    """Parse raw JSON lines with a ``seq`` column and run :func:`publish_silver`. Each line is parsed only once."""
    with ScratchSpace(silver.spark) as scratch:
        events = parse_events_with_coercion(lines)
        if not all(
            map(
                fits_broadcast,
                [
                    events,
                    customers.select("customer_id"),
                    products.select("product_id"),
                ],
            )
        ):
            events = scratch.keep(events, compression="zstd", **DELTA_ENCODING_OPTIONS)
        return publish_silver(silver, events, customers, products)
