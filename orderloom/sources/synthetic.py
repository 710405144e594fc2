"""Generate synthetic shop data of any size for pipeline demos and load tests.

Values are derived from a hash of the seed, row ID and field name, so the data is deterministic regardless of
partitioning, and an event's product cost can be computed without a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import to_cents
from orderloom.functions.orders import CANCELLED, COMPLETED, RETURNED
from orderloom.sources.landing import DeliveryPaths, to_json_lines, land_delivery

# Attribute values for the customer and product dimensions.
REGIONS = ("North", "South", "Midlands", "Scotland", "Wales")
SEGMENTS = ("Consumer", "SMB", "Enterprise")
CATEGORIES = ("Electronics", "Home", "Outdoor", "Office")

# Order generation parameters.
FIRST_ORDER_AT = "2026-01-01T00:00:00"
MINUTES_BETWEEN_ORDERS = 18
COST_RANGE = (8, 140)
MARKUP_RANGE = (1.3, 2.1)
MAX_PACK_SIZE = 4
MAX_DELAY_MINUTES = 120
COMPLETED_SHARE, RETURNED_SHARE = 0.87, 0.08

# Fault injection: how often an order gets a negative revenue, and how often it is duplicated.
INVALID_EVERY, INVALID_REVENUE = 499, -20
DUPLICATE_INTERVAL = 997

# Timestamps wrap around after ten years, so that billions of orders still have realistic dates.
_CALENDAR_MINUTES = 3_652 * 24 * 60


@dataclass(frozen=True)
class ShopDataGenerator:
    orders: int = 12_000
    customers: int = 600
    products: int = 80
    seed: int = 42

    def customer_rows(self, spark: SparkSession) -> DataFrame:
        return spark.range(1, self.customers + 1).select(
            _customer_id(F.col("id")),
            self._choice("region", REGIONS),
            self._choice("segment", SEGMENTS),
        )

    def product_rows(self, spark: SparkSession) -> DataFrame:
        return spark.range(1, self.products + 1).select(
            _product_id(F.col("id")),
            self._choice("category", CATEGORIES),
            self._unit_cost("id").alias("unit_cost"),
        )

    def sound_events(self, spark: SparkSession) -> DataFrame:
        """Generate one valid event per order, using the order number as ``seq``."""
        offset_minutes = F.col("id") * MINUTES_BETWEEN_ORDERS % _CALENDAR_MINUTES
        sample = self._fraction("status")
        status = F.when(sample < COMPLETED_SHARE, COMPLETED).when(
            sample < COMPLETED_SHARE + RETURNED_SHARE, RETURNED
        )
        price = self._unit_cost("product") * self._between("markup", *MARKUP_RANGE)
        orders = spark.range(self.orders).withColumn(
            "product", self._one_to("product", self.products)
        )
        return orders.select(
            F.col("id").alias("seq"),
            F.format_string("E%07d", "id").alias("event_id"),
            F.format_string("O%07d", "id").alias("order_id"),
            _customer_id(self._one_to("customer", self.customers)),
            _product_id(F.col("product")),
            _format_timestamp(offset_minutes).alias("event_time"),
            _format_timestamp(
                offset_minutes + self._one_to("delay", MAX_DELAY_MINUTES)
            ).alias("ingested_at"),
            status.otherwise(CANCELLED).alias("status"),
            F.round(price * self._one_to("pack", MAX_PACK_SIZE), 2).alias("revenue"),
            F.lit(1).cast("bigint").alias("quantity"),
        )

    def land(self, spark: SparkSession, landing_dir: str) -> DeliveryPaths:
        """Write the events, with injected faults, and both dimensions as pipeline input files."""
        lines = to_json_lines(inject_faults(self.sound_events(spark)))
        return land_delivery(
            lines, self.customer_rows(spark), self.product_rows(spark), landing_dir
        )

    def _fraction(self, field: str, id_column: str = "id") -> Column:
        return (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(self.seed), F.lit(field), id_column), 11
            )
            / 2**53
        )

    def _between(
        self, field: str, low: float, high: float, id_column: str = "id"
    ) -> Column:
        return low + (high - low) * self._fraction(field, id_column)

    def _one_to(self, field: str, max_value: int) -> Column:
        return F.floor(self._fraction(field) * max_value) + 1

    def _choice(self, field: str, values: Sequence[str]) -> Column:
        return F.element_at(
            F.lit(list(values)), self._one_to(field, len(values)).cast("int")
        ).alias(field)

    def _unit_cost(self, id_column: str) -> Column:
        return to_cents(self._between("cost", *COST_RANGE, id_column))


def inject_faults(events: DataFrame) -> DataFrame:
    """Inject invalid revenue and consecutive duplicates into the output of :meth:`ShopDataGenerator.sound_events`."""
    seq = F.col("seq")
    copy_indices = F.sequence(F.lit(0), (seq % DUPLICATE_INTERVAL == 0).cast("int"))
    revenue = F.when(seq % INVALID_EVERY == 0, INVALID_REVENUE).otherwise(
        F.col("revenue")
    )
    with_duplicates = events.withColumn("copy", F.explode(copy_indices))
    return with_duplicates.withColumns(
        {"revenue": revenue, "seq": seq * 2 + F.col("copy")}
    ).drop("copy")


def _customer_id(number: Column) -> Column:
    return F.format_string("C%04d", number).alias("customer_id")


def _product_id(number: Column) -> Column:
    return F.format_string("P%03d", number).alias("product_id")


def _format_timestamp(offset_minutes: Column) -> Column:
    timestamp = F.lit(FIRST_ORDER_AT).cast("timestamp_ntz") + F.make_dt_interval(
        mins=offset_minutes.cast("int")
    )
    return F.concat(F.translate(timestamp.cast("string"), " ", "T"), F.lit("+00:00"))
