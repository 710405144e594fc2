"""Warehouse data quality checks. They run after a commit, so they report violations without blocking the load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import exact_percent
from orderloom.functions.text import is_negative_decimal
from orderloom.parallel import run_concurrently
from orderloom.quality.keys import find_orphan_keys
from orderloom.sources.exports import export_json
from orderloom.sources.tables import StarSchema


@dataclass(frozen=True)
class QualityReport:
    violations: dict[str, int]

    @property
    def results(self) -> dict[str, bool]:
        return {check: count == 0 for check, count in self.violations.items()}

    @property
    def passed(self) -> bool:
        return all(self.results.values())

    def export(self, spark: SparkSession, path: str) -> None:
        export_json(spark, self.results, path)


def check_orders(star: StarSchema) -> QualityReport:
    """Validate a typed fact table or a text export. Null ids fail key checks; null or unparseable revenue passes."""
    orders, revenue = star.orders, F.col("revenue")
    is_negative = (
        is_negative_decimal(revenue)
        if dict(orders.dtypes)["revenue"] == "string"
        else revenue < 0
    )
    orphan_total = F.coalesce(F.sum("orphan_rows"), F.lit(0))
    (
        (row_count, distinct_id_count, negative_count),
        (customer_orphan_count,),
        (product_orphan_count,),
    ) = run_concurrently(
        orders.sparkSession,
        orders.agg(
            F.count("*"), F.count_distinct("order_id"), F.count_if(is_negative)
        ).first,
        find_orphan_keys(orders, star.customers, "customer_id").agg(orphan_total).first,
        find_orphan_keys(orders, star.products, "product_id").agg(orphan_total).first,
    )
    return QualityReport(
        {
            "unique_order_ids": row_count - distinct_id_count,
            "nonnegative_revenue": negative_count,
            "valid_customer_fk": customer_orphan_count,
            "valid_product_fk": product_orphan_count,
            "has_rows": int(row_count == 0),
        }
    )


def rejection_rates(outcomes: DataFrame, batches: DataFrame) -> DataFrame:
    """Count rejected lines per ``batch_no`` and reason, with their batch percentage and first ``seq`` as an example."""
    batch_sizes = batches.groupBy("batch_no").agg(F.count("*").alias("received"))
    return (
        outcomes.dropna(subset="reason")
        .join(batches, "seq")
        .groupBy("batch_no", "reason")
        .agg(F.count("*").alias("rejected"), F.min("seq").alias("first_seq"))
        .join(batch_sizes, "batch_no")
        .withColumn("rejected_pct", exact_percent(F.col("rejected"), F.col("received")))
    )
