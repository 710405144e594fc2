"""Gold layer: the sales fact table and three gross-revenue marts, published atomically if the quality gate passes."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderloom.functions.money import to_cents
from orderloom.functions.text import read_money
from orderloom.functions.times import written_date
from orderloom.medallion.lake import Lake
from orderloom.medallion.silver import CLEAN_ORDERS
from orderloom.operators.joins import with_shuffle_hash_hint, lookup, union_all
from orderloom.operators.sizing import coalesce_if_tiny
from orderloom.parallel import run_concurrently
from orderloom.plans.sales import sales_fact, with_costs
from orderloom.quality.reconciliation import reconcile
from orderloom.sources.store import Transaction
from orderloom.sources.tables import StarSchema

log = logging.getLogger(__name__)

FACT = "fct_sales"
SILVER_VERSION_NOTE = "silver_version"
_ATTRIBUTES = ("region", "customer_segment", "category", "unit_cost")
# Flags event times with no parseable date. The quality gate only needs the flag, so the raw string is never shuffled.
_NO_DATE = "unreadable_time"


def _to_gold_schema(silver: StarSchema) -> StarSchema:
    """Conform Silver orders and the dimensions to the Gold schema. Labels are unchanged; costs may be typed or text."""
    typed_columns = {
        "order_date": written_date(F.col("event_time")),
        "revenue": to_cents(F.col("revenue")),
    }
    is_unparseable = F.col("event_time").isNotNull() & F.col("order_date").isNull()
    return StarSchema(
        silver.orders.withColumnRenamed("status", "order_status")
        .withColumns(typed_columns)
        .withColumn(_NO_DATE, is_unparseable),
        silver.customers.select(
            "customer_id", "region", F.col("segment").alias("customer_segment")
        ),
        silver.products.select(
            "product_id", "category", read_money(F.col("unit_cost")).alias("unit_cost")
        ),
    )


def build_gold_fact(silver: StarSchema) -> DataFrame:
    return sales_fact(_to_gold_schema(silver))


def build_product_sales(silver: StarSchema) -> DataFrame:
    """Build the fact table without customer attributes, avoiding the only join that has to shuffle the orders."""
    orders, _, products = _to_gold_schema(silver)
    return with_costs(orders, products)


def _totals_by(fact: DataFrame, column: str) -> DataFrame:
    return fact.groupBy(column).agg(
        F.count("*").alias("total_orders"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("estimated_profit").alias("estimated_profit"),
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    return _totals_by(fact, "order_date").orderBy(F.asc_nulls_last("order_date"))


def category_performance(fact: DataFrame) -> DataFrame:
    return _totals_by(fact, "category").orderBy(F.desc("total_revenue"), "category")


def customer_segments(fact: DataFrame) -> DataFrame:
    return _totals_by(fact, "customer_segment").orderBy(
        F.desc("total_revenue"), "customer_segment"
    )


MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "mart_daily_sales": daily_sales,
    "mart_category_performance": category_performance,
    "mart_customer_segments": customer_segments,
}


@dataclass(frozen=True)
class QualityGateReport:
    """Quality gate results. Marts are built and totals are populated only if the row checks pass."""

    silver_rows: int
    gold_rows: int
    duplicate_orders: int
    missing_attributes: int
    unreadable_times: int
    marts_checked: int = 0
    unreconciled_marts: tuple[str, ...] = ()
    revenue: Decimal | None = None
    estimated_profit: Decimal | None = None

    @property
    def first_failure(self) -> str | None:
        failures = {
            "row_count": self.silver_rows != self.gold_rows,
            "duplicate_orders": self.duplicate_orders,
            "missing_attributes": self.missing_attributes,
            "reconciliation": self.unreconciled_marts,
        }
        return next((check for check, failed in failures.items() if failed), None)

    @property
    def refusal(self) -> str | None:
        """The reason publishing is blocked, if any: a failed check or an unparseable event time."""
        return self.first_failure or (
            "unreadable_times" if self.unreadable_times else None
        )


def check_rows(silver: StarSchema) -> QualityGateReport:
    """Run the row checks for :func:`build_gold_fact` without building the fact table.

    Duplicate dimension keys fan out a hot customer's orders. Multiplying per-key counts detects this without the cost
    of the exploding join.
    """

    def count_by_key(dimension: DataFrame, name: str) -> DataFrame:
        join_key, *attributes = dimension.columns
        is_complete = reduce(
            and_, [F.col(attribute).isNotNull() for attribute in attributes]
        )
        return dimension.groupBy(join_key).agg(
            F.count("*").alias(name), F.count_if(is_complete).alias(f"complete_{name}")
        )

    orders, customers, products = _to_gold_schema(silver)
    match_counts = (
        orders.transform(lookup, count_by_key(customers, "customers"), "customer_id")
        .transform(lookup, count_by_key(products, "products"), "product_id")
        .fillna(
            {
                "customers": 1,
                "products": 1,
                "complete_customers": 0,
                "complete_products": 0,
            }
        )
    )
    silver_rows, distinct_orders, gold_rows, complete_rows, unreadable_times = (
        match_counts.agg(
            F.count("*"),
            F.count_distinct("order_id"),
            F.coalesce(F.sum(F.col("customers") * F.col("products")), F.lit(0)),
            F.coalesce(
                F.sum(F.col("complete_customers") * F.col("complete_products")),
                F.lit(0),
            ),
            F.count_if(_NO_DATE),
        ).first()
    )
    return QualityGateReport(
        silver_rows,
        gold_rows,
        gold_rows - distinct_orders,
        gold_rows - complete_rows,
        unreadable_times,
    )


def _has_duplicate_keys(silver: StarSchema) -> bool:
    dimension_keys = silver.customers.select("customer_id"), silver.products.select(
        "product_id"
    )
    key_counts = [
        coalesce_if_tiny(df.dropna().toDF("key")).groupBy("key").count()
        for df in dimension_keys
    ]
    return any(
        count and count > 1
        for (count,) in union_all(df.agg(F.max("count")) for df in key_counts).collect()
    )


def _stage_fact(
    build: Transaction, silver: StarSchema
) -> tuple[DataFrame, QualityGateReport]:
    """Stage the fact table, collecting quality metrics during the write and from the stored ``order_id`` column."""
    observation = Observation()
    is_complete = reduce(and_, [F.col(name).isNotNull() for name in _ATTRIBUTES])
    orders, customers, products = _to_gold_schema(silver)
    observed_fact = sales_fact(
        StarSchema(orders, with_shuffle_hash_hint(customers), products), _NO_DATE
    ).observe(
        observation,
        F.count_if(~is_complete).alias("missing_attributes"),
        F.count_if(_NO_DATE).alias("unreadable_times"),
    )
    fact = build.replace(FACT, observed_fact.drop(_NO_DATE))
    order_ids = fact.select("order_id").dropna().distinct()
    gold_rows = build.row_count(FACT)
    silver_rows, orders = run_concurrently(
        build.spark, silver.orders.count, order_ids.count
    )
    return fact, QualityGateReport(
        silver_rows, gold_rows, gold_rows - orders, **observation.get
    )


def stage_gold(build: Transaction, silver: StarSchema) -> QualityGateReport:
    """Run the quality gate, staging the fact table and, if the row checks pass, the marts. The caller must commit.

    Orders are joined to the dimensions once. Row checks run before the build only if a dimension has duplicate keys.
    """
    if _has_duplicate_keys(silver) and (report := check_rows(silver)).first_failure:
        return report
    fact, report = _stage_fact(build, silver)
    if report.first_failure:
        return report
    marts = run_concurrently(
        build.spark,
        *[
            partial(build.replace, name, build_mart(fact))
            for name, build_mart in MARTS.items()
        ],
    )
    totals = reconcile(fact, dict(zip(MARTS, marts))).collect()
    return replace(
        report,
        marts_checked=len(totals),
        unreconciled_marts=tuple(
            sorted(row["mart_name"] for row in totals if row["failed"])
        ),
        revenue=totals[0]["fact"]["total_revenue"],
        estimated_profit=totals[0]["fact"]["total_profit"],
    )


def publish_gold(
    lake: Lake, customers: DataFrame, products: DataFrame
) -> QualityGateReport:
    """Publish Gold from the latest Silver snapshot. If the quality gate fails, the previous Gold version is kept."""
    silver = lake.silver.snapshot()
    build = lake.gold.begin()
    report = stage_gold(
        build, StarSchema(silver.read(CLEAN_ORDERS), customers, products)
    )
    if report.refusal:
        log.warning("Gold was not published (%s): %s", report.refusal, report)
    else:
        build.notes[SILVER_VERSION_NOTE] = silver.version
        build.commit()
    return report
