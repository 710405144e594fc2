"""Run the Bronze-to-Gold pipeline and summarise the published datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import to_cents
from orderloom.medallion.export import EXPORTS
from orderloom.medallion.gold import (
    FACT,
    MARTS,
    SILVER_VERSION_NOTE,
    QualityGateReport,
    publish_gold,
)
from orderloom.medallion.lake import Lake
from orderloom.medallion.silver import (
    CLEAN_ORDERS,
    SilverCounts,
    publish_silver_from_lines,
)
from orderloom.operators.joins import (
    materialise_for_size_estimate,
    union_with_label,
    union_all,
)
from orderloom.sources.files import Location
from orderloom.sources.landing import DeliveryPaths
from orderloom.sources.scratch import ScratchSpace
from orderloom.sources.store import Snapshot
from orderloom.sources.tables import records_to_dataframe
from orderloom.sources.text_files import with_file_order_seq, scan_lines

_TOTALS_SCHEMA = (
    "row_count bigint, total_revenue decimal(38,2), estimated_profit decimal(38,2)"
)


def run_lake(
    spark: SparkSession, root: str, bronze: DeliveryPaths | None = None
) -> tuple[SilverCounts, QualityGateReport]:
    """Rebuild Silver from Bronze, then Gold if its quality gate passes. ``bronze`` overrides the input paths."""
    lake = Lake(spark, root, bronze)
    with ScratchSpace(spark) as scratch:
        # Both layers read the dimensions several times, so materialise large CSVs to parse them only once.
        customers, products = (
            materialise_for_size_estimate(dimension, scratch)
            for dimension in lake.read_dimensions()
        )
        lines = with_file_order_seq(scan_lines(spark, lake.bronze.events))
        counts = publish_silver_from_lines(lake.silver, lines, customers, products)
        return counts, publish_gold(lake, customers, products)


def summarise_published_datasets(lake: Lake) -> DataFrame:
    """Return the row count, revenue, profit and source run of each of the five datasets, or nulls if unpublished."""
    silver = lake.silver.snapshot()
    gold = lake.gold.snapshot()
    gold_run = gold.notes.get(SILVER_VERSION_NOTE)
    return union_all(
        [
            _summarise_dataset(silver, CLEAN_ORDERS, silver.version),
            *[_summarise_dataset(gold, name, gold_run) for name in (FACT, *MARTS)],
        ]
    )


def summarise_exported_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Return the row count, revenue and profit of each export ``path`` read as plain Parquet, or nulls if missing."""

    def read_if_exists(path: str) -> DataFrame | None:
        return spark.read.parquet(path) if Location(spark, path).exists() else None

    return union_with_label(
        "path",
        {
            path: _compute_totals(spark, name, read_if_exists(f"{root}/{path}"))
            for path, (_, name) in EXPORTS.items()
        },
    )


def _summarise_dataset(snapshot: Snapshot, name: str, run: int | None) -> DataFrame:
    is_published = snapshot.has(name)
    from_run = F.lit(run if is_published else None).cast("int").alias("from_run")
    totals = _compute_totals(
        snapshot.spark, name, snapshot.read(name) if is_published else None
    )
    return totals.select(
        F.lit(name).alias("dataset"),
        F.lit(is_published).alias("published"),
        from_run,
        "*",
    )


def _compute_totals(spark: SparkSession, name: str, df: DataFrame | None) -> DataFrame:
    if df is None:
        return records_to_dataframe(spark, [{}], _TOTALS_SCHEMA)
    revenue = F.col("total_revenue") if name in MARTS else to_cents(F.col("revenue"))
    profit = F.lit(None) if name == CLEAN_ORDERS else F.sum("estimated_profit")
    return df.agg(
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(revenue), F.lit(0)).alias("total_revenue"),
        profit.alias("estimated_profit"),
    )
