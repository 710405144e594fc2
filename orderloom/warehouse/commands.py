"""CLI entry points for the warehouse: run the load, check data quality, or both."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from orderloom.sources.landing import DeliveryPaths
from orderloom.warehouse.checks import QualityReport, check_orders
from orderloom.warehouse.export import REPORTS, Report, export_reports
from orderloom.warehouse.load import (
    RunSummary,
    load_delivery,
    open_warehouse,
    read_star_schema,
)


def run(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    output_dir: str,
    reports: Mapping[str, Report] = REPORTS,
) -> RunSummary:
    """Load the files in the input folder, then export reports covering the entire warehouse."""
    warehouse = open_warehouse(spark, warehouse_dir)
    summary = load_delivery(warehouse, DeliveryPaths.in_folder(input_dir), output_dir)
    export_reports(read_star_schema(warehouse.snapshot()), output_dir, reports)
    return summary


def check(spark: SparkSession, warehouse_dir: str, output_dir: str) -> QualityReport:
    """Check the committed fact and write ``quality_report.json``."""
    report = check_orders(
        read_star_schema(open_warehouse(spark, warehouse_dir).snapshot())
    )
    report.export(spark, f"{output_dir}/quality_report.json")
    return report


def run_and_check(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    output_dir: str,
    reports: Mapping[str, Report] = REPORTS,
) -> tuple[RunSummary, QualityReport]:
    return run(spark, input_dir, warehouse_dir, output_dir, reports), check(
        spark, warehouse_dir, output_dir
    )
