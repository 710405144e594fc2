"""Warehouse jobs that read a directory of input tables and write to their own isolated warehouse."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import money_as_double
from orderloom.operators.dedup import first_arrival
from orderloom.operators.joins import union_all, filter_new_rows
from orderloom.operators.ranking import with_rank
from orderloom.operators.sizing import repartition_if_small
from orderloom.parallel import run_concurrently
from orderloom.sources.csv_files import read_csv
from orderloom.sources.exports import export_json
from orderloom.sources.landing import (
    DeliveryPaths,
    land_batches,
    land_delivery,
    land_dimensions,
)
from orderloom.sources.scratch import keep, new_folder
from orderloom.sources.store import TableStore
from orderloom.sources.tables import (
    read_star_schema,
    read_table,
    read_tables,
    records_to_dataframe,
    table_path,
)
from orderloom.warehouse import commands, daily_report, increments, ledger
from orderloom.warehouse.checks import check_orders, rejection_rates
from orderloom.warehouse.dimensions import CUSTOMERS, PRODUCTS, Dimension
from orderloom.warehouse.export import export_reports
from orderloom.warehouse.load import (
    COUNT_METRIC_TABLES,
    RunSummary,
    archive_raw_lines,
    load_delivery,
    open_warehouse,
    quarantine_rejected_lines,
)
from orderloom.warehouse.validation import (
    is_dedup_eligible,
    classify_lines,
    parse_lines,
    get_valid_events,
)

INCOMING_TABLES = ("event_lines", "customer_feed", "product_feed")


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> TableStore:
    """Create a warehouse seeded with ``tables`` from ``data_dir``, which are read in place and never modified."""
    warehouse = open_warehouse(spark, new_folder(spark))
    with warehouse.begin() as txn:
        for name in tables:
            txn.adopt(name, table_path(data_dir, name))
    return warehouse


def _read_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = get_valid_events(*read_star_schema(spark, data_dir, "order_events"))
    return increments.materialize_batch_for_join(
        events, read_table(spark, data_dir, "fact_orders")
    )


def _net_revenue_total() -> Column:
    return (
        F.coalesce(F.sum(F.col("net_revenue").cast("decimal(38,2)")), F.lit(0))
        .cast("double")
        .alias("net_revenue")
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all event lines from files in one atomic run, and return the stored facts."""
    work_dir = new_folder(spark)
    delivery = land_delivery(
        *read_tables(spark, data_dir, *INCOMING_TABLES), f"{work_dir}/input"
    )
    warehouse = open_warehouse(spark, f"{work_dir}/warehouse")
    load_delivery(warehouse, delivery, f"{work_dir}/output")
    return money_as_double(warehouse.read("fact_orders"))


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, export and run quality checks. Return the run's counts, exported net revenue and overall check result."""
    work_dir = new_folder(spark)
    land_delivery(*read_tables(spark, data_dir, *INCOMING_TABLES), f"{work_dir}/input")
    summary, quality_report = commands.run_and_check(
        spark, f"{work_dir}/input", f"{work_dir}/warehouse", f"{work_dir}/output"
    )
    counters = ("received", "inserted", "duplicates", "rejected", "fact_orders")
    return read_csv(
        spark, f"{work_dir}/output/01_daily_sales.csv", ["net_revenue"]
    ).agg(
        *[F.lit(asdict(summary)[name]).cast("bigint").alias(name) for name in counters],
        _net_revenue_total(),
        F.lit(quality_report.passed).alias("checks_passed"),
    )


def _load_batches(
    warehouse: TableStore, data_dir: str, table: str
) -> Iterator[tuple[int, RunSummary]]:
    """Write a table of lines to landing files, then attempt to load each ``batch_no`` sequentially."""
    spark = warehouse.spark
    lines, customers, products = read_tables(
        spark, data_dir, table, "customer_feed", "product_feed"
    )
    input_paths = DeliveryPaths.in_folder(new_folder(spark))
    batch_paths, _ = run_concurrently(
        spark,
        lambda: land_batches(lines, input_paths.events),
        lambda: land_dimensions(customers, products, input_paths),
    )
    for batch_no, events_path in batch_paths.items():
        yield batch_no, load_delivery(
            warehouse,
            DeliveryPaths(events_path, input_paths.customers, input_paths.products),
            batch_no=batch_no,
        )


def warehouse_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each ``batch_no`` as a separate run, and return the run log."""
    warehouse = open_warehouse(spark, new_folder(spark))
    list(_load_batches(warehouse, data_dir, "event_lines"))
    return (
        warehouse.read("pipeline_runs")
        .drop("processed_at", "archived_events")
        .orderBy("run_id")
    )


def warehouse_failed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load partner deliveries, some with duplicate order ids, and return the status and table row counts after each."""
    warehouse = open_warehouse(spark, new_folder(spark))
    attempts = []
    for batch_no, summary in _load_batches(warehouse, data_dir, "partner_lines"):
        snapshot, status = warehouse.snapshot(), (
            "committed" if summary.succeeded else "failed"
        )
        counts = {
            name: snapshot.row_count(table)
            for name, table in COUNT_METRIC_TABLES.items()
        }
        attempts.append(
            {**asdict(summary), **counts, "batch_no": batch_no, "status": status}
        )
    count_fields = ", ".join(
        f"{name} bigint"
        for name in ("received", "conflicting_orders", *COUNT_METRIC_TABLES)
    )
    return records_to_dataframe(
        spark, attempts, f"batch_no int, status string, {count_fields}"
    )


def _get_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, customers, products = read_tables(spark, data_dir, *INCOMING_TABLES)
    parsed = keep(parse_lines(repartition_if_small(lines)).drop("batch_no", "line"))
    return classify_lines(parsed, customers, products).select(
        "seq", "event_id", "outcome", "reason"
    )


def warehouse_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming line's outcome and, for rejected lines, the first failed check."""
    return _get_line_outcomes(spark, data_dir).orderBy("seq")


def warehouse_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejection counts and rates by delivery and reason, for reporting to the producer."""
    batches = read_table(spark, data_dir, "event_lines").select("seq", "batch_no")
    return money_as_double(
        rejection_rates(_get_line_outcomes(spark, data_dir), batches)
    )


def warehouse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each rejected line with its reason and raw payload, and return the quarantine table."""
    lines = read_table(spark, data_dir, "event_lines")
    outcomes, line_numbers = run_concurrently(
        spark,
        lambda: _get_line_outcomes(spark, data_dir),
        lambda: with_rank(lines.select("seq"), ["seq"], "line_no"),
    )
    warehouse = open_warehouse(spark, new_folder(spark))
    with warehouse.begin() as txn:
        quarantine_rejected_lines(
            txn,
            outcomes.dropna(subset="reason")
            .join(line_numbers, "seq")
            .join(lines, "seq"),
        )
    return warehouse.read("rejected_events")


def warehouse_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first occurrence of every event, valid or not, and return the archive table."""
    lines = repartition_if_small(read_table(spark, data_dir, "event_lines"))
    parsed = parse_lines(lines).select("seq", "line", "event_id", "ingested_at")
    warehouse = open_warehouse(spark, new_folder(spark))
    with warehouse.begin() as txn:
        archive_raw_lines(
            txn, first_arrival(parsed.filter(is_dedup_eligible()), "event_id")
        )
    return warehouse.read("raw_events")


def _upsert_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension, feed_table: str
) -> DataFrame:
    with create_seeded_warehouse(spark, data_dir, dimension.table).begin() as txn:
        merged = dimension.merge(txn, read_table(spark, data_dir, feed_table))
    return money_as_double(merged)


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed into the customer dimension, and return each row with its merge action."""
    return _upsert_dimension(spark, data_dir, CUSTOMERS, "customer_feed")


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed, parsing its costs from strings, and return each row with its merge action."""
    return _upsert_dimension(spark, data_dir, PRODUCTS, "product_feed")


def warehouse_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four reports as CSV, and return each file's header, row count and net revenue."""

    def summarize_export(name: str, path: str) -> DataFrame:
        df = read_csv(spark, path)
        header = F.lit(",".join(df.columns)).alias("header")
        return df.agg(
            F.lit(name).alias("report"),
            header,
            F.count("*").alias("row_count"),
            _net_revenue_total(),
        )

    report_paths = export_reports(read_star_schema(spark, data_dir), new_folder(spark))
    return union_all(
        run_concurrently(
            spark,
            *[
                partial(summarize_export, name, path)
                for name, path in report_paths.items()
            ],
        )
    )


def warehouse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five data quality checks on the fact table and the raw export, and write the results as JSON."""
    sources = ("fact_orders", "order_export")
    output_dir = new_folder(spark)
    checks = [
        partial(check_orders, read_star_schema(spark, data_dir, source))
        for source in sources
    ]
    reports = dict(zip(sources, run_concurrently(spark, *checks)))
    for source, report in reports.items():
        report.export(spark, f"{output_dir}/{source}.json")
    export_json(
        spark,
        {"passed": all(report.passed for report in reports.values())},
        f"{output_dir}/verdict.json",
    )
    records = [
        {
            "source": source,
            "check_name": check,
            "violations": count,
            "passed": count == 0,
        }
        for source, report in reports.items()
        for check, count in report.violations.items()
    ]
    return records_to_dataframe(
        spark,
        records,
        "source string, check_name string, violations bigint, passed boolean",
    )


def order_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose new events would violate the fact table's unique key."""
    return increments.find_key_conflicts(
        _read_valid_events(spark, data_dir), read_table(spark, data_dir, "fact_orders")
    )


def fact_append_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new orders to the fact table, skipping conflicting events, and return the appended rows."""
    with create_seeded_warehouse(spark, data_dir, "fact_orders").begin() as txn:
        appended = increments.append_new_events(
            txn, _read_valid_events(spark, data_dir)
        )
    return money_as_double(appended)


def merge_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge returns, cancellations and corrections into the fact table, and return each order's latest state."""
    with create_seeded_warehouse(spark, data_dir, "fact_orders").begin() as txn:
        merged = increments.merge_corrections(txn, _read_valid_events(spark, data_dir))
    return money_as_double(merged)


def revenue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the stored orders and subsequent events as signed entries, and return the ledger table."""
    with create_seeded_warehouse(spark, data_dir, "fact_orders").begin() as txn:
        entries = ledger.rebuild_revenue_ledger(
            txn, _read_valid_events(spark, data_dir)
        )
    return money_as_double(entries)


def daily_sales_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report, refresh it with new and late-arriving orders, and flag the restated days."""
    warehouse = create_seeded_warehouse(spark, data_dir, "fact_orders")
    facts = warehouse.read("fact_orders")
    with warehouse.begin() as initial_txn:
        daily_report.add_orders(initial_txn, facts)
    with warehouse.begin() as refresh_txn:
        events = filter_new_rows(_read_valid_events(spark, data_dir), facts, "event_id")
        daily_report.add_orders(
            refresh_txn,
            refresh_txn.append("fact_orders", increments.get_new_orders(events, facts)),
        )
    return money_as_double(daily_report.get_latest_restatement(warehouse.snapshot()))
