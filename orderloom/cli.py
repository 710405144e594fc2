"""Command-line interface. Each command prints a JSON summary and exits with 1 if a run, check or quality gate fails."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from orderloom.medallion.export import export_lake
from orderloom.medallion.job import run_lake
from orderloom.medallion.lake import Lake
from orderloom.modelled.build import build_models, read_exports
from orderloom.modelled.seeds import load_seeds
from orderloom.session import build_session
from orderloom.sources.csv_files import MissingColumnsError
from orderloom.sources.files import MissingDatasetError
from orderloom.sources.landing import DeliveryPaths
from orderloom.sources.store import ConcurrentCommitError, TableStore
from orderloom.sources.synthetic import ShopDataGenerator
from orderloom.streaming.loads import failed_batches, load_warehouse
from orderloom.warehouse import commands
from orderloom.warehouse.export import REPORTS, Report, sql_reports
from orderloom.warehouse.load import open_warehouse, read_star_schema, count_stored_rows

CommandResult = tuple[dict[str, Any], bool]

_DIRECTORY_OPTION_HELP = {
    "input": "folder with events.jsonl, customers.csv and products.csv",
    "warehouse": "folder of the warehouse's tables",
    "output": "folder for the CSV reports and JSON records",
    "root": "lake root, with the input files under bronze",
    "target": "folder to hold silver/<name>.parquet and gold/<name>.parquet",
    "seeds": "folder with a <name>.csv file or folder per table",
    "models": "folder of the modelled tables",
    "store": "folder of a warehouse, a lake layer or the modelled tables",
}


def _generate(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Generate synthetic input files."""
    generator = ShopDataGenerator(
        options.rows, options.customers, options.products, options.seed
    )
    return asdict(generator.land(spark, options.input)), True


def _load_reports(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, Report]:
    return (
        {**REPORTS, **sql_reports(spark, options.sql_reports)}
        if options.sql_reports
        else REPORTS
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Load the input files into the warehouse and export the reports."""
    summary = commands.run(
        spark,
        options.input,
        options.warehouse,
        options.output,
        _load_reports(spark, options),
    )
    return asdict(summary), summary.succeeded


def _check(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Run data quality checks on the warehouse's order fact table."""
    report = commands.check(spark, options.warehouse, options.output)
    return report.results, report.passed


def _all(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Run the warehouse pipeline, then the data quality checks."""
    if options.rows is not None:
        ShopDataGenerator(options.rows).land(spark, options.input)
    directories = options.input, options.warehouse, options.output
    summary, report = commands.run_and_check(
        spark, *directories, _load_reports(spark, options)
    )
    return {
        **asdict(summary),
        "checks": report.results,
    }, summary.succeeded and report.passed


def _stream(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Load the event files that have appeared in the events.jsonl folder since the last start."""
    warehouse = open_warehouse(spark, options.warehouse)
    previous_failures = failed_batches(warehouse)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = load_warehouse(
        warehouse, DeliveryPaths.in_folder(options.input), options.max_files
    )
    writer.trigger(**trigger).start().awaitTermination()
    new_failures = [
        name for name in failed_batches(warehouse) if name not in previous_failures
    ]
    return {
        **count_stored_rows(warehouse.snapshot()).first().asDict(),
        "failed_batches": new_failures,
    }, not new_failures


def _lake(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Run the medallion pipeline from Bronze through Silver to Gold."""
    counts, gate = run_lake(spark, options.root)
    return {
        "silver": asdict(counts),
        "gold": {**asdict(gate), "refusal": gate.refusal},
    }, not gate.refusal


def _export(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Copy the published Silver and Gold datasets to fixed Parquet paths."""
    return {"exported": export_lake(Lake(spark, options.root), options.target)}, True


def _seed(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Load each CSV dataset in a folder into a table with an inferred schema."""
    store = TableStore(spark, options.store)
    return {
        name: dict(store.read(name).dtypes) for name in load_seeds(store, options.seeds)
    }, True


def _build(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Rebuild and test the staging views, the sales fact and the marts."""
    if options.exports:
        source = read_exports(spark, options.exports)
    else:
        source = read_star_schema(open_warehouse(spark, options.warehouse).snapshot())
    build = build_models(source, TableStore(spark, options.models))
    return {"built": list(build.models), "tests": build.test_results()}, build.passed


def _tables(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """List the data folders of each published table, and any unreferenced folders."""
    snapshot = TableStore(spark, options.store).snapshot()
    tables = {name: snapshot.folders(name) for name in snapshot.names()}
    return {
        "version": snapshot.version,
        "tables": tables,
        "unused": snapshot.unused_folders(),
    }, True


def _compact(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Merge the small files that frequent loads leave in a table."""
    with TableStore(spark, options.store).begin() as transaction:
        transaction.compact(options.table)
    return {options.table: transaction.folders(options.table)}, True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Retail order pipelines on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, *directory_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in directory_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_DIRECTORY_OPTION_HELP[option]
            )
        return subparser

    generate_parser = add_command("generate", _generate, "input")
    defaults = {
        "rows": ShopDataGenerator.orders,
        "customers": ShopDataGenerator.customers,
        "products": ShopDataGenerator.products,
        "seed": ShopDataGenerator.seed,
    }
    for name, default in defaults.items():
        generate_parser.add_argument(
            f"--{name}", type=int, default=default, help="default: %(default)s"
        )
    run_parser = add_command("run", _run, "input", "warehouse", "output")
    all_parser = add_command("all", _all, "input", "warehouse", "output")
    all_parser.add_argument(
        "--rows", type=int, help="first generate input files with so many orders"
    )
    for load_parser in (run_parser, all_parser):
        load_parser.add_argument(
            "--sql-reports", help="folder of further reports, one Spark SQL file each"
        )
    add_command("check", _check, "warehouse", "output")
    stream_parser = add_command("stream", _stream, "input", "warehouse")
    stream_parser.add_argument(
        "--every",
        help="keep running, and look for files at an interval such as '1 minute'",
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="files per batch; the others wait for the next"
    )
    add_command("lake", _lake, "root")
    add_command("export", _export, "root", "target")
    add_command("seed", _seed, "seeds", "store")
    source_group = add_command("build", _build, "models").add_mutually_exclusive_group(
        required=True
    )
    source_group.add_argument("--warehouse", help=_DIRECTORY_OPTION_HELP["warehouse"])
    source_group.add_argument(
        "--exports",
        help="folder with fact_orders.csv, dim_customer.csv and dim_product.csv",
    )
    add_command("tables", _tables, "store")
    add_command("compact", _compact, "store").add_argument("--table", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        summary, succeeded = options.action(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (
        MissingDatasetError,
        MissingColumnsError,
        ConcurrentCommitError,
        FileExistsError,
    ) as error:
        print(f"orderloom: {error}", file=sys.stderr)
        return 2
    print(json.dumps(summary, indent=2, default=str))
    return 0 if succeeded else 1
