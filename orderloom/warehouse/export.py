"""Export the net-revenue reports as CSV files."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.parallel import run_concurrently
from orderloom.plans import reports
from orderloom.sources.exports import export_csv, export_csv_of_any_size
from orderloom.sources.files import Location
from orderloom.sources.tables import StarSchema

Report = Callable[[StarSchema], DataFrame]

REPORTS: dict[str, Report] = {
    "01_daily_sales": lambda star: reports.daily_sales(star.orders),
    "02_category_performance": lambda star: reports.category_performance(
        star.orders, star.products
    ),
    "03_customer_segments": lambda star: reports.customer_segments(
        star.orders, star.customers
    ),
    "04_monthly_growth": lambda star: reports.monthly_growth(star.orders),
}


def sql_reports(spark: SparkSession, folder: str) -> dict[str, Report]:
    """Load a folder's ``.sql`` files as Spark SQL reports over ``fact_orders``, ``dim_customer`` and ``dim_product``."""
    file_names = Location(spark, Location(spark, folder).require()).names("*.sql")
    queries = {
        name.removesuffix(".sql"): Location(spark, f"{folder}/{name}").read_text()
        for name in file_names
    }
    return {name: partial(_run_sql, query) for name, query in queries.items()}


def _run_sql(text: str, star: StarSchema) -> DataFrame:
    for view, df in zip(("fact_orders", "dim_customer", "dim_product"), star):
        df.createOrReplaceTempView(view)
    return star.orders.sparkSession.sql(text)


def export_reports(
    star: StarSchema, output_dir: str, registry: Mapping[str, Report] = REPORTS
) -> dict[str, str]:
    """Export each report to ``<name>.csv``, submitting them in name order, and return the paths by report name.

    Built-in reports are small, with one row per day, month or label. Custom reports may be as large as the fact table.
    """
    paths = {name: f"{output_dir}/{name}.csv" for name in sorted(registry)}
    writers = {
        name: (
            export_csv if registry[name] in REPORTS.values() else export_csv_of_any_size
        )
        for name in paths
    }
    export_tasks = [
        partial(writers[name], registry[name](star), path)
        for name, path in paths.items()
    ]
    run_concurrently(star.orders.sparkSession, *export_tasks)
    return paths
