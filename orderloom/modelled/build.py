"""Rebuild all models in dependency order. If a data test fails, everything downstream of that model is skipped."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from decimal import Decimal
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.modelled import staging
from orderloom.modelled.marts import MARTS
from orderloom.operators.joins import union_with_label
from orderloom.operators.sizing import coalesce_if_tiny, repartition_if_small
from orderloom.parallel import run_concurrently
from orderloom.plans.sales import sales_fact
from orderloom.quality.data_tests import (
    RESULT_SCHEMA,
    DataTest,
    not_null,
    run_tests,
    unique,
)
from orderloom.quality.reconciliation import fact_totals, reconcile, reconcile_totals
from orderloom.schemas import CUSTOMER_COLUMNS, FACT_COLUMNS, PRODUCT_COLUMNS
from orderloom.sources.csv_files import read_csv, write_csv
from orderloom.sources.scratch import keep
from orderloom.sources.store import Snapshot, TableStore, Transaction
from orderloom.sources.tables import StarSchema, records_to_dataframe

log = logging.getLogger(__name__)

FACT, TEST_RESULTS = "fct_sales", "test_results"
MODEL_NAMES = (*staging.MODEL_NAMES, FACT, *MARTS)
EXPORTS = {
    "fact_orders.csv": FACT_COLUMNS,
    "dim_customer.csv": CUSTOMER_COLUMNS,
    "dim_product.csv": PRODUCT_COLUMNS,
}

FACT_TESTS = (unique(FACT, "order_id"), not_null(FACT, "order_id"))
MART_TEST = DataTest("marts", "reconciliation", "totals")
MONEY_TOLERANCE = Decimal("0.01")
_SUMMARY_SCHEMA = "status string, row_count bigint, total_revenue decimal(38,2)"


@dataclass
class BuildResult:
    """The built models, failure counts of executed tests keyed by (model, test, column), and fact table ``totals``."""

    models: dict[str, DataFrame]
    failures: dict[tuple[str, str, str], int] = field(default_factory=dict)
    totals: dict[str, Any] = field(default_factory=dict)

    @property
    def passed(self) -> bool:
        return not any(self.failures.values())

    def passes(self, tests: tuple[DataTest, ...]) -> bool:
        """Run ``tests``, record their failure counts, and return whether all tests so far have passed."""
        results = run_tests(self.models, tests).collect()
        self.failures.update(
            {
                (row["model"], row["test"], row["column_name"]): row["failures"]
                for row in results
            }
        )
        return self.passed

    def test_results(self) -> list[dict[str, Any]]:
        """Return a result for every declared test. ``failures`` and ``passed`` are None for skipped tests."""
        results = []
        for test in (*staging.TESTS, *FACT_TESTS, MART_TEST):
            failures = self.failures.get(test.name)
            passed = None if failures is None else failures == 0
            results.append(
                dict(
                    zip(("model", "test", "column_name"), test.name),
                    failures=failures,
                    passed=passed,
                )
            )
        return results


def write_exports(star: StarSchema, export_dir: str) -> None:
    """Export a star schema as the three CSV datasets that a build reads."""

    def write_export(df: DataFrame, name: str) -> None:
        write_csv(
            repartition_if_small(df.select(*EXPORTS[name])), f"{export_dir}/{name}"
        )

    run_concurrently(
        star.orders.sparkSession,
        *[partial(write_export, df, name) for df, name in zip(star, EXPORTS)],
    )


def read_exports(spark: SparkSession, export_dir: str) -> StarSchema:
    """Materialise the three CSV datasets as columnar tables, so tests can prune columns instead of rescanning CSV."""

    def load_export(name: str) -> DataFrame:
        return keep(read_csv(spark, f"{export_dir}/{name}", EXPORTS[name]))

    return StarSchema(
        *run_concurrently(spark, *[partial(load_export, name) for name in EXPORTS])
    )


def build_models(exports: StarSchema, store: TableStore) -> BuildResult:
    """Stage the exports, run the data tests, and write the fact table, marts and test results in one commit."""
    staged = staging.stage_exports(exports)
    build = BuildResult(
        {
            name: staging.register_temp_view(name, model)
            for name, model in zip(staging.MODEL_NAMES, staged)
        }
    )
    with store.begin() as txn:
        if build.passes(staging.TESTS):
            observation = Observation()
            build.models[FACT] = txn.replace(
                FACT, sales_fact(staged).observe(observation, *fact_totals())
            )
            build.totals = observation.get
            if build.passes(FACT_TESTS):
                marts = write_marts(txn, build.models[FACT])
                reconciliation_rows = reconcile_totals(
                    build.totals, marts, MONEY_TOLERANCE
                ).collect()
                build.models.update(marts)
                build.failures[MART_TEST.name] = sum(
                    row["failed"] for row in reconciliation_rows
                )
        txn.replace(
            TEST_RESULTS,
            records_to_dataframe(store.spark, build.test_results(), RESULT_SCHEMA),
        )
    for result in build.test_results():
        log.log(
            logging.INFO if result["passed"] else logging.WARNING,
            "data test: %s",
            result,
        )
    return build


def write_marts(txn: Transaction, fact: DataFrame) -> dict[str, DataFrame]:
    write_tasks = [
        partial(txn.replace, name, build_mart(fact))
        for name, build_mart in MARTS.items()
    ]
    return dict(zip(MARTS, run_concurrently(txn.spark, *write_tasks)))


def reconcile_marts(snapshot: Snapshot, fact: DataFrame | None = None) -> DataFrame:
    """Reconcile the stored marts against the stored fact table, or a newer ``fact``, to detect a missed refresh."""
    marts = {name.removeprefix("mart_"): snapshot.read(name) for name in MARTS}
    return reconcile(
        snapshot.read(FACT) if fact is None else fact, marts, MONEY_TOLERANCE
    ).drop("fact")


def summarise_build(spark: SparkSession, build: BuildResult) -> DataFrame:
    """Return each model's status, plus the row count and gross revenue of those that were built."""

    def summarise_model(name: str) -> DataFrame:
        if (model := build.models.get(name)) is None:
            return records_to_dataframe(spark, [{"status": "skipped"}], _SUMMARY_SCHEMA)
        if name == FACT:
            metrics = {
                "row_count": build.totals["total_orders"],
                "total_revenue": build.totals["total_revenue"],
            }
            return records_to_dataframe(
                spark, [{"status": "built", **metrics}], _SUMMARY_SCHEMA
            )
        revenue = next(
            (
                F.sum(column)
                for column in ("revenue", "total_revenue")
                if column in model.columns
            ),
            F.lit(None),
        )
        return coalesce_if_tiny(model).agg(
            F.lit("built").alias("status"),
            F.count("*").alias("row_count"),
            revenue.alias("total_revenue"),
        )

    return union_with_label(
        "model", {name: summarise_model(name) for name in MODEL_NAMES}
    )
