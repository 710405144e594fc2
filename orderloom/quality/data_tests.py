"""Declarative column-level data tests for named models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import union_all
from orderloom.operators.sizing import coalesce_if_tiny

RESULT_SCHEMA = (
    "model string, test string, column_name string, failures bigint, passed boolean"
)


@dataclass(frozen=True)
class DataTest:
    model: str
    test: str
    column: str
    parent: str | None = None

    @property
    def name(self) -> tuple[str, str, str]:
        return self.model, self.test, self.column


def not_null(model: str, column: str) -> DataTest:
    """Define a test that counts one failure per row where ``column`` is null."""
    return DataTest(model, "not_null", column)


def unique(model: str, column: str) -> DataTest:
    """Define a test that counts one failure per non-null value that occurs more than once."""
    return DataTest(model, "unique", column)


def relationships(model: str, column: str, parent: str) -> DataTest:
    """Define a referential integrity test.

    Each row whose non-null value is missing from the same column of ``parent`` counts as one failure.
    """
    return DataTest(model, "relationships", column, parent)


def run_tests(models: Mapping[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """Run the tests and return one row per test with its failure count.

    Each tested column is read once. All tests on a key column share its value counts, and a model's remaining columns
    share a single scan.
    """
    keys = {(test.model, test.column) for test in tests if test.test != "not_null"}
    tests_by_scan = defaultdict(list)
    for test in tests:
        tests_by_scan[
            test.model, test.column if (test.model, test.column) in keys else None
        ].append(test)
    results = [
        (
            _run_key_tests(models, model, key, scan_tests)
            if key
            else _run_null_tests(models[model], scan_tests)
        )
        for (model, key), scan_tests in tests_by_scan.items()
    ]
    return union_all(results).withColumn("passed", F.col("failures") == 0)


def _run_null_tests(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    return _aggregate_results(
        df,
        *[
            _result_struct(test, F.count_if(F.col(test.column).isNull()))
            for test in tests
        ],
    )


def _run_key_tests(
    models: Mapping[str, DataFrame], model: str, key: str, tests: Sequence[DataTest]
) -> DataFrame:
    def select_key(model_name: str) -> DataFrame:
        return coalesce_if_tiny(models[model_name].select(F.col(key).alias("value")))

    counts = select_key(model).groupBy("value").count()
    results = []
    is_not_null = F.col("value").isNotNull()
    count = F.col("count")
    for test in tests:
        if test.test == "not_null":
            failures = F.when(~is_not_null, count)
        elif test.test == "unique":
            failures = F.when(is_not_null & (count > 1), 1)
        else:
            match_col = f"in_{test.parent}"
            counts = counts.join(
                select_key(test.parent).distinct().withColumn(match_col, F.lit(True)),
                "value",
                "left",
            )
            failures = F.when(is_not_null & F.col(match_col).isNull(), count)
        results.append(_result_struct(test, F.coalesce(F.sum(failures), F.lit(0))))
    return _aggregate_results(counts, *results)


def _result_struct(test: DataTest, failures: Column) -> Column:
    labels = {"model": test.model, "test": test.test, "column_name": test.column}
    return F.struct(
        *[F.lit(value).alias(name) for name, value in labels.items()],
        failures.alias("failures"),
    )


def _aggregate_results(df: DataFrame, *results: Column) -> DataFrame:
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
