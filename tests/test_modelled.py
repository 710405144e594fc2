from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.modelled import build, marts, queries, staging
from orderloom.plans.sales import sales_fact
from orderloom.quality.reconciliation import reconcile
from orderloom.sources.store import TableStore
from orderloom.sources.tables import StarSchema
from tests.support import dimensions, fact, collect_sorted_rows, table

ORDERS = [
    fact(1, "2026-01-01", "100"),
    fact(2, "2026-01-01", "30", "returned"),
    fact(3, "2026-01-01", "50", "cancelled"),
]


def make_star_schema(spark, orders):
    return StarSchema(table(spark, "fact_orders", orders), *dimensions(spark))


def test_failed_staging_test_skips_downstream_models_and_keeps_previous_build(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    assert build.build_models(make_star_schema(spark, ORDERS), store).passed
    assert (
        collect_sorted_rows(store.read(build.TEST_RESULTS), "passed") == [(True,)] * 16
    )
    assert collect_sorted_rows(
        store.read("mart_daily_sales"), "total_revenue", "average_order_value"
    ) == [(180, 60)]
    assert (
        spark.sql(
            "SELECT count(*) FROM stg_orders JOIN stg_customers USING (customer_id)"
        ).first()[0]
        == 3
    )

    failed_build = build.build_models(
        make_star_schema(spark, [fact(4, "2026-01-02", customer="C9")]), store
    )
    assert [name for name, failures in failed_build.failures.items() if failures] == [
        ("stg_orders", "relationships", "customer_id")
    ]
    assert (
        collect_sorted_rows(build.summarise_build(spark, failed_build), "status")
        == [("built",)] * 3 + [("skipped",)] * 4
    )
    assert (
        collect_sorted_rows(store.read(build.TEST_RESULTS), "passed")
        == [(None,)] * 3 + [(False,)] + [(True,)] * 12
    )
    assert store.read(build.FACT).count() == 3

    updated_sales_df = sales_fact(
        staging.stage_exports(make_star_schema(spark, [*ORDERS, fact(4, "2026-01-02")]))
    )
    assert (
        collect_sorted_rows(
            build.reconcile_marts(store.snapshot(), updated_sales_df), "failed"
        )
        == [(True,)] * 3
    )


def test_orphaned_foreign_keys_fail_two_tests_and_skip_three(spark, odd_dir):
    results = collect_sorted_rows(
        queries.modelled_test_results(spark, odd_dir), "passed", "test"
    )
    assert [passed for passed, _ in results] == [None] * 3 + [False] * 2 + [True] * 11
    assert {test for passed, test in results if passed is False} == {"relationships"}


@pytest.mark.parametrize(
    ("tolerance", "failed"),
    [("0", [False, True, True, True]), ("0.01", [False, False, True, True])],
)
def test_reconciliation_passes_only_within_tolerance(spark, tolerance, failed):
    sales_df = sales_fact(staging.stage_exports(make_star_schema(spark, ORDERS)))
    daily_df = marts.daily_sales(sales_df)
    altered_marts = {
        error: daily_df.withColumn(
            "estimated_profit", F.col("estimated_profit") - Decimal(error)
        )
        for error in ("0.00", "0.01", "0.02")
    }
    result_df = reconcile(
        sales_df, altered_marts | {"empty": daily_df.limit(0)}, Decimal(tolerance)
    )
    assert [
        row[1] for row in collect_sorted_rows(result_df, "mart_name", "failed")
    ] == failed
