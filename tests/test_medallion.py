from dataclasses import astuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.medallion import gold, quarantine, queries, silver
from orderloom.medallion.export import EXPORTS, export_lake
from orderloom.medallion.job import summarise_published_datasets, run_lake
from orderloom.medallion.lake import Lake
from orderloom.sources.files import MissingDatasetError
from orderloom.sources.tables import StarSchema
from tests.support import (
    dimensions,
    connect_duckdb,
    event,
    make_df,
    add_sequence_numbers,
    line,
    collect_sorted_rows,
    table,
    write_delivery,
)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def make_events_df(spark, *events):
    return table(spark, "order_events", add_sequence_numbers(events))


def test_silver_accepts_or_rejects_each_order_by_its_first_event(spark, lake):
    events = make_events_df(
        spark,
        event(1, revenue=0.0, status="pending", event_id=None),
        event(1),
        event(2, revenue=-20.0),
        event(2),
        event(3, quantity=0),
        event(4, customer_id="C9"),
        event(5, product_id=None),
        event(6, order_id=""),
        event(6, order_id=""),
        event(7, event_id="E1"),
    )
    customers, products = dimensions(spark)
    counts = silver.publish_silver(
        lake.silver, events.drop("status"), customers.union(customers), products
    )
    assert astuple(counts) == (10, 2, 6, 2, 0)
    assert collect_sorted_rows(
        lake.silver.read(silver.CLEAN_ORDERS), "order_id", "revenue"
    ) == [("O1", 0), ("O7", 50)]
    assert [
        reason
        for _, reason in collect_sorted_rows(
            silver.rejected_events(events, customers, products), "seq", "reason"
        )
    ] == [
        "invalid revenue",
        "invalid quantity",
        "unknown customer",
        "unknown product",
        "missing order id",
        "missing order id",
    ]


def test_rerun_failing_quality_gate_overwrites_silver_and_preserves_gold(
    spark, lake, tmp_path
):
    first_batch = [
        line(1, revenue="100"),
        line(2, customer_id="C2", product_id="P2", quantity=1.9),
        "",
        "{",
    ]
    write_delivery(tmp_path / "bronze", first_batch)
    counts, report = run_lake(spark, lake.root)
    assert astuple(counts) == (2, 2, 0, 0, 1)
    assert (report.refusal, report.marts_checked) == (None, 3)
    assert (report.gold_rows, report.revenue, report.estimated_profit) == (2, 150, 121)
    assert collect_sorted_rows(
        lake.gold.read(gold.FACT),
        "region",
        "category",
        "total_cost",
        "estimated_profit",
    ) == [
        ("Coast", "Tools", 25, 75),
        ("Lakes", "Toys", 4, 46),
    ]
    largest_file = max(
        (tmp_path / "gold" / gold.FACT).rglob("*.parquet"),
        key=lambda path: path.stat().st_size,
    )
    assert pq.read_metadata(largest_file).row_group(0).column(0).compression == "SNAPPY"

    write_delivery(tmp_path / "bronze", [line(3)], customers="C1,Vale,Trade\n")
    assert run_lake(spark, lake.root)[1].refusal == "row_count"
    assert collect_sorted_rows(
        summarise_published_datasets(lake), "from_run", "total_revenue"
    ) == [(1, 150)] * 4 + [(2, 50)]


def test_empty_bronze_publishes_empty_silver_and_no_gold(spark, lake, tmp_path):
    write_delivery(tmp_path / "bronze", [])
    counts, report = run_lake(spark, lake.root)
    assert (counts.raw, report.refusal) == (0, "reconciliation")
    assert collect_sorted_rows(
        summarise_published_datasets(lake), "published", "row_count"
    ) == [(False, None)] * 4 + [(True, 0)]


def test_publish_gold_raises_when_silver_is_missing(spark, lake):
    with pytest.raises(MissingDatasetError):
        gold.publish_gold(lake, *dimensions(spark))


@pytest.mark.parametrize(
    ("orders", "refusal"),
    [
        ([event(1), event(1)], "duplicate_orders"),
        ([event(1, product_id="P9")], "missing_attributes"),
        ([event(1, event_time="soon")], "unreadable_times"),
        ([event(1, event_time=None)], None),
    ],
)
def test_quality_gate_reports_failed_row_check(
    spark, lake, monkeypatch, orders, refusal
):
    star = StarSchema(
        silver.to_silver_schema(make_events_df(spark, *orders)), *dimensions(spark)
    )
    assert gold.check_rows(star).refusal == refusal
    # With unique dimension keys, the join that builds the fact table detects the same failures without check_rows.
    monkeypatch.delattr(gold, "check_rows")
    assert gold.stage_gold(lake.gold.begin(), star).refusal == refusal


def test_gold_marts_are_sorted_by_date_or_descending_revenue(spark):
    orders = [
        event(1, event_time=None),
        event(2),
        event(3, event_time="2026-01-01T00:00:00Z"),
    ]
    orders.append(event(4, customer_id="C2", product_id="P2", revenue=150.01))
    fact = gold.build_gold_fact(
        StarSchema(
            silver.to_silver_schema(make_events_df(spark, *orders)), *dimensions(spark)
        )
    )
    assert [
        [str(row[0]) for row in build_mart(fact).collect()]
        for build_mart in gold.MARTS.values()
    ] == [
        ["2026-01-01", "2026-04-01", "None"],
        ["Toys", "Tools"],
        ["Household", "Trade"],
    ]


def test_export_contains_only_latest_published_version(spark, lake, tmp_path):
    def publish_and_export(*orders):
        silver.publish_silver(
            lake.silver, make_events_df(spark, *orders), *dimensions(spark)
        )
        gold.publish_gold(lake, *dimensions(spark))
        return export_lake(lake, f"file:{tmp_path}/out")

    def read_order_ids(path):
        return pq.read_table(tmp_path / "out" / path)["order_id"].to_pylist()

    assert publish_and_export(event(1)) == publish_and_export(event(2)) == list(EXPORTS)
    assert export_lake(lake, f"file:{tmp_path}/out") == []
    assert publish_and_export(event(3, event_time="soon")) == [
        "silver/clean_orders.parquet"
    ]
    assert (
        read_order_ids("silver/clean_orders.parquet"),
        read_order_ids("gold/fct_sales.parquet"),
    ) == (["O3"], ["O2"])


def test_reconciliation_detects_one_cent_mart_discrepancy(spark, lake, monkeypatch):
    def build_mart_with_extra_cent(fact):
        return gold.daily_sales(fact).withColumn(
            "total_revenue", F.expr("total_revenue + 0.01")
        )

    monkeypatch.setitem(gold.MARTS, "mart_daily_sales", build_mart_with_extra_cent)
    report = gold.stage_gold(
        lake.gold.begin(),
        StarSchema(
            silver.to_silver_schema(make_events_df(spark, event(1))), *dimensions(spark)
        ),
    )
    assert (report.first_failure, report.unreconciled_marts) == (
        "reconciliation",
        ("mart_daily_sales",),
    )


def test_quarantine_reprocessing_is_idempotent(spark, lake):
    customers, products = dimensions(spark)
    events = make_events_df(
        spark,
        event(1),
        event(2, customer_id="C3"),
        event(3, product_id="P9"),
        event(4, customer_id="C3", quantity=0),
    )
    lake.silver.publish(
        quarantine.HELD, quarantine.held_orders(events, customers, products)
    )
    for _ in range(2):
        with lake.silver.begin() as txn:
            quarantine.reprocess(
                txn,
                make_df(spark, "customer_id string", [("C1",), ("C3",), ("C3",)]),
                products,
            )
        assert collect_sorted_rows(
            lake.silver.read(quarantine.RELEASED), "order_id"
        ) == [("O2",)]
        assert collect_sorted_rows(lake.silver.read(quarantine.HELD), "order_id") == [
            ("O3",)
        ]


def test_manifest_skips_empty_and_hidden_files(lake, tmp_path):
    nested_dir = tmp_path / "bronze" / "a" / "b"
    nested_dir.mkdir(parents=True)
    for name, text in {
        "data.txt": "12345",
        "empty.txt": "",
        "_marker": "x",
        ".hidden": "x",
    }.items():
        (nested_dir / name).write_text(text)
    assert collect_sorted_rows(lake.publish_manifest("bronze")) == [
        (f"file:{nested_dir}/data.txt", 5)
    ]


def test_manifest_byte_totals_match_source_batches(spark, odd_dir):
    expected = connect_duckdb(odd_dir).sql(
        "SELECT batch_no, sum(strlen(line) + 1) FROM event_lines GROUP BY 1 ORDER BY 1"
    )
    assert (
        collect_sorted_rows(
            queries.bronze_manifest(spark, odd_dir), "batch_no", "total_bytes"
        )
        == expected.fetchall()
    )
