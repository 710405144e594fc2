import csv
import json
from dataclasses import astuple
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from orderloom.sources.tables import StarSchema
from orderloom.sources.text_files import scan_lines
from orderloom.warehouse import daily_report, increments, ledger, queries
from orderloom.warehouse.checks import check_orders
from orderloom.warehouse.export import export_reports
from orderloom.warehouse.load import (
    load_delivery,
    open_warehouse,
    stage_run,
    count_stored_rows,
)
from orderloom.warehouse.validation import classify_lines, parse_lines, get_valid_events
from tests.odd_tables import write_tables
from tests.support import (
    ABSENT,
    dimensions,
    event,
    fact,
    make_df,
    add_sequence_numbers,
    line,
    collect_sorted_rows,
    table,
    write_delivery,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return open_warehouse(spark, f"{tmp_path}/warehouse")


def test_classify_lines_reports_first_validation_failure(spark):
    cases = [
        (line(1, revenue=0), "inserted"),
        (line(1, order_id="O100"), "duplicate"),
        (line(2, revenue=-0.001), "invalid measure or status"),
        (line(2), "duplicate"),
        (line(3, ingested_at=ABSENT), "missing field: ingested_at"),
        (line(3, order_id="", quantity=2.0), "inserted"),
        (line(3, ingested_at=None), "duplicate"),
        (line(4, event_id=None), "missing field: event_id"),
        (line(5, event_id=5), "invalid type: event_id"),
        (line(6, revenue="12.5"), "invalid type: revenue"),
        (line(7, revenue=1e16), "invalid type: revenue"),
        (line(8, revenue=-1, quantity=None), "invalid measure or status"),
        (line(9, quantity=2.7), "invalid type: quantity"),
        (line(10, quantity=True), "invalid type: quantity"),
        (line(11, quantity=0), "invalid measure or status"),
        (line(12, status="Completed"), "invalid measure or status"),
        (line(13, customer_id="c1", product_id=ABSENT), "unknown customer"),
        (line(14, product_id="P9", order_id=ABSENT), "unknown product"),
        (line(15, order_id=None, event_time="soon"), "missing field: order_id"),
        (line(16, event_time="2026-02-30T00:00:00"), "invalid type: event_time"),
        (
            line(17, status=ABSENT)[:-1] + ', "status": {"a": 1, "a": 2}}',
            "invalid type: status",
        ),
        ("", "malformed json"),
    ]
    lines_df = make_df(
        spark, "seq bigint, line string", enumerate(text for text, _ in cases)
    )
    actual = collect_sorted_rows(
        classify_lines(parse_lines(lines_df), *dimensions(spark)),
        "seq",
        "outcome",
        "reason",
    )
    assert [reason or outcome for _, outcome, reason in actual] == [
        expected for _, expected in cases
    ]
    assert all(
        (outcome == "rejected") == (reason is not None) for _, outcome, reason in actual
    )


def test_replayed_delivery_does_not_duplicate_rows(warehouse, tmp_path):
    late_evening_line = line(
        1, event_time="2026-04-01T23:30:00-11:00", revenue=1.005, note="kept"
    )
    delivery = write_delivery(
        tmp_path / "in", [late_evening_line, "", line(1), line(2, quantity=0)]
    )
    assert astuple(load_delivery(warehouse, delivery)) == (1, 4, 1, 1, 2, 1, 2, 0)
    assert astuple(load_delivery(warehouse, delivery)) == (2, 4, 0, 3, 1, 1, 2, 0)

    assert collect_sorted_rows(warehouse.read("fact_orders")) == [
        fact(1, "2026-04-01", "1.01", quantity=2)
    ]
    assert collect_sorted_rows(warehouse.read("raw_events"), "payload") == [
        (late_evening_line,),
        (line(2, quantity=0),),
    ]
    assert collect_sorted_rows(warehouse.read("rejected_events")) == [
        ("E2", "invalid measure or status", line(2, quantity=0)),
        ("line-2", "malformed json", ""),
    ]
    first_run, second_run = collect_sorted_rows(
        warehouse.read("pipeline_runs"), "run_id", "processed_at"
    )
    assert first_run[1] < second_run[1]


def test_order_key_conflict_fails_only_its_own_run(warehouse, tmp_path):
    load_delivery(warehouse, write_delivery(tmp_path / "first", [line(1)]))
    conflicting_delivery = write_delivery(
        tmp_path / "second",
        [line(2), line(3, order_id="O1"), "{"],
        customers="C3,Vale,Trade\n",
    )
    assert (
        load_delivery(warehouse, conflicting_delivery, str(tmp_path)).conflicting_orders
        == 1
    )
    assert json.loads((tmp_path / "run_summary.json").read_text())["status"] == "failed"
    assert warehouse.snapshot().version == 1

    updated_delivery = write_delivery(
        tmp_path / "first", [line(2)], customers="C1,Vale,\n", products="P2,Toys,tbc\n"
    )
    assert astuple(load_delivery(warehouse, updated_delivery)) == (
        2,
        1,
        1,
        0,
        0,
        2,
        2,
        0,
    )
    assert collect_sorted_rows(warehouse.read("dim_customer")) == [
        ("C1", "Vale", None),
        ("C2", "Lakes", "Household"),
    ]
    assert collect_sorted_rows(warehouse.read("dim_product"), "unit_cost") == [
        (None,),
        (Decimal("12.50"),),
    ]


def test_failed_delivery_does_not_affect_later_loads(spark, tmp_path):
    feed_date = date(2026, 1, 1)
    lines = [
        (1, line(1)),
        (2, line(2, order_id="O1")),
        (2, line(3)),
        (3, line(3)),
        (3, "{"),
    ]
    tables = {
        "partner_lines": [(seq, *row) for seq, row in enumerate(lines)],
        "customer_feed": [(1, feed_date, "C1", None, None)],
        "product_feed": [(1, feed_date, "P1", None, None)],
    }
    assert collect_sorted_rows(
        queries.warehouse_failed_run(spark, write_tables(tmp_path, tables))
    ) == [
        (1, "committed", 1, 0, 1, 1, 1),
        (2, "failed", 2, 1, 1, 1, 1),
        (3, "committed", 2, 0, 2, 2, 2),
    ]


def test_rejects_are_written_incrementally_without_overwriting_unrelated_lines(
    warehouse, tmp_path
):
    load_delivery(
        warehouse, write_delivery(tmp_path / "in", ["first", line(1, ingested_at=None)])
    )
    load_delivery(
        warehouse,
        write_delivery(tmp_path / "in", ["second", line(1, quantity=0), "third"]),
    )
    assert warehouse.snapshot().written_rows("rejected_events") == [2, 3]
    expected = [
        ("E1", line(1, quantity=0)),
        ("line-1", "first"),
        ("line-1", "second"),
        ("line-3", "third"),
    ]
    assert (
        collect_sorted_rows(warehouse.read("rejected_events"), "event_id", "payload")
        == expected
    )
    with warehouse.begin() as txn:
        txn.compact("rejected_events")
    assert txn.written_rows("rejected_events") == [4]
    assert (
        collect_sorted_rows(warehouse.read("rejected_events"), "event_id", "payload")
        == expected
    )


def test_uncommitted_run_is_invisible_to_readers_and_later_loads(
    spark, warehouse, tmp_path
):
    delivery = write_delivery(tmp_path / "in", [line(1), line(2, status="lost")])
    stage_run(warehouse.begin(), scan_lines(spark, delivery.events), delivery)
    assert list((tmp_path / "warehouse" / "fact_orders").rglob("*.parquet"))
    assert collect_sorted_rows(count_stored_rows(warehouse.snapshot())) == [(0, 0, 0)]
    load_delivery(warehouse, delivery)
    assert collect_sorted_rows(count_stored_rows(warehouse.snapshot())) == [(1, 2, 1)]


@pytest.fixture
def batch(spark, warehouse):
    """Seed orders O1 and O2 and build a batch: a replay, two corrections to O1, and a new order with a return."""
    warehouse.publish(
        "fact_orders",
        table(spark, "fact_orders", [fact(1, "2026-01-05"), fact(2, "2026-02-05")]),
    )
    events = [
        event(1),
        event(3, order_id="O1", status="cancelled"),
        event(4, order_id="O1", status="returned", customer_id="C2"),
        event(5, event_time="2026-02-05T09:00:00Z"),
        event(6, order_id="O5", status="returned", product_id="P2"),
    ]
    return get_valid_events(
        table(spark, "order_events", add_sequence_numbers(events)), *dimensions(spark)
    )


def test_append_new_events_is_idempotent(warehouse, batch):
    for expected in ([("O5",)], []):
        with warehouse.begin() as txn:
            assert (
                collect_sorted_rows(
                    increments.append_new_events(txn, batch), "order_id"
                )
                == expected
            )
        assert collect_sorted_rows(warehouse.read("fact_orders"), "event_id") == [
            ("E1",),
            ("E2",),
            ("E5",),
        ]
        assert collect_sorted_rows(warehouse.read("order_conflicts"), "event_id") == [
            ("E3",),
            ("E4",),
            ("E6",),
        ]


def test_merge_corrections_is_idempotent(warehouse, batch):
    for expected_actions in (["updated", "kept", "inserted"], ["kept"] * 3):
        with warehouse.begin() as txn:
            assert [
                row[-1]
                for row in collect_sorted_rows(increments.merge_corrections(txn, batch))
            ] == expected_actions
        assert collect_sorted_rows(warehouse.read("fact_orders")) == [
            ("O1", "E4", "C1", "P1", date(2026, 1, 5), "returned", 50, 2),
            fact(2, "2026-02-05"),
            ("O5", "E6", "C1", "P1", date(2026, 2, 5), "returned", 50, 2),
        ]


def test_merges_small_batch_into_fact_table_above_broadcast_threshold(
    spark, configure, warehouse, batch
):
    with warehouse.begin() as txn:
        txn.append(
            "fact_orders",
            table(
                spark,
                "fact_orders",
                [fact(n, "2025-01-01") for n in range(100, 40_100)],
            ),
        )
    configure("spark.sql.autoBroadcastJoinThreshold", "20000")
    merged_df = increments.merge_corrections(warehouse.begin(), batch)
    changed_rows = collect_sorted_rows(
        merged_df.filter("action != 'kept'"),
        "order_id",
        "event_id",
        "order_date",
        "action",
    )
    assert changed_rows == [
        ("O1", "E4", date(2026, 1, 5), "updated"),
        ("O5", "E6", date(2026, 2, 5), "inserted"),
    ]
    assert merged_df.count() == 40_003


def test_merge_rewrites_only_affected_month_partitions(spark, warehouse, batch):
    with warehouse.begin() as txn:
        increments.merge_corrections(txn, batch)
    january_dir, february_dir = txn.folders("fact_orders")
    correction_df = table(
        spark,
        "order_events",
        add_sequence_numbers(
            [event(7, order_id="O2", event_time="2026-01-31T00:00:00Z")]
        ),
    )
    with warehouse.begin() as txn:
        merged_df = increments.merge_corrections(
            txn, get_valid_events(correction_df, *dimensions(spark))
        )
    assert collect_sorted_rows(merged_df, "order_id", "action") == [
        ("O1", "kept"),
        ("O2", "updated"),
        ("O5", "kept"),
    ]
    assert january_dir in txn.folders(
        "fact_orders"
    ) and february_dir not in txn.folders("fact_orders")

    with warehouse.begin() as txn:
        txn.append("fact_orders", table(spark, "fact_orders", [fact(8, "2026-01-09")]))
        increments.merge_corrections(txn, batch)
    assert collect_sorted_rows(warehouse.read("fact_orders"), "event_id") == [
        ("E4",),
        ("E6",),
        ("E7",),
        ("E8",),
    ]


def test_large_month_partition_is_written_by_multiple_tasks(
    spark, configure, warehouse, batch
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20000")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with warehouse.begin() as txn:
        txn.append(
            "fact_orders",
            table(
                spark,
                "fact_orders",
                [fact(n, "2025-01-01") for n in range(100, 40_100)],
            ),
        )
        increments.merge_corrections(txn, batch)
    assert len(list(Path(txn.folders("fact_orders")[0]).glob("*.parquet"))) > 1


def test_ledger_reverses_each_sale_once_when_order_spans_multiple_tasks(
    spark, configure, warehouse
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    warehouse.publish(
        "fact_orders",
        table(spark, "fact_orders", [fact(0, "2026-05-01"), fact(99, "2026-01-01")]),
    )
    statuses = ["returned", "returned", "cancelled", "completed", "completed"] * 8
    events = add_sequence_numbers(
        event(number, order_id="O0", status=status)
        for number, status in enumerate(statuses, 1)
    )
    valid_df = get_valid_events(
        table(spark, "order_events", events), *dimensions(spark)
    )
    ledger_df = ledger.rebuild_revenue_ledger(warehouse.begin(), valid_df)
    expected_entries = [("E0", 10), ("E1", -10), ("E4", 50)]
    expected_entries += [
        (f"E{5 * cycle + offset}", amount)
        for cycle in range(1, 8)
        for offset, amount in ((1, -50), (4, 50))
    ]
    assert collect_sorted_rows(
        ledger_df.filter("order_id = 'O0'"),
        "entry_no",
        "event_id",
        "amount",
        "posted_on",
    ) == [
        (entry_no, *entry, date(2026, 5, 1))
        for entry_no, entry in enumerate(expected_entries, 1)
    ]


def test_late_orders_rewrite_only_affected_month_partitions(spark, warehouse):
    def add_to_report(*orders):
        with warehouse.begin() as txn:
            daily_report.add_orders(txn, table(spark, "fact_orders", orders))
        return warehouse.snapshot().folders(daily_report.TABLE)

    january_dir, february_dir = add_to_report(
        fact(1, "2026-01-05"), fact(2, "2026-02-05"), fact(3, "2026-02-06")
    )
    partition_dirs = add_to_report(
        fact(4, "2026-02-05", "4.00", "returned"), fact(5, "2026-02-07")
    )
    assert january_dir in partition_dirs and february_dir not in partition_dirs
    assert [
        row[1:]
        for row in collect_sorted_rows(
            daily_report.get_latest_restatement(warehouse.snapshot())
        )
    ] == [
        (1, 0, 10, "kept"),
        (2, 1, 6, "restated"),
        (1, 0, 10, "kept"),
        (1, 1, 10, "new"),
    ]


def test_check_orders_counts_violations(spark):
    invalid_rows = [
        fact(1, "2026-01-01", "-0.01"),
        fact(1, "2026-01-01", customer=None),
        (None, *fact(2, "2026-01-01", product="P9")[1:]),
    ]
    report = check_orders(
        StarSchema(table(spark, "fact_orders", invalid_rows), *dimensions(spark))
    )
    assert list(report.violations.values()) == [2, 1, 1, 1, 0]
    empty_table_report = check_orders(
        StarSchema(table(spark, "fact_orders", []), *dimensions(spark))
    )
    assert [
        check for check, passed in empty_table_report.results.items() if not passed
    ] == ["has_rows"] and not empty_table_report.passed


def test_export_writes_sorted_plain_csv_and_overwrites_existing_files(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    categories = ['Screens 27", wide\nflat', None, " Toys "]
    products_df = table(
        spark,
        "dim_product",
        [(f"P{number}", category, None) for number, category in enumerate(categories)],
    )
    revenues = ["5.00", "123456789012345.60", "0.10"]
    facts = [
        fact(number, f"2026-0{3 - number}-01", revenue, product=f"P{number}")
        for number, revenue in enumerate(revenues)
    ]
    (tmp_path / "02_category_performance.csv").write_text("stale\n" * 100)
    export_reports(
        StarSchema(
            table(spark, "fact_orders", facts), dimensions(spark)[0], products_df
        ),
        str(tmp_path),
    )

    def read_csv(filename):
        with open(tmp_path / filename, newline="") as file:
            return list(csv.reader(file))

    assert read_csv("02_category_performance.csv") == [
        ["category", "orders", "net_revenue", "return_rate_pct"],
        ["", "1", "123456789012345.60", "0.00"],
        [categories[0], "1", "5.00", "0.00"],
        [" Toys ", "1", "0.10", "0.00"],
    ]
    assert read_csv("04_monthly_growth.csv")[1] == ["2026-01", "0.10", ""]
