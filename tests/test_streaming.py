import json
import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.medallion.silver import CLEAN_ORDERS
from orderloom.schemas import CUSTOMER_FEED, ORDER_EVENTS
from orderloom.session import build_stateful_session
from orderloom.sources.store import TableStore, Transaction
from orderloom.streaming import loads, reports
from orderloom.streaming.backfill import stream_table
from orderloom.warehouse import daily_report
from orderloom.warehouse.dimensions import CUSTOMERS
from orderloom.warehouse.load import open_warehouse
from tests.support import (
    make_arrow_table,
    dimensions,
    event,
    add_sequence_numbers,
    line,
    collect_sorted_rows,
    write_delivery,
)

EVENTS = add_sequence_numbers(
    [
        event(1),
        event(2, quantity=0),
        event(3, order_id="O4", status="returned", event_time="2026-05-01T10:00:00Z"),
        event(5, order_id=None),
        event(2),
        event(4),
        event(6, event_time="2025-12-31T23:00:00-05:00"),
        event(3, order_id="O4", status="returned"),
    ]
)


def run_once(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, f"{tmp_path}/store")


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Run batches through a streaming job, failing the second batch twice: just before and just after its commit."""
    input_dir = tmp_path / "inbox"
    original_commit = Transaction.commit
    input_dir.mkdir()

    def fail_before_commit(txn):
        raise OSError("lost the cluster")

    def fail_after_commit(txn):
        original_commit(txn)
        fail_before_commit(txn)

    def run_batches(
        job, batches=(EVENTS[:4], EVENTS[4:7], EVENTS[7:]), schema=ORDER_EVENTS
    ):
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(schema, rows), input_dir / f"{batch_id}.parquet"
            )
            for failing_commit in (
                (fail_before_commit, fail_after_commit) if batch_id == 1 else ()
            ):
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="lost the cluster"
                ):
                    patch.setattr(Transaction, "commit", failing_commit)
                    run_once(job(stream_table(spark, str(input_dir), schema)))
            run_once(job(stream_table(spark, str(input_dir), schema)))

    return run_batches


def test_silver_deduplicates_against_previously_rejected_orders(spark, store, feed):
    feed(lambda events_df: loads.load_silver(events_df, *dimensions(spark), store))
    assert collect_sorted_rows(store.read(CLEAN_ORDERS), "order_id", "event_id") == [
        ("O1", "E1"),
        ("O4", "E3"),
        ("O6", "E6"),
    ]
    assert collect_sorted_rows(store.read(loads.BATCH_COUNTS)) == [
        (0, 4, 2, 2, 0),
        (1, 3, 1, 0, 2),
        (2, 1, 0, 0, 1),
    ]


def test_late_events_are_aggregated_by_event_date(spark, store, feed):
    feed(
        lambda events_df: reports.track_daily_sales(
            events_df, *dimensions(spark), store
        )
    )
    daily_rows = collect_sorted_rows(
        store.read(daily_report.TABLE), "order_date", "orders", "net_revenue"
    )
    assert [(day.isoformat(), *metrics) for day, *metrics in daily_rows] == [
        ("2025-12-31", 1, 50),
        ("2026-04-01", 1, 50),
        ("2026-05-01", 1, -50),
    ]


def test_feed_health_counts_rows_exactly_once(spark, store, feed):
    feed(
        lambda events_df: reports.track_feed_health(
            events_df, *dimensions(spark), store
        )
    )
    assert collect_sorted_rows(store.read(reports.FEED_HEALTH)) == [
        ("2026-04-01T10", 8, 1, 1, 0, 0)
    ]


def test_return_arriving_before_sale_is_matched_exactly_once(store, feed):
    feed(lambda events_df: reports.track_returns(events_df, store))
    assert collect_sorted_rows(store.read(reports.RETURN_MATCHES)) == [
        ("O4", 6, 3, reports.RETURN_WINDOW_SECONDS)
    ]


def test_stale_dimension_update_does_not_overwrite_newer_record(spark, store, feed):
    store.publish(CUSTOMERS.table, dimensions(spark)[0])
    newer = (9, None, "C1", None, "Corporate")
    stale = (-4, None, "C1", "Vale", "Trade")
    batches = [
        [newer],
        [stale, (-3, None, "C3", "Vale", "Trade"), (10, None, None, "Vale", "Trade")],
        [stale],
    ]
    feed(
        lambda updates_df: loads.load_dimension(updates_df, CUSTOMERS, store),
        batches,
        CUSTOMER_FEED,
    )
    assert collect_sorted_rows(store.read(CUSTOMERS.table)) == [
        ("C1", None, "Corporate", 9),
        ("C2", "Lakes", "Household", None),
        ("C3", "Vale", "Trade", -3),
    ]


def test_dimension_upsert_writes_only_batch_rows(spark, store, feed):
    store.publish(CUSTOMERS.table, dimensions(spark)[0])
    feed(
        lambda updates_df: loads.load_dimension(updates_df, CUSTOMERS, store),
        [[(1, None, "C1", "Vale", "Trade")]],
        CUSTOMER_FEED,
    )
    assert store.snapshot().written_rows(CUSTOMERS.table) == [2, 1]
    assert collect_sorted_rows(store.read(CUSTOMERS.table), "region") == [
        ("Lakes",),
        ("Vale",),
    ]


def test_warehouse_stream_quarantines_conflicting_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    warehouse = open_warehouse(spark, f"{tmp_path}/warehouse")
    input_dir.mkdir()
    inputs = replace(write_delivery(tmp_path / "in", []), events=str(input_dir))
    batches = [
        [line(1), line(2, quantity=0)],
        [line(3, order_id="O1"), line(4)],
        [line(2), line(4)],
    ]
    for batch_id, json_lines in enumerate(batches):
        (input_dir / f"{batch_id}.jsonl").write_text("\n".join(json_lines))
        run_once(loads.load_warehouse(warehouse, inputs))
    assert collect_sorted_rows(warehouse.read("fact_orders"), "order_id") == [
        ("O1",),
        ("O4",),
    ]
    assert collect_sorted_rows(
        warehouse.read("pipeline_runs"), "run_id", "batch_no", "duplicates"
    ) == [(1, 0, 0), (2, 2, 1)]
    assert [path.rsplit("/", 1)[1] for path in loads.failed_batches(warehouse)] == [
        "1.json"
    ]
    failed_batch = json.loads(Path(loads.failed_batches(warehouse)[0]).read_text())
    assert [file.rsplit("/", 1)[1] for file in failed_batch["files"]] == ["1.jsonl"]


@pytest.mark.parametrize(("max_files", "runs"), [(None, 1), (1, 2)])
def test_files_are_processed_in_arrival_order_regardless_of_batch_size(
    spark, tmp_path, max_files, runs
):
    input_dir = tmp_path / "inbox"
    warehouse = open_warehouse(spark, f"{tmp_path}/warehouse")
    input_dir.mkdir()
    for mtime, (name, revenue) in enumerate({"9.jsonl": 10, "10.jsonl": 99}.items(), 1):
        (input_dir / name).write_text(f"broken {name}\n{line(1, revenue=revenue)}\n")
        os.utime(input_dir / name, (mtime, mtime))
    inputs = replace(write_delivery(tmp_path / "in", []), events=str(input_dir))
    run_once(loads.load_warehouse(warehouse, inputs, max_files))
    assert warehouse.snapshot().row_count("pipeline_runs") == runs
    assert collect_sorted_rows(warehouse.read("fact_orders"), "revenue") == [(10,)]
    rejected = collect_sorted_rows(
        warehouse.read("rejected_events"), "event_id", "payload"
    )
    assert rejected == [("line-1", "broken 10.jsonl"), ("line-1", "broken 9.jsonl")]


def test_stateful_session_inherits_runtime_config(spark, configure):
    configure("fs.example.access.key", "made up for the test")
    session = build_stateful_session(spark, 3)
    assert session.conf.get("fs.example.access.key") == "made up for the test"
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
