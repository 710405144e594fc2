"""Test the silver layer's large-input path, which shuffles only keys and duplicate orders."""

import pytest
from pyspark.sql import functions as F

from orderloom.medallion import silver
from orderloom.medallion.lake import Lake
from orderloom.operators.dedup import first_arrival
from orderloom.operators.joins import flag_known_keys
from orderloom.sources.scratch import ScratchSpace
from tests.support import (
    dimensions,
    event,
    add_sequence_numbers,
    get_query_plan,
    collect_sorted_rows,
    table,
)


@pytest.mark.usefixtures("no_broadcast")
def test_deduplication_groups_only_candidate_duplicates(spark, tmp_path, monkeypatch):
    candidates = [
        event(1),
        event(1, revenue=7.0),
        event(2, quantity=0),
        event(2),
        event(3, order_id=None),
    ]
    candidates += [event(4, order_id="")] * 2
    unique_orders = [
        event(5, customer_id="C9"),
        event(6, customer_id=None),
        event(7, product_id="P9"),
        event(8),
        event(9),
    ]
    events = table(
        spark, "order_events", add_sequence_numbers(candidates + unique_orders)
    )
    dedup_input_counts = []

    def spy_first_arrival(df, *args, **kwargs):
        dedup_input_counts.append(df.count())
        return first_arrival(df, *args, **kwargs)

    monkeypatch.setattr(silver, "first_arrival", spy_first_arrival)
    store, (customers, products) = Lake(spark, str(tmp_path)).silver, dimensions(spark)
    counts = silver.publish_silver(store, events, customers.union(customers), products)
    assert dedup_input_counts == [len(candidates)]
    assert counts == silver.SilverCounts(raw=12, clean=3, rejected=7, duplicates=2)
    assert collect_sorted_rows(
        store.read(silver.CLEAN_ORDERS), "order_id", "revenue"
    ) == [("O1", 50), ("O8", 50), ("O9", 50)]


def test_key_lookup_avoids_shuffle_when_dimension_is_too_large_to_broadcast(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "8k")
    customer_ids = ["C1", "C1", "stranger", None]
    events = table(
        spark,
        "order_events",
        add_sequence_numbers([event(1, customer_id=key) for key in customer_ids]),
    )
    customers = spark.range(5000).select(
        F.concat(F.lit("C"), "id").alias("customer_id")
    )
    with ScratchSpace(spark) as scratch:
        flagged_df = flag_known_keys(events, customers, dimensions(spark)[1], scratch)
        assert "hashpartitioning(customer_id" not in get_query_plan(flagged_df)
        assert [
            is_known
            for _, is_known in collect_sorted_rows(flagged_df, "seq", "known_customer")
        ] == [True, True, False, False]
