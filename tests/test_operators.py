import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, permutations

import pytest
from pyspark.sql import functions as F

from orderloom.operators.components import connected_components
from orderloom.operators.cooccurrence import top_cooccurring_items
from orderloom.operators.dedup import (
    find_conflicting_keys,
    first_arrival,
    flag_duplicates,
    keep_last_arrival,
)
from orderloom.operators.joins import full_join, lookup, prefilter_keys
from orderloom.operators.quantiles import exact_quantiles
from orderloom.operators.ranking import with_running_totals
from orderloom.operators.timelines import as_of, fill_gaps
from orderloom.operators.upsert import upsert
from tests.support import make_df, get_query_plan, collect_sorted_rows


@pytest.fixture
def many_tasks(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")


def test_deduplication_keeps_entire_first_or_last_row(spark):
    df = make_df(
        spark,
        "seq bigint, key string, value string",
        [(9, "a", "late"), (2, "a", None), (5, "b", "only")],
    )
    assert collect_sorted_rows(first_arrival(df, "key", copies=F.count("*"))) == [
        ("a", 2, None, 2),
        ("b", 5, "only", 1),
    ]
    assert collect_sorted_rows(keep_last_arrival(df, "key")) == [
        ("a", 9, "late"),
        ("b", 5, "only"),
    ]
    assert "partial_min" in get_query_plan(first_arrival(df, "key"))


def test_flags_duplicates_only_of_earlier_eligible_rows_or_history(spark):
    rows = [(1, "a", 0), (2, "a", 1), (3, "a", 0), (4, "old", 1)]
    rows += [(5, None, 1), (6, None, 1), (7, "b", 0), (8, "b", 0)]
    df = make_df(spark, "seq bigint, key string, claims int", rows)
    history_df = make_df(spark, "key string", [("old",), (None,)])
    flagged_df = flag_duplicates(
        df, find_conflicting_keys(df, "key", F.col("claims") == 1, history_df), "repeat"
    )
    assert collect_sorted_rows(flagged_df, "seq", "repeat") == [
        (seq, seq in (3, 4)) for seq in range(1, 9)
    ]


def test_upsert_replaces_with_nulls_and_keeps_absent_keys(spark):
    target_df = make_df(
        spark,
        "key string, value string",
        [("a", "x"), ("b", None), ("c", "x"), ("d", "x")],
    )
    updates = [
        (1, "a", "y"),
        (2, "a", None),
        (3, "b", None),
        (4, None, "z"),
        (5, "e", None),
        (6, "d", "y"),
        (7, "d", "x"),
    ]
    assert collect_sorted_rows(
        upsert(
            target_df,
            make_df(spark, "seq bigint, key string, value string", updates),
            "key",
        )
    ) == [
        ("a", None, "updated"),
        ("b", None, "unchanged"),
        ("c", "x", "unchanged"),
        ("d", "x", "unchanged"),
        ("e", None, "inserted"),
    ]


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_distributes_skewed_key_across_partitions(
    spark, no_broadcast, many_tasks, hot_key
):
    join_key = (
        F.when(F.col("id") % 3 == 0, F.lit(hot_key))
        .otherwise(F.col("id") % 5_000)
        .alias("key")
    )
    skewed_df = spark.range(90_000, numPartitions=32).select(join_key)
    lookup_df = spark.range(4_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    joined_df = lookup(skewed_df, lookup_df, "key")
    assert "Broadcast" not in get_query_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 90_000 / 6
    )


def test_lookup_broadcasts_only_within_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10000")
    assert "Broadcast" in get_query_plan(
        lookup(spark.range(50_000), spark.range(100), "id")
    )
    assert "Broadcast" not in get_query_plan(
        lookup(spark.range(50_000), spark.range(50_000), "id")
    )


def test_prefilter_with_small_batch_does_not_shuffle_history(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10000")
    result_df = prefilter_keys(spark.range(100_000), spark.range(99_998, 100_005), "id")
    assert "hashpartitioning" not in get_query_plan(result_df)
    assert collect_sorted_rows(result_df) == [(99_998,), (99_999,)]


def test_full_join_with_few_updates_does_not_shuffle_target(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10000")
    target_df = spark.range(5_000).withColumn("old", F.lit(1))
    updates_df = spark.range(4_998, 5_003).withColumn("new", F.lit(2))
    result_df = full_join(target_df, updates_df, "id")
    assert "FullOuter" not in get_query_plan(result_df)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        target_df.join(updates_df, "id", "full")
    )


def test_running_totals_accumulate_across_partitions(spark, many_tasks):
    rng = random.Random(2)
    rows = [(row_id, rng.choice((5, rng.randrange(100)))) for row_id in range(500)]
    order_by = [F.desc("amount"), "id"]
    result_df = with_running_totals(
        make_df(spark, "id bigint, amount bigint", rows),
        order_by,
        rank=F.lit(1),
        sum=F.col("amount"),
    )
    ids, amounts = zip(*sorted(rows, key=lambda row: (-row[1], row[0])))
    expected = list(zip(range(1, 501), ids, accumulate(amounts), [sum(amounts)] * 500))
    assert collect_sorted_rows(result_df, "rank", "id", "sum", "sum_total") == expected


def test_exact_quantiles_match_nearest_rank_values(spark):
    rng = random.Random(3)
    groups = {
        None: [rng.randint(-9_000, 9_000) for _ in range(700)],
        "one": [4],
        "ties": [1] * 50 + [5_000] * 50,
    }
    df = make_df(
        spark,
        "name string, value bigint",
        [(name, value) for name, values in groups.items() for value in values],
    )
    fractions = {
        "low": Fraction(1, 5),
        "middle": Fraction(1, 2),
        "high": Fraction(99, 100),
    }
    result_df = exact_quantiles(
        df.groupBy("name", "value").count(), ["name"], "value", fractions, size="n"
    )
    assert collect_sorted_rows(result_df) == [
        (
            name,
            *[
                sorted(values)[math.ceil(fraction * len(values)) - 1]
                for fraction in fractions.values()
            ],
            len(values),
        )
        for name, values in groups.items()
    ]


def test_gaps_are_filled_with_zero(spark):
    totals_df = make_df(
        spark,
        "name string, step int, amount bigint",
        [(None, 2, 5), (None, 4, 6), ("a", 3, 7)],
    )
    assert collect_sorted_rows(fill_gaps(totals_df, ["name"], "step")) == [
        (None, 2, 5),
        (None, 3, 0),
        (None, 4, 6),
        ("a", 3, 7),
    ]
    padded_df = fill_gaps(totals_df, ["name"], "step", F.lit(1), F.lit(5))
    assert [row[2] for row in collect_sorted_rows(padded_df)] == [
        0,
        5,
        0,
        6,
        0,
        0,
        0,
        7,
        0,
        0,
    ]


def test_as_of_join_applies_version_from_effective_date_even_if_value_is_null(spark):
    totals_df = make_df(
        spark, "key string, day int", [("a", 1), ("a", 2), ("a", 3), ("a", 9), ("b", 5)]
    )
    versions_df = make_df(
        spark,
        "key string, since int, label string",
        [("a", 2, "x"), ("a", 4, None), ("a", 10, "y")],
    )
    result_df = as_of(totals_df, versions_df, "key", "day", "since")
    assert collect_sorted_rows(result_df) == [
        ("a", 1, None),
        ("a", 2, "x"),
        ("a", 3, "x"),
        ("a", 9, None),
        ("b", 5, None),
    ]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(4).sample(range(1_000), 1_000)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(5_000, leaf) for leaf in range(5_001, 5_500)],
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    nodes_by_component = defaultdict(list)
    result_df = connected_components(make_df(spark, "a bigint, b bigint", edges * 2))
    for node, component in collect_sorted_rows(result_df, "node", "component"):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-3, -2, -1],
        list(range(1_000)),
        list(range(5_000, 5_500)),
    ]


@pytest.mark.parametrize(
    ("min_shared", "chunk_items"), [(1, 32), (1, 512), (2, 16), (14, 16)]
)
def test_top_cooccurring_items_match_brute_force_counts(spark, min_shared, chunk_items):
    rng = random.Random(5)
    baskets = [
        range(80),
        range(30, 90),
        *[rng.choices(range(90), k=rng.randrange(1, 9)) for _ in range(2_500)],
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(set(basket), 2)
    )
    expected = [
        (item, rank, partner, pair_counts[item, partner])
        for item in range(90)
        for rank, partner in enumerate(
            sorted(range(90), key=lambda other: (-pair_counts[item, other], other))[:3],
            1,
        )
        if pair_counts[item, partner] >= min_shared
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = make_df(spark, "basket bigint, item bigint", basket_items)
    assert (
        collect_sorted_rows(
            top_cooccurring_items(df, 3, min_shared, chunk_items),
            "item",
            "rank",
            "partner",
            "shared",
        )
        == expected
    )


def test_cooccurrence_skips_pair_generation_for_largest_basket(spark):
    # Generating this basket's 45 billion pairs would take hours.
    large_basket_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    df = large_basket_df.union(
        make_df(spark, "basket bigint, item bigint", [(1, 5), (1, 9), (1, -1)])
    )
    assert collect_sorted_rows(top_cooccurring_items(df, 3, min_shared=2)) == [
        (5, 9, 2, 1),
        (9, 5, 2, 1),
    ]


def test_prefilter_prunes_history_when_broadcast_is_disabled(spark, no_broadcast):
    history_df = spark.range(200_000).selectExpr("concat('E', id) AS event_id")
    batch_df = spark.range(199_000, 202_000).selectExpr("concat('E', id) AS event_id")
    retained_keys = {
        key for (key,) in prefilter_keys(history_df, batch_df, "event_id").collect()
    }
    assert (
        retained_keys >= {f"E{number}" for number in range(199_000, 200_000)}
        and len(retained_keys) < 1_100
    )
