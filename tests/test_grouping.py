from collections import Counter

from pyspark.sql import functions as F

from orderloom.operators import grouping
from orderloom.quality.profiling import profile_text_columns
from tests.support import get_query_plan, collect_sorted_rows


def test_aggregation_limits_groups_per_partition_and_counts_hot_keys_correctly(
    spark, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 500)
    df = spark.range(6000).select(
        F.when(F.col("id") < 4000, F.col("id"))
        .when(F.col("id") < 5000, -1)
        .alias("key")
    )
    counts = grouping.aggregate_high_cardinality(
        df, ["key"], [F.count("*").alias("count")], 6000
    )
    actual = collect_sorted_rows(counts.withColumn("task", F.spark_partition_id()))
    assert [row[:2] for row in actual] == [
        (None, 1000),
        (-1, 1000),
        *((key, 1) for key in range(4000)),
    ]
    assert max(Counter(partition for _, _, partition in actual).values()) <= 500
    assert not {partition for _, _, partition in actual[:2]} & {
        partition for _, _, partition in actual[2:]
    }


def test_large_profile_scales_partitions_with_input_size_and_is_exact(
    spark, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 300)
    status = (
        F.when(F.col("id") < 600, "open").when(F.col("id") < 900, "").alias("status")
    )
    df = spark.range(1000).select(
        F.col("id").cast("string"), status, F.lit(None).cast("string").alias("unused")
    )
    profile = profile_text_columns(df, df.columns)
    assert (
        f", {max(10, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in get_query_plan(profile)
    )
    assert collect_sorted_rows(profile) == [
        ("id", 0, 0, 1000, "0", 1, 3),
        ("status", 100, 300, 2, "open", 600, 4),
        ("unused", 1000, 0, 0, None, None, None),
    ]
