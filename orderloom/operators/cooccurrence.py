"""Exact co-occurrence counts whose cost scales with the observed pairs rather than the size of the catalogue.

Each basket's pairs are generated and partially aggregated within a task before the shuffle. Large baskets are split
into chunks, and the chunk pairs are distributed across tasks. Baskets are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup, materialise_for_size_estimate
from orderloom.operators.sizing import task_count, coalesce_if_tiny
from orderloom.sources.scratch import keep

CHUNK_ITEMS = 512


def top_cooccurring_items(
    basket_items: DataFrame,
    limit: int,
    min_shared: int = 1,
    chunk_size: int = CHUNK_ITEMS,
) -> DataFrame:
    """Return each item's top ``limit`` partners with their ``rank`` by ``shared`` baskets; ties go to the lower ID.

    ``basket_items`` has a ``basket`` and an integer ``item`` column, and is read several times. Duplicate rows count
    once, and pairs that share fewer than ``min_shared`` baskets are excluded.
    """
    encoded_items = basket_items.select("basket", (F.col("item") * 2).alias("code"))
    large_baskets = keep(
        coalesce_if_tiny(encoded_items)
        .groupBy("basket")
        .count()
        .filter(F.col("count") > chunk_size)
    )
    if min_shared > 1 and (
        largest := large_baskets.orderBy(F.desc("count"), "basket").first()
    ):
        encoded_items = _encode_basket_as_flag(encoded_items, largest["basket"])

    pairs = _build_chunk_pairs(
        encoded_items, large_baskets, chunk_size, task_count(basket_items)
    )
    pairs = pairs.select(F.explode("codes").alias("low"), "others").select(
        "low", F.explode("others").alias("high")
    )
    counts = pairs.filter("low < high").groupBy("low", "high").count()
    counts = counts.withColumn("shared", F.expr("count + (low & high & 1)"))
    symmetric_pairs = F.expr(
        "stack(2, shiftright(low, 1), shiftright(high, 1), shiftright(high, 1), shiftright(low, 1))"
    )
    partners = counts.filter(F.col("shared") >= min_shared).select(
        symmetric_pairs.alias("item", "partner"), "shared"
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("shared"), "partner")
    )
    return partners.withColumn("rank", rank).filter(F.col("rank") <= limit)


def _encode_basket_as_flag(encoded_items: DataFrame, basket: object) -> DataFrame:
    """Drop one basket and flag its items in all other baskets by setting the lowest bit of their code.

    A pair shared by two or more baskets still occurs in a remaining one, where its two flags count for the dropped
    basket. This avoids generating the pairs of the largest basket, such as a walk-in account's.
    """
    is_target_basket = F.col("basket") == basket
    flags = (
        coalesce_if_tiny(encoded_items.filter(is_target_basket).select("code"))
        .distinct()
        .withColumn("mark", F.lit(1))
    )
    flagged = lookup(
        encoded_items.filter(~is_target_basket),
        materialise_for_size_estimate(flags),
        "code",
    )
    return flagged.select(
        "basket", (F.col("code") + F.coalesce("mark", F.lit(0))).alias("code")
    )


def _build_chunk_pairs(
    encoded_items: DataFrame,
    large_baskets: DataFrame,
    chunk_size: int,
    num_partitions: int,
) -> DataFrame:
    """Return every pair of chunks within each basket, as ``codes`` and ``others``. Most baskets have one chunk."""
    num_chunks = F.coalesce(F.ceil(F.col("count") / chunk_size).cast("int"), F.lit(1))
    with_chunk_counts = lookup(
        encoded_items, large_baskets, "basket", spread_by=["code"]
    ).withColumn("chunks", num_chunks)
    by_chunk = with_chunk_counts.groupBy(
        "basket", "chunks", F.pmod(F.hash("code"), "chunks").alias("own")
    )
    chunk_ids = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    left = by_chunk.agg(F.collect_set("code").alias("codes")).withColumn(
        "other", chunk_ids
    )
    right = left.selectExpr("basket", "other AS own", "own AS other", "codes AS others")
    # Chunks are small but expensive to process, so fix the partition count to stop AQE coalescing them by size.
    join_keys = ["basket", "own", "other"]
    return left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("shuffle_hash"), join_keys
    )
