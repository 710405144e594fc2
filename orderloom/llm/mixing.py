"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are reshuffled for every epoch and concatenated into a stream, which is split into fixed-size
blocks. Slot ``i`` of the mix is assigned to the source whose cumulative weight interval contains the point
``frac((i + 1) * golden ratio)``, and a source's n-th slot gets its n-th block. Any contiguous range of slots therefore
approximates the target proportions. Only ids and sizes are shuffled, and no window partition holds an entire source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.frames import null_safe_join_key
from orderloom.operators.joins import lookup
from orderloom.operators.ranking import with_rank, with_running_totals
from orderloom.session import shuffle_partitions
from orderloom.sources.scratch import keep

_GOLDEN_FRACTION = Decimal("0.618033988749894848")
_BUCKETS_PER_TASK = 8


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialise ``doc_id``, ``source`` and ``size`` (word count, split on ASCII whitespace) for rows with an id.

    Null text has size 0. Duplicate rows are kept as separate records, and other columns are ignored.
    """
    size = (
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
        .cast("long")
        .alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    return keep(
        docs.filter("doc_id IS NOT NULL").select(
            "doc_id", "source", size, _content_hash().alias("content"), row_id
        )
    )


def assign_round_robin_weights(
    doc_sizes: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle``, round-robin in code point order with nulls last."""
    sources = with_rank(
        doc_sizes.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    return sources.select(
        "source",
        F.lit(list(weight_cycle))[(F.col("rank") - 1) % len(weight_cycle)].alias(
            "weight"
        ),
    )


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Allocate ``budget`` times the corpus size by weight, returning ``source``, ``source_size`` and ``target``.

    A target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight.
    Null is treated as its own source. A source without a positive weight gets a target of 0; if a source has multiple
    weights, the largest is used.
    """
    source_sizes = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("key", null_safe_join_key("source"))
    )
    source_weights = weights.groupBy(null_safe_join_key("source").alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = source_sizes.join(source_weights, "key", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.when(weight > 0, size * max_epochs).otherwise(0)
    # Water-filling: sources reach their caps in this order. Assuming that all preceding sources are capped gives a
    # lower bound on the words per unit of weight.
    running_totals = with_running_totals(
        sources,
        [F.try_divide(size, weight), "key"],
        caps=cap,
        weights=weight,
        sizes=size,
    )
    remaining_budget = F.col("sizes_total") * budget - (F.col("caps") - cap)
    words_per_weight = running_totals.agg(
        F.max(
            F.try_divide(
                remaining_budget, F.col("weights_total") - F.col("weights") + weight
            )
        )
    ).first()[0]
    return keep(
        sources.select(
            "key",
            "source",
            size,
            F.least(cap, weight * (words_per_weight or 0.0)).alias("target"),
        )
    )


def schedule_mix(
    doc_sizes: DataFrame, targets: DataFrame, block_words: int = 1024, seed: int = 0
) -> DataFrame:
    """Return the mix as document segments, to be read in ``slot`` and ``offset`` order.

    A segment covers ``words`` words of a document, starting at ``first_word``, in one ``epoch``, and includes the
    columns of :func:`compute_document_sizes`. A source's segments sum to its rounded target, so its last block may be
    partial. The number of slots assigned to a source can differ slightly from its block count: extra slots stay empty,
    and extra blocks are placed after the last slot. The mix is deterministic for a given ``seed``. Input with no rows
    or no words produces an empty result.
    """
    quota = F.round("target").cast("long")
    sources = targets.filter(quota > 0).select(
        "key", "source_size", quota.alias("quota")
    )
    sources = sources.withColumn(
        "blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    sources = keep(with_running_totals(sources, ["key"], through=F.col("blocks")))
    segments = _split_documents_by_block(doc_sizes, sources, block_words, seed).join(
        _assign_slots(sources), ["key", "block"], "left"
    )
    slot = F.coalesce("slot", F.expr("through_total + through - blocks + block")).alias(
        "slot"
    )
    return segments.select(
        *doc_sizes.columns, slot, "offset", "epoch", "first_word", "words"
    )


def count_sampled_words(
    doc_sizes: DataFrame, targets: DataFrame, segments: DataFrame
) -> DataFrame:
    """Count the words sampled from each document across all epochs, as ``taken``.

    The result also includes ``size``, ``source_size``, ``target`` and the document's ``first_slot``.
    """
    sampled_counts = segments.groupBy("row").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
    )
    doc_stats = lookup(
        doc_sizes.withColumn("key", null_safe_join_key("source")),
        targets.drop("source"),
        "key",
        spread_by=["row"],
    )
    doc_stats = doc_stats.join(sampled_counts, "row", "left").fillna(0, ["taken"])
    return doc_stats.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def build_mixed_documents(docs: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each row of ``docs`` once per ``epoch`` that samples it, with its first ``slot`` and the words ``taken``.

    The document that reaches a source's target is truncated there. Existing columns with those three names are
    overwritten. Rows with the same id, source and text are sampled separately, but all take their remaining columns
    from one of the duplicates.
    """
    samples = segments.groupBy("doc_id", "content", "row", "size", "epoch").agg(
        F.min("slot").alias("slot"), F.sum("words").alias("taken")
    )
    keyed_docs = docs.select(
        "doc_id", _content_hash().alias("content"), F.struct("*").alias("doc")
    )
    # Deduplicate on the join key to avoid fan-out: each duplicate would otherwise match the samples of all the others.
    mixed = keyed_docs.dropDuplicates(["doc_id", "content"]).join(
        samples, ["doc_id", "content"]
    )
    truncated_text = F.array_join(
        F.slice(F.split("doc.text", r"(?<=\S)(?=\s)"), 1, F.col("taken").cast("int")),
        "",
    )
    doc = F.col("doc").withField(
        "text",
        F.when(F.col("taken") < F.col("size"), truncated_text).otherwise(
            F.col("doc.text")
        ),
    )
    for name in ("epoch", "slot", "taken"):
        doc = doc.withField(name, F.col(name))
    return mixed.select(doc.alias("doc")).select("doc.*")


def _content_hash() -> Column:
    return F.xxhash64("source", "text")


def _split_documents_by_block(
    doc_sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents into segments at the block boundaries of their source's stream, up to the source's quota."""
    docs = lookup(
        doc_sizes.filter("size > 0").withColumn("key", null_safe_join_key("source")),
        sources,
        "key",
        "inner",
    )
    doc_epochs = docs.withColumn(
        "epoch", F.explode(F.expr("sequence(0, int((quota - 1) div source_size))"))
    )
    doc_epochs = doc_epochs.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id", "epoch", F.lit(seed)), F.lit(2**40)) / 2**40
    )
    doc_offsets = _with_exclusive_running_total(
        doc_epochs,
        ["key", "epoch"],
        ["draw", "doc_id", "content", "row"],
        F.col("size"),
    )
    return (
        doc_offsets.withColumn("start", F.expr("epoch * source_size + before"))
        .filter("start < quota")
        .withColumn("stop", F.expr("least(start + size, quota)"))
        .withColumn(
            "block",
            F.explode(
                F.expr(
                    f"sequence(start div {block_words}, (stop - 1) div {block_words})"
                )
            ),
        )
        .withColumn("offset", F.expr(f"greatest(start - block * {block_words}, 0)"))
        .withColumn("first_word", F.expr(f"block * {block_words} + offset - start"))
        .withColumn(
            "words",
            F.expr(f"least(stop - block * {block_words}, {block_words}) - offset"),
        )
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` to the source whose interval contains its point; ``block`` is its rank within that source.

    Points and intervals are binned into at least as many bins as sources, turning the range join into an equi-join.
    """
    spark = sources.sparkSession
    n_sources, n_slots = sources.agg(
        F.count("*"), F.coalesce(F.sum("blocks"), F.lit(1))
    ).first()
    bin_width = math.ceil(
        n_slots / max(n_sources, _BUCKETS_PER_TASK * shuffle_partitions(spark))
    )
    bins = F.expr(
        f"sequence((through - blocks) div {bin_width}, (through - 1) div {bin_width})"
    )
    fraction = (F.col("id") + 1).cast("decimal(18,0)") * F.lit(_GOLDEN_FRACTION) % 1
    points = spark.range(n_slots).select(
        F.col("id").alias("slot"), (fraction * n_slots).cast("long").alias("point")
    )
    slots = (
        points.withColumn("cell", F.expr(f"point div {bin_width}"))
        .join(sources.withColumn("cell", F.explode(bins)), "cell")
        .filter("through - blocks <= point AND point < through")
        .select("key", "slot", (F.col("slot") / n_slots).alias("progress"))
    )
    return _with_exclusive_running_total(
        slots, ["key"], ["progress"], F.lit(1)
    ).selectExpr("key", "before AS block", "slot")


def _with_exclusive_running_total(
    df: DataFrame, group_cols: list[str], order_cols: list[str], amount: Column
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the preceding rows of each group.

    The first order column must be a fraction. It is bucketed to split each group across window partitions.
    """
    bucket_cols = [*group_cols, "band"]
    df = df.withColumn(
        "band",
        F.floor(
            F.col(order_cols[0])
            * _BUCKETS_PER_TASK
            * shuffle_partitions(df.sparkSession)
        ),
    )
    running_total = F.sum("total").over(Window.partitionBy(*group_cols).orderBy("band"))
    bucket_totals = df.groupBy(*bucket_cols).agg(F.sum(amount).alias("total"))
    bucket_offsets = bucket_totals.select(
        *bucket_cols, (running_total - F.col("total")).alias("before")
    )
    bucket_running_total = F.sum(amount).over(
        Window.partitionBy(*bucket_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(bucket_offsets, bucket_cols).withColumn(
        "before", F.col("before") + bucket_running_total - amount
    )
