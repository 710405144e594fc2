"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) over UTF-8 bytes, stored as Spark tables.

Bytes need no tokeniser or vocabulary, so one model serves every language. Each n-gram is packed into a little-endian
integer, with a sentinel bit above its bytes to encode the length. Shifting right by eight bits drops its first byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    BlockReader,
    TextBuffer,
    concat_ranges,
    batch_slices,
    split_batches_by_bytes,
)
from orderloom.operators.joins import lookup
from orderloom.parallel import run_concurrently
from orderloom.sources.scratch import ScratchSpace, keep

# Start- and end-of-text markers. These bytes never occur in valid UTF-8.
START, END = b"\xff", b"\xfe"
# Discounts for counts of 1, 2 and 3 or more, used when the counts of counts give no valid estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_NGRAM_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class KneserNeyModel:
    """One table per n-gram order, starting at 1.

    Each row holds a ``context``, its n-grams' discounted probabilities (``shares``) and its ``backoff`` weight.
    """

    levels: list[DataFrame]

    @property
    def order(self) -> int:
        return len(self.levels)

    @classmethod
    def train(cls, trusted_docs: DataFrame, order: int = 5) -> KneserNeyModel:
        """Train on the n-grams in ``text``, ignoring null and empty texts. An empty corpus gives a uniform model."""
        if not 2 <= order <= 7:
            raise ValueError("order must be from 2 to 7")
        with ScratchSpace(trusted_docs.sparkSession) as scratch:
            top_order_counts = scratch.keep(
                _count_ngrams(
                    trusted_docs.select("text").filter(F.col("text") != ""), order
                )
            )
            # Lower orders use continuation counts: the number of distinct bytes that precede each n-gram.
            suffixes = (
                top_order_counts.select(_explode_suffixes("gram", order))
                .filter("n > 1")
                .distinct()
            )
            continuation_counts = suffixes.groupBy(
                F.col("n") - 1, F.shiftright("ending", 8)
            ).count()
            counts = scratch.keep(
                top_order_counts.select(F.lit(order).alias("n"), "gram", "count").union(
                    continuation_counts
                )
            )
            discount = F.array(
                *map(F.lit, _estimate_discounts_by_order(counts, order))
            )[F.col("n") - 1][F.expr("least(count, 3) - 1")]
            context_counts = counts.groupBy("n", _ngram_context("gram")).agg(
                F.sum("count").alias("total"),
                F.collect_list(
                    F.struct("gram", (F.col("count") - discount).alias("left"))
                ).alias("grams"),
            )
            discounted_counts = F.map_from_entries(F.sort_array("grams"))
            discounted_probs = F.transform_values(
                discounted_counts, lambda _, count: count / F.col("total")
            )
            backoff = F.aggregate(
                F.map_values("shares"), F.lit(1.0), lambda acc, prob: acc - prob
            )
            contexts = context_counts.select(
                "n", "context", discounted_probs.alias("shares")
            ).withColumn("backoff", backoff)
            level_tasks = [
                partial(keep, contexts.filter(F.col("n") == n).drop("n"))
                for n in range(1, order + 1)
            ]
            return cls(run_concurrently(trusted_docs.sparkSession, *level_tasks))

    def with_log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Add the last byte's ``log_probability`` to rows with a full-length ``gram``, joining each order in turn."""
        scored = ngrams.withColumn("probability", F.lit(1 / 256))
        for n, level in enumerate(self.levels, 1):
            shift_bits = 8 * (self.order - n)
            suffixes = scored.withColumns(
                {"n": F.lit(n), "ending": F.shiftright("gram", shift_bits)}
            )
            # Short contexts are hot keys; the suffixes of the model's longest contexts show the same skew.
            probe = self.levels[-1].select(
                F.shiftright("context", shift_bits).alias("context")
            )
            joined = lookup(
                suffixes.select("*", _ngram_context("ending")),
                level,
                "context",
                probe=probe,
                spread_by=["gram"],
            )
            discounted_prob = F.coalesce(
                F.try_element_at("shares", "ending"), F.lit(0.0)
            )
            probability = discounted_prob + F.coalesce("backoff", F.lit(1.0)) * F.col(
                "probability"
            )
            scored = joined.select(*ngrams.columns, probability.alias("probability"))
        return scored.select(
            *ngrams.columns, F.log("probability").alias("log_probability")
        )


def iter_ngrams(texts: TextBuffer, order: int) -> Iterator[pa.Array]:
    """Yield batches of the n-grams that end at each byte of each text, including its end marker."""
    padded = texts.framed(START * (order - 1), END)
    reader = BlockReader(padded.data)
    is_valid_start = np.ones(len(padded.data), bool)
    is_valid_start[
        concat_ranges(
            padded.offsets[1:] - order + 1, np.full(len(padded.lengths), order - 1)
        )
    ] = False
    for batch_slice in batch_slices(len(is_valid_start), _NGRAM_BATCH_SIZE):
        yield pa.array(
            reader.read(batch_slice, order).view(np.int64)[is_valid_start[batch_slice]]
            | 1 << 8 * order
        )


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            counts = pa.chunked_array(
                iter_ngrams(TextBuffer.of(batch["text"]), order)
            ).value_counts()
            yield pa.record_batch(counts.flatten(), ["gram", "count"])

    return (
        texts.mapInArrow(count_per_batch, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )


def _explode_suffixes(ngram_column: str, order: int) -> Column:
    suffixes = [
        (
            F.lit(n).alias("n"),
            F.shiftright(ngram_column, 8 * (order - n)).alias("ending"),
        )
        for n in range(1, order + 1)
    ]
    return F.inline(F.array(*[F.struct(*suffix) for suffix in suffixes]))


def _ngram_context(ngram_column: str) -> Column:
    sentinel_bit = F.expr("shiftleft(1L, 8 * (n - 1))")
    return (F.col(ngram_column) % sentinel_bit + sentinel_bit).alias("context")


def _estimate_discounts_by_order(counts: DataFrame, order: int) -> list[list[float]]:
    counts_of_counts = {
        (n, count): frequency
        for n, count, frequency in counts.filter("count <= 4")
        .groupBy("n", "count")
        .count()
        .collect()
    }
    return [
        estimate_discounts(
            *(counts_of_counts.get((n, count), 0) for count in range(1, 5))
        )
        for n in range(1, order + 1)
    ]


def estimate_discounts(*counts_of_counts: int) -> list[float]:
    """Estimate one order's three discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    if all(counts_of_counts):
        base = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = [
            count
            - (count + 1) * base * counts_of_counts[count] / counts_of_counts[count - 1]
            for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(FALLBACK_DISCOUNTS)
