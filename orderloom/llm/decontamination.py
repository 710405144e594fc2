"""Detect benchmark contamination in documents using Wu-Manber search over normalised text.

Both inputs are normalised to lower-case words surrounded by single spaces, so an n-gram is a byte string that only
matches on word boundaries. The corpus is searched map-side and is never shuffled. The benchmark index is sent to
every task, so a large benchmark is split into shards of bounded size, with one pass over the corpus per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    ASCII_LOWER,
    BlockReader,
    TextBuffer,
    lists,
    concat_ranges,
    run_offsets,
    split_batches_by_bytes,
    whole,
)
from orderloom.llm.wu_manber import PatternSet
from orderloom.operators.joins import union_all

_SPACE = ord(" ")
_NORMALISATION_TABLE = np.where(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)], ASCII_LOWER, _SPACE
).astype(np.uint8)
_HITS_SCHEMA = (
    "doc_id long, row long, n_words long, hit_words array<long>, items array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Search ``docs`` for every n-gram of ``window_words`` words in ``benchmark`` (item_id, text).

    Returns ``doc_id``, ``n_words``, ``hit_words`` (zero-based indices of the words covered by a match),
    ``items`` (ids of the matching benchmark items, as sorted strings) and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item shorter than
    ``window_words`` forms a single window. Null texts have no words, in either input. Item ids are deduplicated, and
    a null item id becomes an empty string. Every row of ``docs`` gets a result regardless of its id; other columns
    are ignored. Long texts are never truncated. An empty benchmark produces no matches.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, F.col("text").cast("string"))
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / shard_bytes
    )
    shards = (
        items.filter(F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard).toArrow()
        for shard in range(n_shards)
    )
    docs = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("row"),
        F.col("text").cast("string"),
    )
    shard_hits = [
        docs.mapInArrow(_BenchmarkWindowIndex(shard, window_words).search, _HITS_SCHEMA)
        for shard in shards
    ]
    hits = shard_hits[0] if n_shards == 1 else _merged(union_all(shard_hits), n_shards)
    return hits.drop("row").withColumn("contaminated", F.size("hit_words") > 0)


def _merged(hits: DataFrame, n_shards: int) -> DataFrame:
    array_unions = [
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
        for name in hits.columns[-2:]
    ]
    merged = hits.groupBy("doc_id", "row", "n_words").agg(
        *array_unions, (F.count("*") / n_shards).cast("int").alias("copies")
    )
    return merged.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


class _NormalisedTexts:
    """Normalised texts, each terminated by a sentinel byte that is invalid in UTF-8 so matches cannot span texts."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        padded = TextBuffer.of(column).framed(b" ", b" \xff")
        data = _NORMALISATION_TABLE[padded.data]
        is_space = data == _SPACE
        extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
        self.data = np.delete(data, extra_spaces)
        self.spaces = np.flatnonzero(self.data == _SPACE)
        self.first_spaces = np.searchsorted(
            self.spaces, padded.offsets - np.searchsorted(extra_spaces, padded.offsets)
        )
        self.counts = np.diff(self.first_spaces) - 1


class _BenchmarkWindowIndex:
    """Inverted index from distinct word windows (n-grams) to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window_words: int):
        items = items.sort_by("item_id")
        texts = _NormalisedTexts(items["text"])
        item_ids = whole(items["item_id"]).dictionary_encode()
        window_counts = np.maximum(texts.counts - window_words + 1, texts.counts > 0)
        start_words = concat_ranges(texts.first_spaces[:-1], window_counts)
        window_sizes = np.repeat(texts.counts.clip(max=window_words), window_counts)
        starts = texts.spaces[start_words]
        lengths = texts.spaces[start_words + window_sizes] + 1 - starts
        hashes = BlockReader(texts.data).hash(starts, lengths)
        order = np.argsort(hashes)
        self._holders = np.repeat(item_ids.indices.to_numpy(), window_counts)[order]
        self._offsets = run_offsets(hashes[order])
        unique_indices = order[self._offsets[:-1]]
        self._patterns = PatternSet(
            texts.data, starts[unique_indices], lengths[unique_indices]
        )
        self._sizes = window_sizes[unique_indices]
        self._ids = item_ids.dictionary

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            texts = _NormalisedTexts(batch["text"])
            positions, window_ids = self._patterns.find(texts.data)
            start_words = np.searchsorted(texts.spaces, positions)
            hit_indices = np.unique(concat_ranges(start_words, self._sizes[window_ids]))
            offsets = np.searchsorted(hit_indices, texts.first_spaces)
            hit_words = lists(
                hit_indices - np.repeat(texts.first_spaces[:-1], np.diff(offsets)),
                offsets,
            )
            items = self._items(
                np.searchsorted(texts.first_spaces, start_words, "right") - 1,
                window_ids,
                len(batch),
            )
            result = {"n_words": texts.counts, "hit_words": hit_words, "items": items}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "row": batch["row"], **result}
            )

    def _items(
        self, doc_indices: np.ndarray, window_ids: np.ndarray, n_docs: int
    ) -> pa.Array:
        doc_indices, window_ids = np.divmod(
            np.unique(doc_indices << 32 | window_ids), 1 << 32
        )
        item_counts = self._offsets[window_ids + 1] - self._offsets[window_ids]
        packed_pairs = (
            np.repeat(doc_indices, item_counts) << 32
            | self._holders[concat_ranges(self._offsets[window_ids], item_counts)]
        )
        doc_indices, items = np.divmod(np.unique(packed_pairs), 1 << 32)
        return lists(
            self._ids.take(items), np.searchsorted(doc_indices, np.arange(n_docs + 1))
        )
