"""Partition documents into slabs of a few megabytes and run batched lookups against a sharded key space.

Some operators look up a key for nearly every word in the corpus. One Spark row per lookup would be many times the size
of the text. Instead, each slab deduplicates its keys and sends each shard a single packed row (a parcel) with the keys
for that shard. A shard therefore receives a key at most once per slab, however frequent the key is.

Slabs and shards are ordinary Spark groups, and the number of each scales with the text size. They are hash-partitioned
and sorted after the shuffle, so task retries produce the same rows. Spark shuffles the text once and reuses that
shuffle for every pass of a query.

As the shard count grows, each parcel holds fewer keys, until batching has no benefit. The slab size therefore scales
with ``spark.sql.files.maxPartitionBytes``. A Python worker needs about 30 times the slab size in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from orderloom.llm.arrays import (
    TextBuffer,
    lists,
    counts_to_offsets,
    release_memory,
    run_offsets,
    whole,
)
from orderloom.operators.sizing import split_bytes

_MIN_SLAB_BYTES = 4 << 20
_SLABS_PER_SPLIT = 8
_CODEC = "zstd"


@dataclass(frozen=True)
class Slab:
    """A batch of documents sorted by id. ``rows`` holds the non-text columns; ``shards`` is the number of shards."""

    number: int
    shards: int
    rows: pa.StructArray
    texts: TextBuffer

    @property
    def ids(self) -> np.ndarray:
        return self.rows.field("doc_id").to_numpy()

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * np.uint64(self.shards) >> 32

    def parcels(self, shard_ids: np.ndarray, **fields: np.ndarray) -> pa.Table:
        """Return one row per shard, with each field's entries packed as binary. Entries must be sorted by shard."""
        offsets = run_offsets(shard_ids)
        target_shards = shard_ids[offsets[:-1]].astype(np.int32)
        packed = {name: pack(values, offsets) for name, values in fields.items()}
        return pa.table(
            {
                "slab": np.full_like(target_shards, self.number),
                "shard": target_shards,
                **packed,
            }
        )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the entries between consecutive offsets into a binary column. An entry is a number or a row of numbers."""
    entry_bytes = values.itemsize * math.prod(values.shape[1:])
    return TextBuffer(values.ravel().view(np.uint8), offsets * entry_bytes).to_arrow()


def unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of values and the row offsets into that array."""
    packed = TextBuffer.of(column)
    return packed.data.view(dtype), packed.offsets // np.dtype(dtype).itemsize


def compress(values: Iterable[np.ndarray | bytes]) -> pa.Array:
    """Compress each byte string and prefix it with its uncompressed length.

    On text, the compression ratio is about twice that of shuffle compression.
    """
    codec = pa.Codec(_CODEC, 3)
    return pa.array(
        [
            len(value).to_bytes(4) + codec.compress(value, asbytes=True)
            for value in values
        ],
        pa.binary(),
    )


def decompress(column: pa.ChunkedArray) -> pa.Array:
    codec = pa.Codec(_CODEC)
    values = column.to_pylist()
    return pa.array(
        [codec.decompress(v[4:], int.from_bytes(v[:4]), asbytes=True) for v in values],
        pa.binary(),
    )


class Slabs:
    """The ``doc_id``, ``text`` and ``carry`` columns of rows with a non-null id, hash-partitioned into slabs by id.

    Ids with enough duplicate rows to overflow a slab are salted with their input partition id.
    """

    def __init__(
        self,
        docs: DataFrame,
        carry: Sequence[str] = (),
        min_bytes: int = _MIN_SLAB_BYTES,
    ):
        row = F.struct(F.col("doc_id").cast("long").alias("doc_id"), *carry).alias(
            "row"
        )
        docs = docs.filter(F.col("doc_id").isNotNull()).select(
            row, F.col("text").cast("string")
        )
        slab_bytes = max(min_bytes, split_bytes(docs.sparkSession) // _SLABS_PER_SPLIT)
        total_bytes, hot_ids = _measure_size_and_skew(docs, slab_bytes)
        self.count = max(
            total_bytes // slab_bytes,
            2 * docs.sparkSession.sparkContext.defaultParallelism,
        )
        self._row_type = docs.schema["row"].dataType.toNullable()
        salt = F.when(F.col("row.doc_id").isin(hot_ids), F.spark_partition_id())
        docs_with_slab = docs.withColumn(
            "slab", F.pmod(F.xxhash64("row.doc_id", salt), self.count).cast("int")
        )
        schema = StructType.fromDDL("slab int, lengths binary, text binary").add(
            "rows", ArrayType(self._row_type)
        )
        self._parts = docs_with_slab.mapInArrow(_split_batches_by_slab, schema)

    def schema_with_rows(self, columns_ddl: str) -> StructType:
        """Return a result schema with :attr:`Slab.rows` as the first column, ``row``, followed by ``columns_ddl``."""
        return StructType(
            [StructField("row", self._row_type), *StructType.fromDDL(columns_ddl)]
        )

    def map(self, func: Callable[[Slab], pa.Table], schema: str) -> DataFrame:
        n_shards = self.count
        return self._parts.groupBy("slab").applyInArrow(
            lambda parts: func(_assemble_slab(parts, n_shards)), schema
        )

    def map_with(
        self,
        responses: DataFrame,
        func: Callable[[Slab, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Like :meth:`map`, but also pass ``func`` the slab's lookup responses, sorted by shard."""
        n_shards = self.count
        cogrouped = self._parts.groupBy("slab").cogroup(responses.groupBy("slab"))
        return cogrouped.applyInArrow(
            lambda parts, parcels: func(
                _assemble_slab(parts, n_shards), parcels.sort_by("shard")
            ),
            schema,
        )


def _measure_size_and_skew(docs: DataFrame, slab_bytes: int) -> tuple[int, list[int]]:
    """Return the total size in bytes and the duplicated ids whose rows together exceed ``slab_bytes``.

    The number of these hot ids is bounded by the number of slabs.
    """
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8).alias("size")
    stats_by_id = docs.groupBy(F.col("row.doc_id").alias("doc_id")).agg(
        size, F.count("*").alias("rows")
    )
    hot_id = F.when((F.col("size") > slab_bytes) & (F.col("rows") > 1), F.col("doc_id"))
    total_bytes, hot_ids = stats_by_id.agg(
        F.sum("size"), F.collect_list(hot_id)
    ).first()
    return total_bytes or 0, hot_ids


def _split_batches_by_slab(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sort_order = pc.sort_indices(batch["slab"])
        slab_ids = batch["slab"].take(sort_order)
        lengths = pc.binary_length(batch["text"]).fill_null(0).take(sort_order)
        offsets = run_offsets(slab_ids.to_numpy())
        texts = (
            TextBuffer.of(batch["text"].take(sort_order[start:end])).data
            for start, end in pairwise(offsets)
        )
        yield pa.record_batch(
            {
                "slab": slab_ids.take(offsets[:-1]),
                "lengths": pack(lengths.to_numpy().astype(np.int64), offsets),
                "text": compress(texts),
                "rows": lists(batch["row"].take(sort_order), offsets),
            }
        )


def _assemble_slab(parts: pa.Table, n_shards: int) -> Slab:
    rows = whole(parts["rows"]).flatten()
    offsets = counts_to_offsets(unpack(parts["lengths"], np.int64)[0])
    texts = TextBuffer(
        TextBuffer.of(decompress(parts["text"])).data, offsets
    ).to_arrow()
    sort_keys = [("id", "ascending"), ("text", "ascending")]
    sort_order = pc.sort_indices(
        pa.table({"id": rows.field("doc_id"), "text": texts}), sort_keys
    )
    texts = TextBuffer.of(texts.take(sort_order))
    release_memory()
    return Slab(parts["slab"][0].as_py(), n_shards, rows.take(sort_order), texts)


def count_duplicate_hashes(
    slabs: Slabs, hash_func: Callable[[Slab], np.ndarray]
) -> DataFrame:
    """Count hashes across the corpus and return, for each slab, the counts of its hashes that occur more than once.

    A hash is keyed by its shard and its low 32 bits. Collisions can therefore inflate a count, but it is never too low
    and is the same for every slab. Read the responses with :func:`lookup_corpus_counts`.
    """

    def build_requests(slab: Slab) -> pa.Table:
        keys, counts = np.unique(
            _compact_hash_keys(slab, hash_func(slab)), return_counts=True
        )
        return slab.parcels(
            keys >> 32, keys=keys.astype(np.uint32), counts=counts.astype(np.uint32)
        )

    schema = "slab int, shard int, keys binary, counts binary"
    return (
        slabs.map(build_requests, schema)
        .groupBy("shard")
        .applyInArrow(_aggregate_hash_counts, schema)
    )


def _aggregate_hash_counts(parcels: pa.Table) -> pa.Table:
    keys, offsets = unpack(parcels["keys"], np.uint32)
    group_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(group_ids, unpack(parcels["counts"], np.uint32)[0]).astype(
        np.int64
    )[group_ids]
    duplicate_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(duplicate_indices, offsets)
    responses = parcels.select(["slab", "shard"]).append_column(
        "keys", pack(keys[duplicate_indices], offsets)
    )
    return responses.append_column("counts", pack(totals[duplicate_indices], offsets))


def lookup_corpus_counts(
    slab: Slab, responses: pa.Table, hashes: np.ndarray
) -> np.ndarray:
    """Look up the corpus-wide count of each of a slab's hashes in the responses from :func:`count_duplicate_hashes`."""
    low_bits, offsets = unpack(responses["keys"], np.uint32)
    keys = (
        np.repeat(
            responses["shard"].to_numpy().astype(np.uint64) << 32, np.diff(offsets)
        )
        | low_bits
    )
    match_indices = (
        pc.index_in(_compact_hash_keys(slab, hashes), pa.array(keys))
        .fill_null(-1)
        .to_numpy()
    )
    return np.append(unpack(responses["counts"], np.int64)[0], 1)[match_indices]


def _compact_hash_keys(slab: Slab, hashes: np.ndarray) -> np.ndarray:
    return slab.shard_of(hashes) << 32 | hashes & np.uint64(0xFFFFFFFF)
