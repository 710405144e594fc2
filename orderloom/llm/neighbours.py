"""Approximate nearest neighbours by cosine similarity, using inverted lists (IVF) and an adaptive dimension scan.

Centroids are fitted on a bounded sample, and each vector is assigned to its nearest centroid's list. A brute-force
search for a few sampled vectors calibrates how many lists a query must probe. The lists are then concatenated and split
into equal-sized shards, so a skewed list spans many shards. Each query is routed once to every shard containing a list
that it probes. A shard with many queries is replicated into tiles, each of which handles a subset of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    lists,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    batch_slices,
    whole,
)
from orderloom.llm.dimension_scan import (
    TopKSearch,
    VectorBatch,
    to_scaled_matrix,
    l2_normalise,
)
from orderloom.llm.frames import hash_sample
from orderloom.operators.joins import lookup
from orderloom.operators.sizing import task_count
from orderloom.sources.scratch import ScratchSpace, keep

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"
_ROW_BATCH_SIZE = 2048
_SAMPLE_ROWS_PER_LIST = 16
_CALIBRATION_QUERIES = 256
_KMEANS_STEPS = 8


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    target_recall: float = 0.98,
    sample_rows: int = 30_000,
    tile_rows: int = 8192,
    significance: float = 2.1,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, ties are
    broken by the smaller id, and all candidates are returned if there are fewer than ``k``. At most ``sample_rows``
    vectors are collected to fit the centroids. A tile holds up to about ``tile_rows`` vectors and as many queries.

    A row is skipped if its id is null, or if its vector is null, zero, not of the most common length, or contains a
    null or non-finite value. Duplicate candidates are returned once, and queries that share an id get the top ``k``
    distinct matches across all of them. The result is empty if there are no candidates or no queries.
    """
    spark, vectors, queries = (
        vectors.sparkSession,
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
    )
    dimension_counts = vectors.groupBy(F.size("embedding").alias("dimensions")).count()
    if (
        most_common := dimension_counts.orderBy(F.desc("count"), "dimensions").first()
    ) is None:
        return _select_top_k(spark.createDataFrame([], _NEIGHBOURS_SCHEMA), k)
    dimensions, n_vectors = most_common
    vectors, queries = (
        df.filter(F.size("embedding") == dimensions) for df in (vectors, queries)
    )
    sample = hash_sample(vectors, "vec_id", sample_rows).toArrow()
    n_lists = max(min(math.isqrt(n_vectors), len(sample) // _SAMPLE_ROWS_PER_LIST), 1)
    centroids = _fit_centroids(
        l2_normalise(to_scaled_matrix(sample["embedding"], dimensions)), n_lists
    )
    rotation = np.linalg.qr(
        np.random.default_rng(0).standard_normal((dimensions, dimensions))
    )[0]

    with ScratchSpace(spark) as scratch:
        indexed = scratch.keep(_assign_inverted_lists(vectors, centroids))
        list_sizes = dict(indexed.groupBy("list").count().collect())
        offsets = counts_to_offsets(
            np.array([list_sizes.get(list_id, 0) for list_id in range(n_lists)])
        )
        n_probes = _estimate_probe_count(
            indexed, sample[:_CALIBRATION_QUERIES], centroids, k, target_recall
        )
        shard_rows = min(
            tile_rows,
            math.ceil(n_vectors / (2 * spark.sparkContext.defaultParallelism)),
        )
        routed = scratch.keep(
            _route_queries(queries, centroids, offsets, n_probes, k, shard_rows)
        )
        tile_counts = scratch.keep(
            routed.groupBy("shard").agg(
                F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles")
            )
        )

        start, end = (F.lit(offsets.tolist())[F.col("list") + step] for step in (0, 1))
        shard = ((start + F.pmod(F.xxhash64("vec_id"), end - start)) / shard_rows).cast(
            "int"
        )
        tiled_candidates = lookup(
            indexed.withColumn("shard", shard), tile_counts, "shard", "inner"
        )
        tiled_candidates = tiled_candidates.withColumn(
            "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        )
        tiled_queries = lookup(routed, tile_counts, "shard", "inner").withColumn(
            "tile", F.pmod(F.hash("vec_id"), "tiles")
        )
        n_partitions = max(task_count(indexed), task_count(routed))
        tile_cols = ["shard", "tile"]
        tiled_queries, tiled_candidates = (
            df.drop("tiles").repartition(n_partitions, *tile_cols).groupBy(*tile_cols)
            for df in (tiled_queries, tiled_candidates)
        )
        matches = tiled_queries.cogroup(tiled_candidates).applyInArrow(
            lambda query_table, candidate_table: _search(
                query_table, candidate_table, rotation, k, significance
            ),
            _NEIGHBOURS_SCHEMA,
        )
        return keep(_select_top_k(matches.distinct(), k))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    return matches.select("query_id", rank, *matches.columns[1:]).filter(
        F.col("rank") <= k
    )


def _iter_normalised_batches(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for chunk in batch_slices(len(batch), _ROW_BATCH_SIZE):
            yield batch[chunk], l2_normalise(
                to_scaled_matrix(batch["embedding"][chunk], dimensions)
            )


def _fit_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit centroids with spherical k-means. A centroid is left unchanged if its cluster is empty or sums to zero."""
    centroids = sample[:n_centroids].copy()
    for _ in range(_KMEANS_STEPS):
        sums = np.zeros_like(centroids)
        for chunk in batch_slices(len(sample), _ROW_BATCH_SIZE):
            np.add.at(sums, (sample[chunk] @ centroids.T).argmax(axis=1), sample[chunk])
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = l2_normalise(sums[is_nonzero])
    return centroids


def _assign_inverted_lists(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vectors in _iter_normalised_batches(
            batches, centroids.shape[1]
        ):
            yield batch.append_column(
                "list",
                pa.array((unit_vectors @ centroids.T).argmax(axis=1), pa.int32()),
            )

    return vectors.mapInArrow(
        assign_lists, f"{vectors.schema.toNullable().toDDL()}, list int"
    )


def _estimate_probe_count(
    indexed: DataFrame,
    sample_queries: pa.Table,
    centroids: np.ndarray,
    k: int,
    target_recall: float,
) -> int:
    """Return how many of the nearest lists must be probed to reach ``target_recall`` on the sample queries."""
    query_ids = sample_queries["vec_id"].to_numpy()
    query_vectors = l2_normalise(
        to_scaled_matrix(sample_queries["embedding"], centroids.shape[1])
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, unit_vectors in _iter_normalised_batches(
            batches, centroids.shape[1]
        ):
            scores = np.where(
                query_ids[:, None] == batch["vec_id"].to_numpy(),
                -np.inf,
                query_vectors @ unit_vectors.T,
            )
            nearest = np.argpartition(-scores, min(k, len(batch)) - 1, axis=1)[:, :k]
            query_indices, nearest = (
                np.repeat(np.arange(len(query_ids)), nearest.shape[1]),
                nearest.ravel(),
            )
            matches = {name: batch[name].take(nearest) for name in ("vec_id", "list")}
            yield pa.record_batch(
                {
                    "query_id": query_indices,
                    "score": scores[query_indices, nearest],
                    **matches,
                }
            )

    ground_truth = _select_top_k(
        indexed.mapInArrow(
            brute_force_search, "query_id long, score double, vec_id long, list int"
        ),
        k,
    ).toArrow()
    list_ranks = np.argsort(
        np.argsort(-query_vectors @ centroids.T, axis=1, kind="stable"), axis=1
    )
    required_probes = (
        list_ranks[ground_truth["query_id"].to_numpy(), ground_truth["list"].to_numpy()]
        + 1
    )
    return int(np.quantile(required_probes, target_recall, method="higher"))


def _route_queries(
    queries: DataFrame,
    centroids: np.ndarray,
    offsets: np.ndarray,
    n_probes: int,
    k: int,
    shard_rows: int,
) -> DataFrame:
    """Return one row per query and probed shard, with the ``lists`` to probe in that shard.

    A query probes more than ``n_probes`` lists if needed to reach ``k`` candidates other than itself.
    """
    list_sizes = np.diff(offsets)
    first_shards = offsets[:-1] // shard_rows
    n_shards = np.where(
        list_sizes > 0, (offsets[1:] - 1) // shard_rows - first_shards + 1, 0
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vectors in _iter_normalised_batches(
            batches, centroids.shape[1]
        ):
            nearest_lists = np.argsort(
                -unit_vectors @ centroids.T, axis=1, kind="stable"
            )
            needs_candidates = (
                np.cumsum(list_sizes[nearest_lists], axis=1) - list_sizes[nearest_lists]
                <= k
            )
            shard_counts = n_shards[nearest_lists] * (
                (np.arange(len(list_sizes)) < n_probes) | needs_candidates
            )
            for chunk in batch_slices(
                len(batch),
                max(_ROW_BATCH_SIZE * 16 // shard_counts.sum(axis=1).max(), 1),
            ):
                counts = shard_counts[chunk].ravel()
                list_ids = nearest_lists[chunk].ravel()
                query_indices = np.repeat(
                    np.arange(chunk.start, chunk.stop), shard_counts[chunk].sum(axis=1)
                )
                routing_keys = query_indices << 32 | concat_ranges(
                    first_shards[list_ids], counts
                )
                sort_order = np.argsort(routing_keys)
                starts = run_offsets(routing_keys[sort_order])
                query_indices, shard_ids = np.divmod(
                    routing_keys[sort_order[starts[:-1]]], 1 << 32
                )
                routed = batch.take(query_indices).append_column(
                    "shard", pa.array(shard_ids, pa.int32())
                )
                yield routed.append_column(
                    "lists",
                    lists(
                        np.repeat(list_ids, counts)[sort_order].astype(np.int32), starts
                    ),
                )

    return queries.mapInArrow(
        route_batches,
        f"{queries.schema.toNullable().toDDL()}, shard int, lists array<int>",
    )


def _search(
    query_table: pa.Table,
    candidate_table: pa.Table,
    rotation: np.ndarray,
    k: int,
    significance: float,
) -> pa.Table:
    queries = VectorBatch(query_table, rotation)
    probed_lists = whole(query_table["lists"])
    candidate_lists = candidate_table["list"].to_numpy()
    candidates = VectorBatch(candidate_table, rotation)
    search = TopKSearch(queries, candidates, k, significance)
    distinct_indices = candidates.distinct_rows()
    query_indices = probed_lists.value_parent_indices().to_numpy()
    probed_lists = probed_lists.flatten().to_numpy()
    for list_id in np.unique(candidate_lists):
        search.scan(
            query_indices[probed_lists == list_id],
            distinct_indices[candidate_lists[distinct_indices] == list_id],
        )
    rows, cols = np.nonzero(search.scores > -np.inf)
    matches = {"vec_id": search.ids[rows, cols], "score": search.scores[rows, cols]}
    return pa.table({"query_id": queries.ids[rows], **matches})
