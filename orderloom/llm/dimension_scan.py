"""Approximate top-k search over one tile of vectors, pruning most candidates on a subset of their dimensions.

After a random rotation, the squared distance over the first d of D dimensions is about d / D of the full squared
distance. A candidate is pruned once its partial distance significantly exceeds the bound from the query's current k-th
neighbour (Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance
Comparison Operations", SIGMOD 2023). Dimension blocks are stored separately, so a pruned candidate's remaining blocks
are never read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import run_offsets, batch_slices, whole

_BLOCK_DIMENSIONS = 16
_CANDIDATE_BATCH_SIZE = 128
_VALUES_PER_BATCH = 1 << 21
_ROUNDING_TOLERANCE = 1e-5


def to_scaled_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two to avoid overflow without changing cosines."""
    rows = whole(column).flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def l2_normalise(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class VectorBatch:
    """``vec_id`` and ``embedding`` rows, stored both unrotated and as rotated unit vectors in column blocks."""

    def __init__(self, rows: pa.Table, rotation: np.ndarray):
        self.ids = rows["vec_id"].to_numpy()
        self.original = to_scaled_matrix(rows["embedding"], len(rotation))
        self.norms = np.linalg.norm(self.original, axis=1)
        rotated = l2_normalise(self.original) @ rotation
        self.blocks = [
            rotated[:, dims].astype(np.float32)
            for dims in batch_slices(len(rotation), _BLOCK_DIMENSIONS)
        ]

    def distinct_rows(self) -> np.ndarray:
        """Return the row index of the first occurrence of each distinct (id, vector) pair."""
        rows = np.column_stack([self.ids, self.original.view(np.int64)])
        return np.sort(
            np.unique(rows.view(f"V{8 * rows.shape[1]}"), return_index=True)[1]
        )


class TopKSearch:
    """Track each query's top ``k`` neighbours. A higher ``significance`` prunes later and improves recall."""

    def __init__(
        self, queries: VectorBatch, candidates: VectorBatch, k: int, significance: float
    ):
        self._queries = queries
        self._candidates = candidates
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        dims_read = np.cumsum([block.shape[1] for block in queries.blocks])
        self._allowed_shares = np.minimum(
            dims_read / dims_read[-1] * (1 + significance / np.sqrt(dims_read)) ** 2, 1
        )

    def scan(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        """Scan one inverted list's candidates for the queries that probe it. Both arguments are row indices."""
        query_batch_size = max(
            _VALUES_PER_BATCH
            // (_CANDIDATE_BATCH_SIZE * self._queries.original.shape[1]),
            1,
        )
        for candidate_slice in batch_slices(len(candidates), _CANDIDATE_BATCH_SIZE):
            for query_slice in batch_slices(len(queries), query_batch_size):
                self._admit(
                    *self.survivors(queries[query_slice], candidates[candidate_slice])
                )

    def survivors(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query-candidate pairs within the distance bound after every block, excluding self-matches."""
        bounds = 2 - 2 * self.scores[queries, -1] + _ROUNDING_TOLERANCE
        blocks = zip(
            self._queries.blocks, self._candidates.blocks, self._allowed_shares
        )
        query_block, candidate_block, fraction = next(blocks)
        query_block = query_block[queries]
        candidate_block = candidate_block[candidates]
        distances = (
            (query_block**2).sum(axis=1)[:, None]
            + (candidate_block**2).sum(axis=1)
            - 2 * query_block @ candidate_block.T
        )
        rows, columns = np.nonzero(
            distances <= fraction * bounds[:, None] + _ROUNDING_TOLERANCE
        )
        queries = queries[rows]
        candidates = candidates[columns]
        distances = distances[rows, columns]
        bounds = bounds[rows]
        for query_block, candidate_block, fraction in blocks:
            diffs = query_block.take(queries, axis=0) - candidate_block.take(
                candidates, axis=0
            )
            distances = distances + np.einsum("ij,ij->i", diffs, diffs)
            active = np.flatnonzero(distances <= fraction * bounds)
            queries = queries[active]
            candidates = candidates[active]
            distances = distances[active]
            bounds = bounds[active]
        is_not_self = self._queries.ids[queries] != self._candidates.ids[candidates]
        return queries[is_not_self], candidates[is_not_self]

    def _admit(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        dot_products = (
            self._queries.original[queries] * self._candidates.original[candidates]
        ).sum(axis=1)
        cosines = dot_products / (
            self._queries.norms[queries] * self._candidates.norms[candidates]
        )
        unique_queries = np.unique(queries)
        k = self.scores.shape[1]
        query_indices = np.append(queries, np.repeat(unique_queries, k))
        scores = np.append(cosines, self.scores[unique_queries])
        ids = np.append(self._candidates.ids[candidates], self.ids[unique_queries])
        order = np.lexsort([ids, -scores, query_indices])
        top_k = order[run_offsets(query_indices[order])[:-1, None] + np.arange(k)]
        self.scores[unique_queries], self.ids[unique_queries] = (
            scores[top_k],
            ids[top_k],
        )
