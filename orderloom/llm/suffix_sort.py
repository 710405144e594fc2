"""Merge sort one shard's suffixes, comparing them using polynomial prefix hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MODULUS = 2**31 - 1


class SuffixArray(NamedTuple):
    """Each suffix's sorted rank and, per rank, the longest common prefix (LCP) length with the previous rank."""

    ranks: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return a class id per suffix. Within a bucket, ids match exactly when the first ``length`` bytes match."""
        return np.cumsum(self.common < length)[self.ranks]


class PrefixHashes:
    """Compares suffixes, stored as rows of a byte matrix, in time logarithmic in their length."""

    def __init__(self, suffixes: np.ndarray, base: int, modulus: int):
        self._suffixes = suffixes
        self._width = suffixes.shape[1]
        self._hashes = np.zeros((len(suffixes), self._width + 1), np.uint32)
        prefix_hash = np.zeros(len(suffixes), np.int64)
        for column in range(self._width):
            prefix_hash = (prefix_hash * base + suffixes[:, column]) % modulus
            self._hashes[:, column + 1] = prefix_hash

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of each pair's longest prefix with matching hashes, using binary search."""
        hashes = self._hashes.ravel()
        length = np.zeros(len(left), np.int64)
        left = left * (self._width + 1)
        right = right * (self._width + 1)
        for step in _descending_powers_of_two(self._width):
            probe = np.minimum(length + step, self._width)
            length = np.where(
                hashes[left + probe] == hashes[right + probe], probe, length
            )
        return length

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        compare_pos = np.minimum(self.common_extension(left, right), self._width - 1)
        return self._suffixes[left, compare_pos] <= self._suffixes[right, compare_pos]


def sort_suffixes(
    suffixes: np.ndarray, bucket_offsets: np.ndarray, modulus: int = MODULUS
) -> SuffixArray:
    """Sort the rows within each bucket delimited by ``bucket_offsets``.

    The order and LCP length of all adjacent rows are then verified against the raw bytes. If a hash collision has
    corrupted either, the sort is retried with another base, so the result is exact.
    """
    bucket_positions = np.arange(len(suffixes)) - np.repeat(
        bucket_offsets[:-1], np.diff(bucket_offsets)
    )
    successors = np.flatnonzero(bucket_positions)
    rng = np.random.default_rng(0)
    while True:
        hashes = PrefixHashes(suffixes, int(rng.integers(2, modulus)), modulus)
        order = _merge_sort(hashes, bucket_positions)
        left = order[successors - 1]
        right = order[successors]
        hashed_lcp = hashes.common_extension(left, right)
        mismatches = suffixes[left] != suffixes[right]
        actual_lcp = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.shape[1]
        )
        if (
            np.array_equal(hashed_lcp, actual_lcp)
            and hashes.in_order(left, right).all()
        ):
            lcp = np.zeros(len(order), np.int64)
            lcp[successors] = hashed_lcp
            return SuffixArray(np.argsort(order), lcp)


def _merge_sort(hashes: PrefixHashes, places: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort on all buckets at once. ``places`` holds each row's position within its bucket.

    For each suffix in a right run, a binary search finds its insertion point in the left run.
    """
    order, width = np.arange(len(places)), 1
    while (in_right_run := places & width > 0).any():
        right = np.flatnonzero(in_right_run)
        rank_in_run = places[right] % width
        left_end = right - rank_in_run
        insert_pos = left_end - width
        for step in _descending_powers_of_two(width):
            probe = np.minimum(insert_pos + step, left_end)
            insert_pos = np.where(
                hashes.in_order(order[probe - 1], order[right]), probe, insert_pos
            )
        # The running maximum keeps the result a permutation even if a hash collision gives a wrong insertion point.
        from_right = np.zeros(len(order), bool)
        from_right[np.maximum.accumulate(insert_pos) + rank_in_run] = True
        order[from_right], order[~from_right] = (
            order[in_right_run],
            order[~in_right_run],
        )
        width *= 2
    return order


def _descending_powers_of_two(limit: int) -> list[int]:
    return [1 << power for power in reversed(range(limit.bit_length()))]
