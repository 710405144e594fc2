"""Cells: bounded groups of similar sets, delta-encoded against a shared pivot set."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import batch_slices

_TOKEN_BATCH_SIZE = 4096


class Cell(NamedTuple):
    """A group of sets stored as deltas from a pivot set.

    Member ``members[i]`` adds ``tokens[i]`` to the pivot if ``signs[i]`` is 1, and removes it if the sign is -1.
    ``sizes`` also counts tokens unique to a member. Those are not stored, as they cannot contribute to any overlap.
    """

    pivot: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    members: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[np.ndarray], sizes: np.ndarray) -> Cell:
        """Build a cell whose pivot holds the tokens found in a majority of the sets, which minimises the deltas."""
        set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        tokens = np.concatenate(sets)
        unique_tokens, token_indices, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_majority = 2 * counts > len(sets)
        in_pivot = is_majority[token_indices]
        is_missing = np.ones((len(sets), is_majority.sum()), bool)
        is_missing[
            set_indices[in_pivot], (np.cumsum(is_majority) - 1)[token_indices[in_pivot]]
        ] = False
        pivot, (missing_rows, missing_cols) = unique_tokens[is_majority], np.nonzero(
            is_missing
        )
        tokens = np.append(tokens[~in_pivot], pivot[missing_cols])
        members = np.append(set_indices[~in_pivot], missing_rows)
        signs = np.repeat([1, -1], [len(tokens) - len(missing_cols), len(missing_cols)])
        sort_order = np.argsort(tokens)
        return cls(
            pivot, sizes, tokens[sort_order], members[sort_order], signs[sort_order]
        )

    def changes_in(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``tokens`` minus the pivot's overlap with them."""
        return np.bincount(
            self.members,
            self.signs * _sorted_contains(tokens, self.tokens),
            len(self.sizes),
        ).astype(np.int64)

    def near_pivot(self, threshold: Fraction) -> np.ndarray:
        return meets_jaccard_threshold(
            len(self.pivot) + self.changes_in(self.pivot),
            self.sizes + len(self.pivot),
            threshold,
        )

    def links(self, other: Cell, threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix marking the member pairs across the two cells that meet the Jaccard threshold.

        Only the pivots are intersected directly. This pivot's overlaps with the other cell's members are derived from
        their deltas, then adjusted by each of this cell's member deltas to give the pairwise overlaps.
        """
        pivot_overlaps = _sorted_contains(
            other.pivot, self.pivot
        ).sum() + other.changes_in(self.pivot)
        overlaps = pivot_overlaps + self.changes_in(other.pivot)[:, None]
        shared_delta_tokens = np.unique(
            self.tokens[_sorted_contains(other.tokens, self.tokens)]
        )
        for chunk in batch_slices(len(shared_delta_tokens), _TOKEN_BATCH_SIZE):
            tokens = shared_delta_tokens[chunk]
            overlaps += (
                self._differences(tokens) @ other._differences(tokens).T
            ).astype(np.int64)
        return meets_jaccard_threshold(
            overlaps, self.sizes[:, None] + other.sizes, threshold
        )

    def _differences(self, tokens: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.sizes), len(tokens)), np.float32)
        mask = _sorted_contains(tokens, self.tokens)
        matrix[self.members[mask], np.searchsorted(tokens, self.tokens[mask])] = (
            self.signs[mask]
        )
        return matrix


def meets_jaccard_threshold(
    overlaps: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlaps * threshold.denominator >= (size_sums - overlaps) * threshold.numerator
    )


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of the ``n_nodes`` nodes with the smallest node id in its connected component."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _sorted_contains(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_array, values, "right") > np.searchsorted(
        sorted_array, values
    )
