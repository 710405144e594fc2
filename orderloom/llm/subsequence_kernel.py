"""A gap-weighted subsequence kernel (Lodhi et al., 2002) and a support vector machine on its Nystroem features."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    TextBuffer,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    batch_slices,
)

SUBSEQUENCE_BYTES = 3
MAX_SKIPPED = 2
DECAY = 0.6
DEGREE = 3
# The margin of a string with zero similarity to every landmark.
BIAS = -1.25
_STRING_BATCH_SIZE = 2048
_CACHE_BLOCK_ROWS = 128
_NEWTON_STEPS = 12
_MAX_SPAN = SUBSEQUENCE_BYTES + MAX_SKIPPED
_SUBSEQUENCE_OFFSETS = np.array(
    [(0, *rest) for rest in combinations(range(1, _MAX_SPAN), SUBSEQUENCE_BYTES - 1)]
)
# Coarse bounds use only this many low bits of each byte, so their lookup table fits in the CPU cache.
_BOUND_BITS = 6
_BOUND_MASK = (1 << _BOUND_BITS) - 1
# Quantisation steps and maximum string length for the bounds. Longer strings could overflow the 16-bit weight sums.
_BOUND_STEPS, _BOUND_BYTES = 255, 64
# Coarse bounds pack the four group sums into one 64-bit integer.
_COARSE_GROUPS = 4
_FINE_GROUPS = 64
_CACHE_BLOCK_BYTES = 1 << 19


class Landmarks:
    """Evaluates the kernel between input strings and a fixed set of landmark strings.

    Each string is padded with a space at both ends and represented by its subsequences that skip at most
    ``MAX_SKIPPED`` bytes, weighted by ``DECAY`` per skipped byte. The kernel is the cosine similarity of these
    feature vectors, raised to ``DEGREE``.
    """

    def __init__(self, strings: Sequence[bytes]):
        self.strings = list(strings)
        batches = list(_iter_subsequences(to_text_buffer(strings)))
        self._codes = np.unique(
            np.concatenate(
                [np.empty(0, np.int32), *(codes.ravel() for _, codes, _ in batches)]
            )
        )
        self._features = np.zeros((len(self._codes) + 1, len(strings)), np.float32)
        for indices, codes, skipped in batches:
            weights = DECAY**skipped / _feature_norms(codes, skipped)[:, None]
            np.add.at(
                self._features,
                (np.searchsorted(self._codes, codes), indices[:, None]),
                weights,
            )
        nonzero_rows, self._holders = map(
            np.ascontiguousarray, np.nonzero(self._features)
        )
        self._weights, self._counts = self._features[
            nonzero_rows, self._holders
        ], np.count_nonzero(self._features, axis=1)
        self._firsts = counts_to_offsets(self._counts)

    def rows(self, codes: np.ndarray) -> np.ndarray:
        """Return each subsequence's row in the feature matrix, or -1 (a row of zeros) if no landmark contains it."""
        suffix_offsets, rows = self._index
        return rows.take(suffix_offsets.take(codes >> 8) + (codes & 255))

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """Two-level lookup table: subsequence suffix to block offset, then first byte to feature row."""
        suffixes = np.unique(self._codes >> 8)
        suffix_offsets = np.zeros(1 << 8 * (SUBSEQUENCE_BYTES - 1), np.int32)
        suffix_offsets[suffixes] = (1 + np.arange(len(suffixes))) << 8
        rows = np.full((1 + len(suffixes)) << 8, -1, np.int32)
        rows[suffix_offsets[self._codes >> 8] + (self._codes & 255)] = np.arange(
            len(self._codes)
        )
        return suffix_offsets, rows

    def project(self, strings: TextBuffer, coefs: np.ndarray) -> np.ndarray:
        """Multiply the string-by-landmark kernel matrix by ``coefs`` without materialising the full matrix."""
        result = np.empty((len(strings.lengths), *coefs.shape[1:]), np.float32)
        coefs = coefs.astype(np.float32)
        for indices, codes, skipped in _iter_subsequences(strings):
            rows = self.rows(codes)
            by_weight = [
                (DECAY**count, rows.compress(skipped == count, axis=1))
                for count in range(MAX_SKIPPED + 1)
            ]
            norms = _feature_norms(codes, skipped).astype(np.float32)[:, None]
            for batch in batch_slices(len(indices), _CACHE_BLOCK_ROWS):
                products = sum(
                    weight * self._summed(feature_rows[batch])
                    for weight, feature_rows in by_weight
                )
                cosines = kernel = products / norms[batch]
                for _ in range(DEGREE - 1):
                    kernel = kernel * cosines
                result[indices[batch]] = kernel @ coefs
        return result

    def _summed(self, rows: np.ndarray) -> np.ndarray:
        """Sum each string's ``rows`` of the sparse feature matrix, reading only the nonzero entries."""
        matches = np.flatnonzero(rows >= 0)
        matched_rows = rows.take(matches)
        n_landmarks = len(self.strings)
        counts = self._counts.take(matched_rows)
        sums = np.zeros(len(rows) * n_landmarks, np.float32)
        entries = concat_ranges(self._firsts.take(matched_rows), counts)
        flat_indices = np.repeat(
            matches // rows.shape[1] * n_landmarks, counts
        ) + self._holders.take(entries)
        # Weights unpickled in a task have their own copy of the dtype, which makes ``add.at`` many times slower.
        np.add.at(sums, flat_indices, self._weights.take(entries).view(sums.dtype))
        return sums.reshape(len(rows), n_landmarks)

    def scaled(self, coefs: np.ndarray) -> np.ndarray:
        """Scale the features so that their kernels, with the signs of ``coefs``, sum to the :meth:`project` result."""
        return self._features * (np.abs(coefs) ** (1 / DEGREE)).astype(np.float32)

    def merged(self, coefs: np.ndarray, n_groups: int) -> np.ndarray:
        """Return ``n_groups`` feature vectors whose kernels sum to an upper bound on :meth:`project` for ``coefs``.

        Negative terms are dropped, and the rest are merged per group using Minkowski's inequality. The bound is
        tightest when a group's landmarks are similar, so each is greedily assigned to the group where it increases
        the bound least for an average string.
        """
        feature_totals = self._features.sum(axis=1)
        products = np.zeros(n_groups)
        scaled = self.scaled(coefs)
        merged = np.zeros((len(feature_totals), n_groups), np.float32)
        for landmark in np.argsort(-coefs)[: np.count_nonzero(coefs > 0)]:
            rows = np.flatnonzero(scaled[:, landmark])
            combined = (
                _raise_to_degree(merged[rows])
                + _raise_to_degree(scaled[rows, landmark, None])
            ) ** (1 / DEGREE)
            new_products = products + feature_totals[rows] @ (combined - merged[rows])
            group = np.argmin(
                _raise_to_degree(new_products) - _raise_to_degree(products)
            )
            merged[rows, group], products[group] = (
                combined[:, group],
                new_products[group],
            )
        return merged

    def slots(self) -> np.ndarray:
        """Return the index of each landmark subsequence in the coarse bounds table."""
        return _coarse_bound_indices(
            [self._codes >> 8 * i & _BOUND_MASK for i in range(SUBSEQUENCE_BYTES)]
        )

    def nystroem_map(self) -> np.ndarray:
        """Return the inverse square root of the landmark-by-landmark kernel matrix."""
        eigvals, eigvecs = np.linalg.eigh(
            self.project(
                to_text_buffer(self.strings), np.eye(len(self.strings))
            ).astype(float)
        )
        return eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])


class _QuantisedFeatures:
    """Features quantised to one byte, rounded up where their sign is positive and down where it is negative."""

    def __init__(self, features: np.ndarray, signs: np.ndarray):
        # Leave half a step of headroom so that rounding the largest weight cannot overflow a byte.
        steps = np.where(
            features.any(axis=0), features.max(axis=0) / (_BOUND_STEPS - 0.5), 1
        )
        table = np.empty((len(features), MAX_SKIPPED + 1, len(signs)), np.uint8)
        for skipped in range(MAX_SKIPPED + 1):
            table[:, skipped] = np.abs(
                np.ceil(features * (DECAY**skipped * signs / steps).astype(np.float32))
            )
        self._table = table.reshape(len(features) * (MAX_SKIPPED + 1), len(signs))
        self._scales = (signs * steps**DEGREE).astype(np.float32)

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each string's signed kernel sum, before dividing by the string's norm.

        Each column of ``entries`` holds one string's subsequences, indexed by feature row and then by bytes skipped.
        """
        totals = np.empty(entries.shape[1], np.float32)
        for batch in batch_slices(
            len(totals),
            1 + _CACHE_BLOCK_BYTES // (1 + len(entries) * len(self._scales)),
        ):
            sums = self._table.take(entries[:, batch], axis=0).sum(
                axis=0, dtype=np.uint16
            )
            totals[batch] = _raise_to_degree(sums.astype(np.float32)) @ self._scales
        return totals


class _FineBounds:
    """Upper bounds on string projections, computed first from :meth:`Landmarks.merged`, then from every landmark.

    Only the second bound accounts for large terms cancelling between similar positive and negative landmarks.
    """

    def __init__(self, landmarks: Landmarks, coefs: np.ndarray):
        self._landmarks = landmarks
        self._merged = _QuantisedFeatures(
            landmarks.merged(coefs, _FINE_GROUPS), np.ones(_FINE_GROUPS)
        )
        self._signed = _QuantisedFeatures(landmarks.scaled(coefs), np.sign(coefs))

    def may_exceed(self, strings: TextBuffer, threshold: float) -> np.ndarray:
        """Return a mask that is False only for strings whose projection is at most ``threshold``."""
        lengths = strings.lengths
        is_candidate = (lengths > _BOUND_BYTES) | (threshold < 0)
        for indices, codes, skipped in _iter_subsequences(strings):
            entries = (
                self._landmarks.rows(codes.T) * (MAX_SKIPPED + 1)
                + skipped.astype(np.int32)[:, None]
            )
            scaled_threshold = threshold * _min_norms(lengths[indices[:1]]) ** DEGREE
            for features in self._merged, self._signed:
                exceeds = features.totals(entries) > scaled_threshold
                indices = indices[exceeds]
                entries = entries.compress(exceeds, axis=1)
            is_candidate[indices] = True
        return is_candidate


class _CoarseBounds:
    """Looser but much cheaper bounds for ranges of a buffer. Prefix sums avoid recomputing overlapping ranges."""

    def __init__(self, landmarks: Landmarks, coefs: np.ndarray):
        merged = landmarks.merged(coefs, _COARSE_GROUPS)
        step = float(merged.max()) / _BOUND_STEPS or 1.0
        table = np.zeros(
            (1 << _BOUND_BITS * SUBSEQUENCE_BYTES, _COARSE_GROUPS), np.uint16
        )
        np.maximum.at(
            table, landmarks.slots(), np.ceil(merged[:-1] / step).astype(np.uint16)
        )
        self._table = table.view(np.uint64).ravel()
        self._scales = (step / _min_norms(np.arange(1, _BOUND_BYTES + 1))) ** DEGREE

    def of(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        bounds = np.empty(len(starts))
        for batch in batch_slices(len(starts), 2 * _STRING_BATCH_SIZE):
            start = starts[batch].min()
            end = (starts[batch] + lengths[batch]).max()
            low_bits = np.pad(data[start:end] & _BOUND_MASK, (0, _MAX_SPAN)).astype(
                np.int32
            )
            sums = self._sums(low_bits, starts[batch] - start, lengths[batch])
            bounds[batch] = _raise_to_degree(sums) @ np.ones(_COARSE_GROUPS, np.float32)
        return np.where(
            lengths <= _BOUND_BYTES,
            bounds * self._scales.take(lengths - 1, mode="clip"),
            np.inf,
        )

    def _sums(
        self, low_bits: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Sum each range's subsequence weights by group, including subsequences that use the space padding."""
        size = len(low_bits) - _MAX_SPAN
        ends = starts + lengths
        space = ord(" ") & _BOUND_MASK
        head = [
            space,
            *(
                np.where(lengths > i, low_bits.take(starts + i), space)
                for i in range(_MAX_SPAN - 1)
            ),
        ]
        tail = [
            space,
            *(
                np.where(lengths > i, low_bits.take(ends - 1 - i), space)
                for i in range(_MAX_SPAN - 1)
            ),
        ]
        sums = np.zeros((len(starts), _COARSE_GROUPS), np.float32)
        prefix_sums = np.zeros(size + 1, np.uint64)
        for skipped, last_offset in enumerate(range(SUBSEQUENCE_BYTES - 1, _MAX_SPAN)):
            interior_weights = np.zeros(size, np.uint64)
            packed = np.zeros(len(starts), np.uint64)
            for offsets in _SUBSEQUENCE_OFFSETS[
                _SUBSEQUENCE_OFFSETS[:, -1] == last_offset
            ].tolist():
                interior_weights += self._table.take(
                    _coarse_bound_indices([low_bits[i : i + size] for i in offsets])
                )
                packed += self._table.take(
                    _coarse_bound_indices([head[i] for i in offsets])
                )
                packed += self._table.take(
                    _coarse_bound_indices([tail[last_offset - i] for i in offsets])
                )
            # The prefix sums wrap around on overflow, but their differences remain exact.
            np.cumsum(interior_weights, out=prefix_sums[1:])
            packed += prefix_sums.take(
                np.maximum(ends - last_offset, starts)
            ) - prefix_sums.take(starts)
            sums += packed.view(np.uint16).reshape(sums.shape) * np.float32(
                DECAY**skipped
            )
        return sums


@dataclass(frozen=True)
class KernelMachine:
    landmarks: Landmarks
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        landmarks: Landmarks,
        strings: Sequence[bytes],
        labels: np.ndarray,
        costs: np.ndarray,
    ) -> KernelMachine:
        """Minimise the L2-regularised squared hinge loss, weighted by ``costs``, using damped Newton steps."""
        nystroem = landmarks.nystroem_map()
        features, weights = landmarks.project(
            to_text_buffer(strings), nystroem
        ), np.zeros(nystroem.shape[1], np.float32)

        def hinge_losses(candidate: np.ndarray) -> np.ndarray:
            return np.maximum(1 - labels * (features @ candidate + BIAS), 0)

        for _ in range(_NEWTON_STEPS):
            support = hinge_losses(weights) > 0
            weighted = features[support].T * costs[support].astype(np.float32)
            hessian = weighted @ features[support] + np.eye(len(weights))
            newton_weights = np.linalg.solve(
                hessian, weighted @ (labels[support] - BIAS)
            )
            candidates = [
                (weights + (newton_weights - weights) / 2**i).astype(np.float32)
                for i in range(6)
            ]
            weights = min(
                candidates, key=lambda w: costs @ hinge_losses(w) ** 2 + w @ w
            )
        return cls(landmarks, nystroem @ weights)

    def margins(self, strings: TextBuffer) -> np.ndarray:
        return self.landmarks.project(strings, self.coefficients) + BIAS

    def above(
        self, strings: TextBuffer, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and margins of all strings with a margin above ``threshold``.

        Upper bounds prune most other strings before scoring, without affecting the result.
        """
        return self.ranges_above(
            strings.data, strings.offsets[:-1], strings.lengths, threshold
        )

    def ranges_above(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`above`, for buffer ranges sorted by position.

        Ranges may overlap. Only the few that pass the coarse bound are copied.
        """
        coarse, fine = self._bounds
        indices = np.flatnonzero(coarse.of(data, starts, lengths) + BIAS > threshold)
        strings = TextBuffer(
            data[concat_ranges(starts[indices], lengths[indices])],
            counts_to_offsets(lengths[indices]),
        )
        encoded = strings.to_arrow().dictionary_encode()
        is_candidate = fine.may_exceed(
            TextBuffer.of(encoded.dictionary), threshold - BIAS
        )
        margins = np.full(len(is_candidate), -np.inf, np.float32)
        margins[is_candidate] = self.margins(
            TextBuffer.of(encoded.dictionary.filter(is_candidate))
        )
        margins = margins[encoded.indices.to_numpy()]
        return indices[margins > threshold], margins[margins > threshold]

    @cached_property
    def _bounds(self) -> tuple[_CoarseBounds, _FineBounds]:
        return _CoarseBounds(self.landmarks, self.coefficients), _FineBounds(
            self.landmarks, self.coefficients
        )


def to_text_buffer(strings: Sequence[bytes]) -> TextBuffer:
    return TextBuffer.of(pa.array(strings, pa.binary()))


def _coarse_bound_indices(low_bits: Sequence[np.ndarray | int]) -> np.ndarray:
    """Pack the low bits of subsequences, given per byte position, into indices of the coarse bounds table."""
    indices, *rest = low_bits
    for i, bits in enumerate(rest, 1):
        indices = indices | bits << _BOUND_BITS * i
    return indices


def _raise_to_degree(products: np.ndarray) -> np.ndarray:
    return math.prod([products] * (DEGREE - 1), start=products)


def _min_norms(lengths: np.ndarray) -> np.ndarray:
    """Return the minimum feature norm for each string length, attained when all subsequences are distinct."""
    skipped = _SUBSEQUENCE_OFFSETS[:, -1] + 1 - SUBSEQUENCE_BYTES
    return np.sqrt(
        np.maximum(lengths[:, None] + 2 - _SUBSEQUENCE_OFFSETS[:, -1], 0)
        @ DECAY ** (2 * skipped)
    )


def _iter_subsequences(
    strings: TextBuffer,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the subsequences of equal-length strings in batches.

    Each batch holds the string indices, a row of subsequence codes per string, and the bytes skipped per column.
    """
    strings = strings.framed(b" ", b" ")
    lengths = strings.lengths
    for length in np.unique(lengths):
        positions = (np.arange(length)[:, None, None] + _SUBSEQUENCE_OFFSETS).reshape(
            -1, SUBSEQUENCE_BYTES
        )
        positions = positions[positions[:, -1] < length]
        indices = np.flatnonzero(lengths == length)
        for batch in batch_slices(len(indices), _STRING_BATCH_SIZE):
            rows = strings.data[
                strings.offsets[indices[batch], None] + np.arange(length)
            ].astype(np.int32)
            codes = sum(
                rows[:, column] << 8 * i for i, column in enumerate(positions.T)
            )
            yield indices[batch], codes, positions[:, -1] - positions[
                :, 0
            ] + 1 - SUBSEQUENCE_BYTES


def _feature_norms(codes: np.ndarray, skipped: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each string's feature vector, after summing the weights of identical subsequences."""
    sorted_keys = np.sort(codes << 4 | skipped.astype(np.int32), axis=1)
    starts = run_offsets(
        (sorted_keys >> 4 | np.arange(len(codes))[:, None] << 32).ravel()
    )[:-1]
    sums = np.add.reduceat(
        (DECAY ** np.arange(MAX_SKIPPED + 1))[sorted_keys.ravel() & 15], starts
    )
    return np.sqrt(np.bincount(starts // codes.shape[1], sums**2))
