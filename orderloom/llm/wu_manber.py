"""Multi-pattern search over a byte buffer (Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994)."""

from __future__ import annotations

import numpy as np

from orderloom.llm.arrays import GOLDEN_RATIO_64, BlockReader

_MAX_SPAN = 63
_LANE_BYTES = 512


class PatternSet:
    """Patterns stored as buffer ranges. Each length class has its own tables so short patterns do not slow the rest."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._data = data
        self._starts = starts
        self._lengths = lengths
        length_classes = np.frexp(np.minimum(lengths, _MAX_SPAN))[1]
        reader = BlockReader(data)
        ids_by_class = [
            np.flatnonzero(length_classes == length_class)
            for length_class in np.unique(length_classes)
        ]
        self._tables = [
            ShiftTable(reader, ids, starts[ids], int(lengths[ids].min()))
            for ids in ids_by_class
        ]

    def find(self, data: np.ndarray) -> np.ndarray:
        """Return all matches as a two-row array of start positions and pattern ids."""
        text_reader = BlockReader(data)
        pattern_reader = BlockReader(self._data)
        matches = [np.empty((2, 0), np.int64)]
        for table in self._tables:
            positions = table.stops(text_reader, len(data))
            cursors, bucket_ends = table.buckets(text_reader, positions)
            while (is_active := cursors < bucket_ends).any():
                positions = positions[is_active]
                cursors = cursors[is_active]
                bucket_ends = bucket_ends[is_active]
                matches.append(
                    self._confirmed(
                        text_reader,
                        len(data),
                        pattern_reader,
                        positions,
                        table.patterns[cursors],
                    )
                )
                cursors = cursors + 1
        return np.hstack(matches)

    def _confirmed(
        self,
        text_reader: BlockReader,
        text_size: int,
        pattern_reader: BlockReader,
        positions: np.ndarray,
        pattern_ids: np.ndarray,
    ) -> np.ndarray:
        """Verify candidate matches against their patterns, comparing eight bytes at a time."""
        starts = self._starts[pattern_ids]
        lengths = self._lengths[pattern_ids]
        is_match = positions + lengths <= text_size
        pending, offset = np.flatnonzero(is_match), 0
        while len(pending):
            remaining = lengths[pending] - offset
            blocks_equal = text_reader.read(
                positions[pending] + offset, remaining
            ) == pattern_reader.read(starts[pending] + offset, remaining)
            is_match[pending] = blocks_equal
            pending = pending[blocks_equal & (remaining > 8)]
            offset = offset + 8
        return np.array([positions[is_match], pattern_ids[is_match]])


class ShiftTable:
    """Shift and hash tables built from the first ``_span`` bytes of each pattern in a group.

    The hash of the search window's last block determines how far the window can shift without missing a match.
    When the shift is zero, the hashes of the window's last and first blocks select a bucket of candidate patterns.
    """

    def __init__(
        self,
        reader: BlockReader,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        min_length: int,
    ):
        self._span = min(min_length, _MAX_SPAN)
        self._block = min((self._span + 1) // 2, 8)
        self._last = self._span - self._block
        self._bits = int(
            np.clip((4 * len(pattern_ids) * self._span).bit_length(), 12, 25)
        )
        self._shifts = np.full(1 << self._bits, self._last + 1, np.uint8)
        for offset in range(self._last + 1):
            self._shifts[self._hash(reader, starts + offset)] = self._last - offset
        keys = self._bucket_keys(reader, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self.patterns = pattern_ids[order]

    def stops(self, text_reader: BlockReader, text_size: int) -> np.ndarray:
        """Return candidate positions, where the shift is zero. The text is split into lanes to vectorise the scan."""
        n_windows = text_size - self._span + 1
        cursors = np.arange(0, n_windows, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(text_reader, cursors + self._last)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < lane_ends
            cursors = cursors[in_bounds]
            lane_ends = lane_ends[in_bounds]
        return np.concatenate(candidates)

    def buckets(
        self, text_reader: BlockReader, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end indices into :attr:`patterns` of the candidate patterns at each position."""
        keys = self._bucket_keys(text_reader, positions)
        return np.searchsorted(self._keys, keys), np.searchsorted(
            self._keys, keys, "right"
        )

    def _hash(self, reader: BlockReader, positions: np.ndarray) -> np.ndarray:
        return (
            reader.read(positions, self._block) * GOLDEN_RATIO_64 >> 64 - self._bits
        ).view(np.int64)

    def _bucket_keys(self, reader: BlockReader, starts: np.ndarray) -> np.ndarray:
        return self._hash(reader, starts + self._last) << self._bits | self._hash(
            reader, starts
        )
