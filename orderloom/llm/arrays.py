"""NumPy and Arrow helpers for executor-side code: contiguous text buffers, index ranges and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_RANGE_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class TextBuffer:
    """Byte strings in one contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from an Arrow string or binary column, treating nulls as empty strings."""
        array = whole(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def framed(self, prefix: bytes, suffix: bytes) -> TextBuffer:
        """Return a buffer with each string wrapped in ``prefix`` and ``suffix``."""
        return TextBuffer.of(
            pc.binary_join_element_wise(prefix, self.to_arrow(), suffix, b"")
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the string containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


class BlockReader:
    """Reads up to eight bytes from any position in a buffer as a little-endian integer."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._from_each_byte = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read(
        self, positions: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        return self._from_each_byte[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hash(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
        lengths = np.broadcast_to(lengths, starts.shape)
        hashes = np.empty(len(starts), np.uint64)
        for batch in batch_slices(len(starts), _RANGE_BATCH_SIZE):
            block_counts = (lengths[batch] + 7) >> 3
            block_offsets = concat_ranges(0, block_counts) << 3
            remaining = np.repeat(lengths[batch], block_counts) - block_offsets
            block_hashes = mix64(
                self.read(
                    np.repeat(starts[batch], block_counts) + block_offsets, remaining
                )
                + remaining.astype(np.uint64) * GOLDEN_RATIO_64
            )
            hashes[batch] = np.diff(
                np.cumsum(block_hashes)[np.cumsum(block_counts) - 1],
                prepend=np.uint64(0),
            )
        return hashes


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def batch_slices(count: int, batch_size: int) -> Iterator[slice]:
    return (
        slice(start, min(start + batch_size, count))
        for start in range(0, count, batch_size)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of ``starts`` and ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value per group, given zero-based group ids."""
    minimums = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` in each totals at most ``target_bytes`` plus one row."""
    for batch in batches:
        byte_offsets = counts_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(run_offsets(byte_offsets // target_bytes)):
            yield batch.slice(start, end - start)
        release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Python workers outlive their tasks, and NumPy cannot reuse that memory."""
    pa.default_memory_pool().release_unused()
