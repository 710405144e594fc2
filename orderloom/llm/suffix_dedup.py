"""Remove passages that also occur in an earlier document, using a distributed sparse suffix array.

Every window of ``min_bytes`` bytes selects an anchor position based only on its content (a minimizer), so identical
windows have the same anchor and only the suffixes that start at anchors need sorting:

1. Count the seeds (the bytes starting at each anchor) across the corpus and discard those that occur only once.
2. Shuffle each remaining anchor to its seed's shard with its context: the bytes of the windows that selected it.
   Contexts are deduplicated per slab first. To avoid skew, the windows of a hot seed are sent individually and
   partitioned by window hash.
3. In each shard, sort the suffixes starting at the anchors and the reversed prefixes before them. Two windows are
   equal when the longest common extensions in both directions cover them. The shard responds with the windows that
   occur in an earlier document.
4. Remove those windows from each slab's texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from orderloom.llm.arrays import (
    BlockReader,
    TextBuffer,
    min_by_group,
    lists,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    batch_slices,
)
from orderloom.llm.slabs import (
    Slab,
    Slabs,
    compress,
    lookup_corpus_counts,
    count_duplicate_hashes,
    decompress,
    pack,
    unpack,
)
from orderloom.llm.suffix_sort import sort_suffixes

_RESULT_COLUMNS = {
    "n_bytes": "long",
    "spans": "array<struct<start: long, end: long>>",
    "kept": "binary",
}
_REQUEST_SCHEMA = "slab int, shard int, contexts binary, first_docs binary, places binary, covered binary"
_RESPONSE_SCHEMA = "slab int, shard int, places binary, covered binary, repeated binary"
_WINDOW_BATCH_SIZE = 60_000
_CONTEXT_BATCH_SIZE = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class _ContextLayout:
    """Layout of a context: a row of bytes with the anchor at column ``reach`` and window ``i`` starting at column ``i``.

    The last two bytes store the range of windows in the context. Text bytes outside those windows are zeroed.
    """

    window: int

    @property
    def reach(self) -> int:
        return min(self.window // 2, 254)

    @property
    def seed(self) -> int:
        return self.window - self.reach

    @property
    def width(self) -> int:
        return self.reach + self.window + 2


class _Anchors(NamedTuple):
    """Anchor positions in a slab, each selected by the windows that start in ``[first, end)``."""

    position: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> _Anchors:
        return _Anchors(*(values[indexer] for values in self))


def remove_repeated_passages(
    docs_df: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
    hot_seed_count: int = 50_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Each output row has ``doc_id``, the ``carry`` passthrough columns, ``n_bytes``, the maximal removed ``spans`` as
    ``[start, end)`` byte offsets, and the ``kept`` bytes. Matching uses the original input, so overlapping matches
    count. With ``whole_characters``, spans expand to character boundaries so the remaining text is valid UTF-8.
    ``hot_seed_count`` only affects partitioning, not the result.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Rows with a null id are dropped.
    Rows that share an id each produce a result and are not deduplicated against each other, nor is a text against
    itself. Other columns are ignored, as are ``carry`` columns whose names collide with result columns. Task memory
    scales with the slab size or the longest text. Empty input produces empty output.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    layout = _ContextLayout(min_bytes)
    slabs = Slabs(docs_df, [name for name in carry if name not in _RESULT_COLUMNS])
    seed_counts = count_duplicate_hashes(
        slabs,
        lambda slab: _hash_seeds(
            slab.texts, _select_anchors(slab.texts, layout), layout
        ),
    )
    requests_df = slabs.map_with(
        seed_counts,
        lambda slab, responses: _build_context_requests(
            slab, responses, layout, hot_seed_count
        ),
        _REQUEST_SCHEMA,
    )
    responses_df = requests_df.groupBy("shard").applyInArrow(
        lambda requests: _build_context_responses(requests, layout), _RESPONSE_SCHEMA
    )
    schema = slabs.schema_with_rows(", ".join(map(" ".join, _RESULT_COLUMNS.items())))
    deduplicated_df = slabs.map_with(
        responses_df,
        lambda slab, responses: _remove_repeated_spans(
            slab, responses, layout, whole_characters
        ),
        schema,
    )
    return deduplicated_df.select("row.*", *_RESULT_COLUMNS)


def _select_anchors(texts: TextBuffer, layout: _ContextLayout) -> _Anchors:
    """For each window within a text, select the start of the seed with the smallest hash (leftmost on ties)."""
    n_windows = max(len(texts.data) - layout.window + 1, 0)
    minimizers = [np.empty((2, 0), np.int32)]
    for batch in batch_slices(n_windows, _WINDOW_BATCH_SIZE):
        chunk = texts.data[batch.start : batch.stop + layout.window - 1].astype(
            np.uint32
        )
        hashes = (
            _sliding_reduce(
                chunk, layout.seed, lambda left, right: left * _HASH_MULTIPLIER ^ right
            )
            * _HASH_MULTIPLIER
        )
        keys = hashes & np.uint32(0xFFFF0000) | np.arange(len(hashes), dtype=np.uint32)
        min_keys = _sliding_reduce(keys, layout.reach + 1, np.minimum)
        run_starts = run_offsets(min_keys)[:-1]
        minimizers.append(
            np.array([min_keys[run_starts] & 0xFFFF, run_starts], np.int32)
            + batch.start
        )
    minimizers = np.hstack(minimizers)
    position, first = minimizers[:, run_offsets(minimizers[0])[:-1]]
    end = np.append(first, n_windows)[1:]
    text_indices = texts.owners(position)
    first = np.maximum(first, texts.offsets[text_indices])
    end = np.minimum(end, texts.offsets[text_indices + 1] - layout.window + 1)
    return _Anchors(position, first.astype(np.int32), end.astype(np.int32)).take(
        first < end
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _hash_seeds(
    texts: TextBuffer, anchors: _Anchors, layout: _ContextLayout
) -> np.ndarray:
    return BlockReader(texts.data).hash(anchors.position, layout.seed)


def _build_context_requests(
    slab: Slab, responses: pa.Table, layout: _ContextLayout, hot_seed_count: int
) -> pa.Table:
    """Build per-shard requests with the slab's distinct contexts and the earliest document containing each.

    One request, chosen by slab number, also carries metadata that the shard returns unchanged: the context positions
    in those earliest documents (``places``) and the byte ranges the contexts cover in later ones (``covered``).
    """
    anchors, shards = _find_shared_anchors(slab, responses, layout, hot_seed_count)
    contexts, context_ids = _distinct_contexts(slab.texts, anchors, layout)
    doc_ids = slab.ids[slab.texts.owners(anchors.position)]
    first_doc_ids = min_by_group(context_ids, doc_ids)
    shards = min_by_group(context_ids, shards)
    order = np.argsort(shards, kind="stable")
    requests = slab.parcels(
        shards[order], contexts=contexts[order], first_docs=first_doc_ids[order]
    )

    is_duplicate = doc_ids > first_doc_ids[context_ids]
    positions = np.column_stack(
        [
            anchors.position[~is_duplicate] - layout.reach,
            np.argsort(order)[context_ids[~is_duplicate]],
        ]
    )
    local_spans = np.column_stack(
        _merged(
            slab.texts,
            anchors.first[is_duplicate],
            anchors.end[is_duplicate] - 1 + layout.window,
        )
    )
    offset_mask = np.arange(len(requests) + 1) > slab.number % max(len(requests), 1)
    for name, metadata in {"places": positions, "covered": local_spans}.items():
        requests = requests.append_column(
            name, pack(metadata.astype(np.int32), offset_mask * len(metadata))
        )
    return requests.set_column(
        2, "contexts", compress(requests["contexts"].to_pylist())
    )


def _find_shared_anchors(
    slab: Slab, responses: pa.Table, layout: _ContextLayout, hot_seed_count: int
) -> tuple[_Anchors, np.ndarray]:
    """Return the anchors whose seed repeats, with their shards. Anchors of hot seeds get one entry per window."""
    anchors = _select_anchors(slab.texts, layout)
    hashes = _hash_seeds(slab.texts, anchors, layout)
    counts = lookup_corpus_counts(slab, responses, hashes)
    is_hot = counts > hot_seed_count
    n_entries = np.where(is_hot, anchors.end - anchors.first, counts > 1)
    indices = np.repeat(np.arange(len(n_entries)), n_entries)
    (position, first, end), hashes, is_hot = (
        anchors.take(indices),
        hashes[indices],
        is_hot[indices],
    )
    first += concat_ranges(0, n_entries).astype(np.int32)
    hashes[is_hot] = BlockReader(slab.texts.data).hash(first[is_hot], layout.window)
    return _Anchors(position, first, np.where(is_hot, first + 1, end)), slab.shard_of(
        hashes
    ).astype(np.int64)


def _distinct_contexts(
    texts: TextBuffer, anchors: _Anchors, layout: _ContextLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct contexts and each anchor's context id.

    Contexts are built in batches because periodic text produces many of them.
    """
    context_view = sliding_window_view(
        np.pad(texts.data, (layout.reach, layout.width)), layout.width
    )
    columns = np.arange(layout.width, dtype=np.int32)
    contexts = [np.empty((0, layout.width), np.uint8)]
    context_ids = np.empty(len(anchors.position), np.int32)
    for batch in batch_slices(len(context_ids), _CONTEXT_BATCH_SIZE):
        position, first, end = anchors.take(batch)
        windows = np.column_stack([first, end]) - position[:, None] + layout.reach
        rows = context_view[position] * (
            (columns >= windows[:, :1]) & (columns < windows[:, 1:] - 1 + layout.window)
        )
        rows[:, -2:] = windows
        distinct, context_ids[batch] = _distinct_rows(rows)
        context_ids[batch] += sum(map(len, contexts))
        contexts.append(distinct)
    distinct, id_map = _distinct_rows(np.vstack(contexts))
    return distinct, id_map[context_ids]


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pack(rows, np.arange(len(rows) + 1)).dictionary_encode()
    return (
        TextBuffer.of(encoded.dictionary).data.reshape(-1, rows.shape[1]),
        encoded.indices.to_numpy(),
    )


def _build_context_responses(requests: pa.Table, layout: _ContextLayout) -> pa.Table:
    """For each context in a shard, return the range from its first to its last window found in an earlier document."""
    data, offsets = unpack(decompress(requests["contexts"]), np.uint8)
    requested_contexts = data.reshape(-1, layout.width)
    doc_ids = unpack(requests["first_docs"], np.int64)[0]
    contexts, context_ids = _distinct_rows(requested_contexts)
    first_doc_ids = min_by_group(context_ids, doc_ids)
    repeated = _find_repeated_windows(contexts, first_doc_ids, layout)[context_ids]
    is_duplicate = doc_ids > first_doc_ids[context_ids]
    repeated[is_duplicate] = requested_contexts[is_duplicate, -2:]
    metadata = requests.drop_columns(["contexts", "first_docs"])
    return metadata.append_column("repeated", pack(repeated, offsets // layout.width))


def _find_repeated_windows(
    contexts: np.ndarray, doc_ids: np.ndarray, layout: _ContextLayout
) -> np.ndarray:
    _, seed_ids = _distinct_rows(contexts[:, layout.reach : layout.window])
    candidates = np.flatnonzero(np.bincount(seed_ids)[seed_ids] > 1)
    candidates = candidates[np.argsort(seed_ids[candidates])]
    rows = contexts[candidates]
    doc_ids = doc_ids[candidates]
    bucket_offsets = run_offsets(seed_ids[candidates])
    forward = sort_suffixes(rows[:, layout.reach : -2], bucket_offsets)
    backward = sort_suffixes(rows[:, layout.reach - 1 :: -1], bucket_offsets)

    repeated, (first, end) = (
        np.zeros((len(contexts), 2), np.uint8),
        rows[:, -2:].T.copy(),
    )
    for window in range(layout.reach + 1):
        active = np.flatnonzero((first <= window) & (window < end))
        window_keys = forward.classes(layout.seed + window) * (
            len(rows) + 1
        ) + backward.classes(layout.reach - window)
        _, group_ids = np.unique(window_keys[active], return_inverse=True)
        duplicates = candidates[
            active[
                doc_ids[active] > min_by_group(group_ids, doc_ids[active])[group_ids]
            ]
        ]
        repeated[duplicates[repeated[duplicates, 1] == 0], 0] = window
        repeated[duplicates, 1] = window + 1
    return repeated


def _remove_repeated_spans(
    slab: Slab, responses: pa.Table, layout: _ContextLayout, whole_characters: bool
) -> pa.Table:
    texts = slab.texts
    positions, local_spans = (
        unpack(responses[name], np.int32)[0].reshape(-1, 2)
        for name in ("places", "covered")
    )
    windows = unpack(responses["repeated"], np.uint8)[0].reshape(-1, 2)[positions[:, 1]]
    # All windows in a context overlap, so the first and last repeated windows cover those in between.
    shard_spans = (positions[:, :1] + windows + [0, layout.window - 1])[
        windows[:, 1] > 0
    ]
    starts, ends = _merged(texts, *np.vstack([shard_spans, local_spans]).T)
    if whole_characters:
        is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
        is_continuation[texts.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
        starts, ends = _merged(texts, starts, ends)

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    span_offsets = np.searchsorted(starts, texts.offsets)
    kept_texts = TextBuffer(
        texts.data[keep_mask],
        texts.offsets - counts_to_offsets(ends - starts)[span_offsets],
    )
    text_starts = texts.offsets[texts.owners(starts)]
    spans = lists(
        pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        ),
        span_offsets,
    )
    return pa.table(
        {
            "row": slab.rows,
            "n_bytes": texts.lengths,
            "spans": spans,
            "kept": kept_texts.to_arrow(),
        }
    )


def _merged(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each text."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
        np.diff(texts.owners(starts)) > 0
    )
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]
