"""An exact Jaccard self-join on word shingles that uses relations between sets to prune comparisons.

It follows Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (VLDB 2017).

1. Prefix filtering: each set is sorted by corpus frequency, rarest shingle first. Similar sets then share a shingle in
   a short prefix, so sets with no shared prefix shingle are pruned. Identical sets are deduplicated.
2. Sets with the same leading shingle are partitioned into bounded cells, each stored as a pivot set plus differences.
3. Index-level skipping: the cells' prefixes form an inverted index, in blocks by set size and position. A block is
   skipped if even its best position leaves too few shingles for the required overlap.
4. Answer-level skipping: for each candidate cell pair, a set's overlaps are derived from those of its pivot. Cells
   close to the same pivot form a cluster (``clan``) and are linked by the triangle inequality without being compared.

Document pairs are never materialised as rows: each cell pair yields link counts and a spanning forest.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.arrays import (
    ASCII_LOWER,
    BlockReader,
    TextBuffer,
    min_by_group,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_true_runs,
)
from orderloom.llm.set_cells import Cell, local_connected_components
from orderloom.llm.slabs import (
    Slab,
    Slabs,
    lookup_corpus_counts,
    count_duplicate_hashes,
)
from orderloom.operators.components import connected_components
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import ScratchSpace, keep

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_CELL_BYTES = 8 << 20
_POSITIONS_PER_BLOCK = 8

_NUMBERS = pa.list_(pa.int64())
_KEYS = pa.list_(pa.string())
_SET_COLUMNS = {
    "n_shingles": pa.int64(),
    "leader": pa.int64(),
    "shared": pa.binary(),
    "prefix": pa.binary(),
    "prefix_counts": pa.binary(),
}
_SETS_SCHEMA = pa.schema({"doc_id": pa.int64(), "set_key": pa.string(), **_SET_COLUMNS})
_MEMBERS_TYPE = pa.struct(
    {
        "set_key": _KEYS,
        "root": _KEYS,
        "doc_id": _NUMBERS,
        "copies": _NUMBERS,
        "links": _NUMBERS,
    }
)
_POSTINGS_TYPE = pa.struct(
    dict.fromkeys(("shingle", "size", "position", "reach"), _NUMBERS)
)
_CELLS_SCHEMA = pa.schema(
    {
        "cell": pa.string(),
        "clan": pa.string(),
        "n_docs": pa.int64(),
        "members": _MEMBERS_TYPE,
        "postings": _POSTINGS_TYPE,
        "sets": pa.struct(dict.fromkeys(Cell._fields, _NUMBERS)),
    }
)
_CROSS_CELL_LINKS_SCHEMA = pa.schema(
    {"set_key": pa.string(), "links": pa.int64(), "a": pa.string(), "b": pa.string()}
)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    cell_sets: int = 512,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``n_links``
    (the number of other rows linked to it) for each row. Disabling ``count_links`` omits ``n_links`` and skips more
    comparisons within large groups of near-duplicates. ``cell_sets`` only bounds the work done at once.

    Words are split on ASCII whitespace, with A-Z lower-cased, and shingles are identified by 64-bit hashes. A text
    of fewer than ``shingle_words`` words is one shingle. A null or wordless text has no shingles and no links.
    Rows with a null id are dropped; rows with duplicate ids each get a result. Other columns are ignored. Task memory
    scales with the slab size or the longest text. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator()
    with ScratchSpace(docs.sparkSession) as scratch:
        sets = scratch.keep(_build_ordered_sets(docs, shingle_words, exact_threshold))
        cells = scratch.keep(
            _partition_into_cells(sets, exact_threshold, count_links, cell_sets)
        )
        cross_cell_links = scratch.keep(
            _compare_cell_pairs(
                _find_candidate_cell_pairs(cells), cells, exact_threshold
            )
        )
        components = scratch.keep(_assign_components(cells, cross_cell_links, scratch))
        result = lookup(sets, components, "set_key", spread_by=["doc_id"]).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        return keep(result if count_links else result.drop("n_links"))


def _build_ordered_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document, with shared shingles and a prefix only for those that could meet the threshold."""

    def build_set_rows(slab: Slab, duplicate_counts: pa.Table) -> pa.Table:
        shingles, offsets = _build_shingle_sets(slab.texts, shingle_words)
        counts = lookup_corpus_counts(slab, duplicate_counts, shingles)
        shingles = shingles.view(np.int64)
        sizes = np.diff(offsets)
        n_shared = np.diff(counts_to_offsets(counts > 1)[offsets])
        rows = [
            {"doc_id": doc_id, "n_shingles": size}
            for doc_id, size in zip(slab.ids.tolist(), sizes.tolist())
        ]
        for doc_index in np.flatnonzero(
            (n_shared > 0)
            & (n_shared * threshold.denominator >= sizes * threshold.numerator)
        ):
            doc_slice = slice(offsets[doc_index], offsets[doc_index + 1])
            rows[doc_index] |= _build_ordered_set(
                shingles[doc_slice], counts[doc_slice], threshold
            )
        return pa.Table.from_pylist(rows, _SETS_SCHEMA)

    slabs = Slabs(docs)
    counts = count_duplicate_hashes(
        slabs, lambda slab: _build_shingle_sets(slab.texts, shingle_words)[0]
    )
    return slabs.map_with(counts, build_set_rows, from_arrow_schema(_SETS_SCHEMA))


def _build_shingle_sets(
    texts: TextBuffer, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the per-text offsets into it."""
    texts = texts.framed(b"", b" ")
    starts, ends = find_true_runs(_IS_WORD_BYTE[texts.data])
    word_hashes = BlockReader(ASCII_LOWER[texts.data]).hash(starts, ends - starts)
    n_words = np.diff(np.searchsorted(starts, texts.offsets))
    # Zero-pad each text so that a short text still yields one full shingle.
    padded_offsets = counts_to_offsets(n_words + shingle_words)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes
    shingles = padded
    for shift in range(1, shingle_words):
        shingles = mix64(shingles[:-1]) + padded[shift:]
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingles = shingles[concat_ranges(padded_offsets[:-1], counts)]
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], counts_to_offsets(is_new)[offsets]


def _build_ordered_set(
    shingles: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> dict:
    """Build a set's key and prefix, sorting by count magnitude and then hash so near-duplicates sort consistently."""
    shared = shingles[counts > 1]
    counts = counts[counts > 1]
    magnitudes = np.frexp(counts)[1]
    prefix = np.argsort(magnitudes, kind="stable")[
        : len(shared) - math.ceil(threshold * len(shingles)) + 1
    ]
    return {
        "set_key": _hash_shingle_set(shingles),
        "leader": shared[prefix[magnitudes[prefix].argmax()]],
        "shared": shared.tobytes(),
        "prefix": shared[prefix].tobytes(),
        "prefix_counts": counts[prefix].tobytes(),
    }


def _hash_shingle_set(shingles: np.ndarray) -> str:
    return hashlib.blake2b(shingles, digest_size=16).hexdigest()


def _partition_into_cells(
    sets: DataFrame, threshold: Fraction, count_links: bool, cell_sets: int
) -> DataFrame:
    """Group distinct sets into cells. Range partitioning co-locates similar sets and splits skewed leaders."""

    def build_cell_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs = _runs(batches, cell_sets)
        cells = (
            cell
            for run, is_full in runs
            for cell in _split_run_into_cells(run, is_full, threshold, count_links)
        )
        for rows in batched(cells, 16):
            yield pa.RecordBatch.from_pylist(list(rows), _CELLS_SCHEMA)

    columns = [F.first(name).alias(name) for name in _SET_COLUMNS]
    by_set = sets.where(F.col("set_key").isNotNull()).groupBy("set_key")
    distinct_sets = by_set.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *columns
    )
    sort_keys = ["leader", "n_shingles", "set_key"]
    return (
        distinct_sets.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_cell_batches, from_arrow_schema(_CELLS_SCHEMA))
    )


def _runs(
    batches: Iterator[pa.RecordBatch], cell_sets: int
) -> Iterator[tuple[list[dict], bool]]:
    """Yield ``(run, is_full)`` for consecutive sets with the same leader, capped at one cell's capacity."""
    run, run_bytes = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        is_full = len(run) >= cell_sets or run_bytes >= _CELL_BYTES
        if is_full or (run and row["leader"] != run[0]["leader"]):
            yield run, is_full
            run, run_bytes = [], 0
        run_bytes += len(row["shared"])
        run.append(
            row
            | {
                name: np.frombuffer(row[name], np.int64)
                for name in ("shared", "prefix", "prefix_counts")
            }
        )
    if run:
        yield run, False


def _split_run_into_cells(
    run: list[dict], is_full: bool, threshold: Fraction, count_links: bool
) -> list[dict]:
    """Build one cell from a run, or split a full run into its pivot's cluster and the remaining sets.

    Sets within half the maximum distance of a pivot are all linked to each other. When links are not counted, any set
    connected to one of them also joins the cluster.
    """
    if not is_full:
        return [_build_cell_row(run, threshold)]
    cell = _build_cell(run)
    in_cluster = cell.near_pivot((1 + threshold) / 2)
    if not count_links:
        roots = local_connected_components(
            len(run), *np.nonzero(cell.links(cell, threshold))
        )
        in_cluster = np.isin(roots, roots[in_cluster])
    groups = {
        f"pivot-{_hash_shingle_set(cell.pivot)}": np.flatnonzero(in_cluster),
        None: np.flatnonzero(~in_cluster),
    }
    return [
        _build_cell_row([run[i] for i in indices], threshold, cluster_id)
        for cluster_id, indices in groups.items()
        if len(indices)
    ]


def _build_cell(sets: list[dict]) -> Cell:
    return Cell.of(
        [row["shared"] for row in sets], np.array([row["n_shingles"] for row in sets])
    )


def _build_cell_row(
    sets: list[dict], threshold: Fraction, cluster_id: str | None = None
) -> dict:
    """Build a cell row with its internal links. Sets are stored only if a cross-cell comparison may need them."""
    members = {
        name: [row[name] for row in sets] for name in ("set_key", "doc_id", "copies")
    }
    cell = _build_cell(sets)
    keys = members["set_key"]
    copies = np.array(members["copies"])
    links = cell.links(cell, threshold)
    np.fill_diagonal(links, True)
    roots = local_connected_components(len(sets), *np.nonzero(links))
    postings = _build_postings(sets, copies, threshold)
    return {
        "cell": keys[0],
        "clan": cluster_id or keys[0],
        "n_docs": copies.sum(),
        "members": members
        | {"root": [keys[root] for root in roots], "links": links @ copies - 1},
        "postings": postings,
        "sets": cell._asdict() if len(postings["shingle"]) else None,
    }


def _build_postings(
    sets: list[dict], copies: np.ndarray, threshold: Fraction
) -> dict[str, np.ndarray]:
    """Return the minimum size and position and maximum ``reach`` of each prefix shingle also found outside the cell.

    ``reach`` is the largest candidate set size for which the shingles from that position on can give enough overlap.
    """
    prefixes = [row["prefix"] for row in sets]
    shared = [row["shared"] for row in sets]
    sizes = np.array([row["n_shingles"] for row in sets])
    n_shared = np.array(list(map(len, shared)))
    lengths = np.array(list(map(len, prefixes)))
    positions = concat_ranges(sizes - n_shared, lengths)
    sizes = np.repeat(sizes, lengths)
    max_candidate_sizes = (sizes - positions) * (
        threshold.numerator + threshold.denominator
    ) // threshold.numerator - sizes
    shingles, first_indices, group_ids = np.unique(
        np.concatenate(prefixes), return_index=True, return_inverse=True
    )

    shared = np.concatenate(shared)
    insertion_points = np.searchsorted(shingles[:-1], shared)
    cell_counts = np.bincount(
        insertion_points,
        np.repeat(copies, n_shared) * (shingles[insertion_points] == shared),
    )
    occurs_outside = (
        np.concatenate([row["prefix_counts"] for row in sets])[first_indices]
        > cell_counts
    )
    return {
        "shingle": shingles[occurs_outside],
        "size": min_by_group(group_ids, sizes)[occurs_outside],
        "position": min_by_group(group_ids, positions)[occurs_outside],
        "reach": -min_by_group(group_ids, -max_candidate_sizes)[occurs_outside],
    }


def _explode_struct_arrays(
    cells: DataFrame, column: str, *other_columns: str
) -> DataFrame:
    """Explode a struct of equal-length arrays into one row per element."""
    arrays = [
        F.col(column)[name].alias(name) for name in cells.schema[column].dataType.names
    ]
    return cells.select(*other_columns, F.inline(F.arrays_zip(*arrays)))


def _find_candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return cell pairs from different clusters that share a prefix shingle and pass the positional filter."""
    postings = _explode_struct_arrays(cells, "postings", "cell", "clan")
    postings = postings.withColumn(
        "band", F.floor(F.col("position") / _POSITIONS_PER_BLOCK)
    )
    block_keys = ["shingle", "clan", "size", "band"]
    blocks = postings.groupBy(*block_keys).agg(F.max("reach").alias("best_reach"))
    probes = postings.select(
        "shingle", F.struct("cell", "clan", "size", "reach").alias("probe")
    )
    probed_blocks = probes.join(blocks, "shingle").where("probe.clan < clan")
    candidate_blocks = probed_blocks.where(
        "size <= probe.reach AND probe.size <= best_reach"
    )
    matches = candidate_blocks.join(postings, block_keys).where("probe.size <= reach")
    return matches.select(
        F.col("probe.cell").alias("left_cell"), F.col("cell").alias("right_cell")
    ).distinct()


def _compare_cell_pairs(
    pairs: DataFrame, cells: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a link count and one root-to-root edge ``a``-``b`` for each set linked to the other cell of a pair."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                if len(
                    cross_cell_links := _find_cross_cell_links(left, right, threshold)
                ):
                    yield cross_cell_links

    for side in ("left", "right"):
        payload = F.struct(
            "sets", "members.set_key", "members.root", "members.copies"
        ).alias(side)
        cell_payloads = cells.where(F.col("sets").isNotNull()).select(
            F.col("cell").alias(f"{side}_cell"), payload
        )
        pairs = pairs.join(cell_payloads, f"{side}_cell")
    return pairs.select("left", "right").mapInArrow(
        compare_batches, from_arrow_schema(_CROSS_CELL_LINKS_SCHEMA)
    )


def _find_cross_cell_links(
    left: pa.StructScalar, right: pa.StructScalar, threshold: Fraction
) -> pa.RecordBatch:
    left_cell, right_cell = (
        Cell(*(side["sets"][name].values.to_numpy() for name in Cell._fields))
        for side in (left, right)
    )
    keys, roots = (
        pa.concat_arrays([left[name].values, right[name].values])
        for name in ("set_key", "root")
    )
    links = left_cell.links(right_cell, threshold)
    counts = np.append(
        links @ right["copies"].values.to_numpy(),
        left["copies"].values.to_numpy() @ links,
    )
    rows, columns = np.nonzero(links)
    components = local_connected_components(len(keys), rows, columns + len(links))
    return pa.record_batch(
        [keys, counts, roots, roots.take(components)], schema=_CROSS_CELL_LINKS_SCHEMA
    ).filter(counts > 0)


def _assign_components(
    cells: DataFrame, cross_cell_links: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compute ``component_id`` and ``n_links`` for each distinct set."""
    clustered_cells = cells.where("clan != cell").select("cell", "clan", "n_docs")
    edges = cross_cell_links.select("a", "b").union(
        clustered_cells.select("cell", "clan")
    )
    components = connected_components(edges).withColumnRenamed("node", "root")
    cluster_sizes = clustered_cells.groupBy("clan").agg(
        F.sum("n_docs").alias("in_clan")
    )
    cluster_link_counts = clustered_cells.join(cluster_sizes, "clan").selectExpr(
        "cell", "in_clan - n_docs AS clan_links"
    )
    cross_cell_link_counts = cross_cell_links.groupBy("set_key").agg(
        F.sum("links").alias("other_links")
    )
    members = scratch.keep(
        _explode_struct_arrays(cells, "members", "cell")
        .join(cluster_link_counts, "cell", "left")
        .join(cross_cell_link_counts, "set_key", "left")
        .join(components, "root", "left")
        .fillna(0, ["clan_links", "other_links"])
        .selectExpr(
            "set_key",
            "doc_id",
            "coalesce(component, root) AS component",
            "links + clan_links + other_links AS n_links",
        )
    )
    component_ids = scratch.keep(
        members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return lookup(members, component_ids, "component", spread_by=["set_key"]).select(
        "set_key", "component_id", "n_links"
    )
