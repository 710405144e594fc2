"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each step relabels every node with the ID that has the lowest hash among itself and its neighbours, using a new seed.
This removes a constant fraction of the nodes, so even a long chain takes only logarithmically many steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.sources.scratch import ScratchSpace, keep


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, identified by one of its member nodes.

    Node IDs are 64-bit integers. Self-loops are ignored.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        return keep(
            _contract_components(
                scratch.keep(_deduplicate_edges(edges)), scratch, step=0
            )
        )


def _contract_components(
    edges: DataFrame, scratch: ScratchSpace, step: int
) -> DataFrame:
    labels = _select_min_hash_neighbours(edges, seed=step)
    contracted = _relabel_nodes(
        _relabel_nodes(edges, "a", labels, edges), "b", labels, edges
    )
    remaining = scratch.keep(_deduplicate_edges(contracted))
    if remaining.isEmpty():
        return labels
    return _relabel_nodes(
        labels,
        "component",
        scratch.keep(_contract_components(remaining, scratch, step + 1)),
        labels,
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _select_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = F.when(
        F.xxhash64("a", F.lit(seed)) < F.xxhash64("b", F.lit(seed)), F.col("a")
    ).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64("offer", F.lit(seed))).alias("component")
    )


def _relabel_nodes(
    rows: DataFrame, column: str, labels: DataFrame, probe: DataFrame
) -> DataFrame:
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    joined = lookup(rows, label_lookup, column, probe=probe, spread_by=rows.columns)
    return joined.withColumn(column, F.coalesce("_name", column)).drop("_name")
