"""Classify document quality by perplexity under a language model trained on trusted text.

Neither the model nor the corpus has to fit in memory. Each slab of documents requests its distinct n-grams from the
shards. Each shard's requested n-grams are joined once with the model's counts, and their probabilities are returned to
the slabs.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import mix64, counts_to_offsets
from orderloom.llm.frames import null_safe_join_key
from orderloom.llm.kneser_ney import KneserNeyModel, iter_ngrams
from orderloom.llm.slabs import Slab, Slabs, pack, unpack
from orderloom.operators.joins import lookup
from orderloom.operators.quantiles import exact_quantiles
from orderloom.sources.scratch import keep

# Larger slabs deduplicate more n-grams locally, which reduces the number of lookups.
_MAX_SLAB_BYTES = 16 << 20
_PERPLEXITY_STEPS = 10_000
_TOLERANCE_STEPS = 100


def classify_quality(
    docs: DataFrame,
    model: KneserNeyModel,
    quantile: float = 0.5,
    tolerance: float = 1.5,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, the language's ``threshold`` and a ``keep`` flag for each row.

    A row is kept if its perplexity is at most the threshold: ``tolerance`` times the exact ``quantile`` of the
    language's perplexities, rounded up to four decimals. A tolerance of 1 keeps a fixed fraction, including ties; a
    larger one drops nothing from a uniformly clean language. Null is treated as its own language. See
    :func:`compute_perplexities` for other edge cases.

    If ``labels`` (``doc_id`` and ``quality``, 0 or 1) is given, the tolerance is tuned per language, from 1 upwards in
    steps of 0.01, to minimise misclassified labelled rows. Ties go to the value closest to ``tolerance``, which is also
    the default for languages without labels. Null labels are ignored, and conflicting labels resolve to good (1).
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    scored = keep(compute_perplexities(docs, model, carry=["lang"])).withColumn(
        "language", null_safe_join_key("lang")
    )
    histogram = scored.groupBy(
        "language", F.ceil(F.col("perplexity") * _PERPLEXITY_STEPS).alias("step")
    ).count()
    baselines = keep(
        exact_quantiles(
            histogram,
            ["language"],
            "step",
            {"usual": Fraction(quantile).limit_denominator()},
        )
    )
    factor = F.lit(tolerance)
    if labels is not None:
        baselines = keep(
            baselines.join(
                _tune_tolerances(scored, baselines, labels, tolerance),
                "language",
                "left",
            )
        )
        factor = F.coalesce("tolerance", factor)
    threshold = F.col("usual") / _PERPLEXITY_STEPS * factor
    return lookup(scored, baselines, "language", spread_by=["doc_id"]).select(
        "doc_id",
        "lang",
        "perplexity",
        threshold.alias("threshold"),
        (F.col("perplexity") <= threshold).alias("keep"),
    )


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the ``carry`` columns and the byte-level ``perplexity``, including end-of-text, for each row.

    Null text is treated as empty and scored on end-of-text alone. Rows with a null id are dropped; rows that share an
    id are scored separately. Other columns are ignored. Task memory scales with the slab size or the longest text.
    Empty input produces an empty result.
    """
    ngram_order = model.order
    slabs = Slabs(
        docs, [name for name in carry if name != "perplexity"], _MAX_SLAB_BYTES
    )

    def build_requests(slab: Slab) -> pa.Table:
        ngrams, shard_ids = _distinct_ngrams(slab, ngram_order)
        return slab.parcels(shard_ids, grams=ngrams)

    requests = slabs.map(build_requests, "slab int, shard int, grams binary").groupBy(
        "shard"
    )
    ngram_log_probs = model.with_log_probabilities(
        requests.applyInArrow(_collect_requested_ngrams, "shard int, gram long")
    )
    responses = requests.cogroup(ngram_log_probs.groupBy("shard")).applyInArrow(
        _build_lookup_responses, "slab int, shard int, values binary"
    )
    schema = slabs.schema_with_rows("perplexity double")
    scored = slabs.map_with(
        responses, lambda slab, parcels: _score_slab(slab, parcels, ngram_order), schema
    )
    return scored.select("row.*", "perplexity")


def _tune_tolerances(
    scored: DataFrame, baselines: DataFrame, labels: DataFrame, default_tolerance: float
) -> DataFrame:
    """Return the ``tolerance`` that minimises classification errors for each labelled ``language``.

    Rows are bucketed by the smallest tolerance step that keeps them. The error count only changes at those steps, so
    the optimum is one of them, the step just before one, or ``default_tolerance``.
    """
    labels_by_doc = (
        labels.select("doc_id", F.col("quality").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
    )
    labelled = scored.join(labels_by_doc.agg(F.max("quality").alias("good")), "doc_id")
    step = F.ceil(
        F.col("perplexity") / F.col("usual") * _PERPLEXITY_STEPS * _TOLERANCE_STEPS
    ).alias("step")
    by_step = lookup(labelled, baselines, "language", spread_by=["doc_id"]).groupBy(
        "language", step
    )
    error_deltas = by_step.agg(
        F.sum(F.when(F.col("good"), -1).otherwise(1)).alias("change")
    )

    def build_candidate(tolerance: Column, error_delta: Column) -> Column:
        return F.struct(
            F.greatest(tolerance, F.lit(1.0)).alias("tolerance"),
            error_delta.cast("long").alias("change"),
        )

    candidates = F.array(
        build_candidate(F.col("step") / _TOLERANCE_STEPS, F.col("change")),
        build_candidate((F.col("step") - 1) / _TOLERANCE_STEPS, F.lit(0)),
        build_candidate(F.lit(float(default_tolerance)), F.lit(0)),
    )
    errors = F.sum("change").over(Window.partitionBy("language").orderBy("tolerance"))
    candidate_errors = error_deltas.select("language", F.inline(candidates)).withColumn(
        "errors", errors
    )
    sort_key = F.struct(
        "errors", F.abs(F.col("tolerance") - default_tolerance), "tolerance"
    )
    return candidate_errors.groupBy("language").agg(
        F.min_by("tolerance", sort_key).alias("tolerance")
    )


def _distinct_ngrams(slab: Slab, ngram_order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a slab's distinct n-grams and their shard ids, in request order."""
    ngrams = np.sort(
        pc.unique(
            pa.chunked_array(map(pc.unique, iter_ngrams(slab.texts, ngram_order)))
        ).to_numpy()
    )
    shard_ids = slab.shard_of(mix64(ngrams.view(np.uint64)))
    sort_order = np.argsort(shard_ids, kind="stable")
    return ngrams[sort_order], shard_ids[sort_order]


def _collect_requested_ngrams(parcels: pa.Table) -> pa.Table:
    ngrams = pc.unique(unpack(parcels["grams"], np.int64)[0])
    return pa.table(
        {"shard": pa.repeat(parcels["shard"][0], len(ngrams)), "gram": ngrams}
    )


def _build_lookup_responses(parcels: pa.Table, known: pa.Table) -> pa.Table:
    ngrams, offsets = unpack(parcels["grams"], np.int64)
    log_probs = (
        known["log_probability"]
        .take(pc.index_in(ngrams, known["gram"]))
        .to_numpy()
        .astype(np.float32)
    )
    return parcels.select(["slab", "shard"]).append_column(
        "values", pack(log_probs, offsets)
    )


def _score_slab(slab: Slab, responses: pa.Table, ngram_order: int) -> pa.Table:
    requested_ngrams = pa.array(_distinct_ngrams(slab, ngram_order)[0])
    log_probs = unpack(responses["values"], np.float32)[0]
    ngram_counts = slab.texts.lengths + 1
    offsets = counts_to_offsets(ngram_counts)
    log_prob_sums = np.zeros(len(ngram_counts))
    for ngrams in iter_ngrams(slab.texts, ngram_order):
        starts = offsets.clip(0, len(ngrams))
        doc_indices = np.flatnonzero(np.diff(starts))
        log_prob_sums[doc_indices] += np.add.reduceat(
            log_probs[pc.index_in(ngrams, requested_ngrams).to_numpy()],
            starts[doc_indices],
            dtype=float,
        )
        offsets = offsets - len(ngrams)
    return pa.table(
        {"row": slab.rows, "perplexity": np.exp(-log_prob_sums / ngram_counts)}
    )
