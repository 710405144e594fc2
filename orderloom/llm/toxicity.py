"""Score toxicity with a multiple-instance support vector machine (SVM) over a subsequence string kernel.

Each sentence is a bag of terms scored by its most toxic term, so document length does not dilute the score. Labels
may apply to sentences or to whole documents:

1. All sentences in a clean document are negative. In a toxic document, the positive sentences are those with a term
   significantly overrepresented in toxic documents, falling back to the sentence with the most discriminative term.
2. The SVM is trained on each positive sentence's most toxic term, augmented with character insertions, against hard
   negatives that Spark mines from all clean sentences. Training and hard negative mining alternate.
3. A document's top two margins are calibrated into a probability. The top margin dominates unless the labels show that
   an isolated match is harmless. A term that outscores every term in the clean documents always flags the document.

To catch toxic terms split by a space, adjacent words in a sentence (bigrams) are also scored concatenated. A bigram
counts as one term if it reaches the full margin, outscores both words and occurs in no clean training document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    BlockReader,
    TextBuffer,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    split_batches_by_bytes,
    find_true_runs,
    whole,
)
from orderloom.llm.frames import hash_sample
from orderloom.llm.subsequence_kernel import (
    BIAS,
    KernelMachine,
    Landmarks,
    to_text_buffer,
)
from orderloom.operators.sizing import repartition_if_small
from orderloom.sources.scratch import ScratchSpace

_SPACE, _LINE_END, _STOP, _OTHER = 1, 2, 4, 8
_BYTE_CLASSES = np.array(
    [0 if byte > 127 or chr(byte).isalnum() else _OTHER for byte in range(256)],
    np.uint8,
)
_BYTE_CLASSES[list(b" \t\v\f\r\n.!?")] = (
    [_SPACE] * 5 + [_SPACE | _LINE_END] + [_STOP] * 3
)

_BATCH_BYTES = 1 << 20
_TERM_BYTES = 32
_STEM_BYTES = 6
_MAX_DISCRIMINATIVE_TERMS = 100_000
_TERMS_PER_SENTENCE = 4
_HARD_NEGATIVES = 4000
_TRAINING_ROUNDS = 4
_COST = 2.0
_INSERTION_COST = 4.0
_MAX_CACHED_TERMS = 500_000
# Target SVM margin for toxic terms. Concatenating benign words often yields a smaller positive margin.
_FULL_MARGIN = 1.0
# Prior calibration weights for the highest margin, the second-highest margin and the intercept.
_PRIOR_WEIGHTS = np.array([6.0, 0.0, 0.0])
_CALIBRATION_STEPS = 300


class ToxicityModel(NamedTuple):
    """A trained toxicity classifier. ``weights`` map a document's top two margins to log-odds.

    ``decisive`` is an upper bound on the margins seen in clean documents. ``harmless`` is an allowlist of bigrams from
    clean documents that would be false positives if concatenated.
    """

    machine: KernelMachine
    weights: list[float]
    decisive: float
    harmless: frozenset[bytes]


class _TermBatch:
    """A tokenised batch of documents, with terms stored in document order as indices into ``vocabulary``.

    A term is a lower-cased alphanumeric token. Tokens separated only by punctuation, and spaced-out single letters,
    also produce one concatenated term. Very long terms are split into overlapping chunks.

    Any other two adjacent tokens in a sentence form a bigram if their combined length is at most ``_TERM_BYTES``.
    """

    def __init__(self, column: pa.Array):
        texts = TextBuffer.of(pc.utf8_lower(column)).framed(b"", b"\n")
        byte_classes = _BYTE_CLASSES[texts.data]
        starts, ends = find_true_runs(byte_classes == 0)
        token_bytes = texts.data[byte_classes == 0]
        offsets = counts_to_offsets(ends - starts)
        separator_flags = np.bitwise_or.reduceat(byte_classes, starts)
        is_single_char = ends - starts == 1 + (texts.data[starts] >= 0xC0)
        is_spelt_out = (
            is_single_char
            & np.roll(is_single_char, -1)
            & (separator_flags & _LINE_END == 0)
        )
        joins_next = (separator_flags & _SPACE == 0) | is_spelt_out
        ends_sentence = (separator_flags & _LINE_END > 0) | (
            separator_flags & (_STOP | _SPACE) == _STOP | _SPACE
        )
        first_tokens, last_tokens = find_true_runs(joins_next)

        token_indices = np.insert(np.arange(len(starts)), first_tokens, first_tokens)
        term_ends = np.insert(offsets[1:], first_tokens, offsets[last_tokens + 1])
        chunk_counts = np.maximum(
            (term_ends - offsets[token_indices] - 1) // (_TERM_BYTES // 2), 1
        )
        token_indices = np.repeat(token_indices, chunk_counts)
        term_starts = offsets[token_indices] + concat_ranges(0, chunk_counts) * (
            _TERM_BYTES // 2
        )
        lengths = np.minimum(
            np.repeat(term_ends, chunk_counts) - term_starts, _TERM_BYTES
        )
        encoded = (
            TextBuffer(
                token_bytes[concat_ranges(term_starts, lengths)],
                counts_to_offsets(lengths),
            )
            .to_arrow()
            .dictionary_encode()
        )

        self.vocabulary = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.offsets = np.searchsorted(starts[token_indices], texts.offsets)
        self.sentences = counts_to_offsets(ends_sentence)[token_indices]

        bigram_starts = np.flatnonzero(~joins_next & ~ends_sentence)
        bigram_starts = bigram_starts[
            offsets[bigram_starts + 2] - offsets[bigram_starts] <= _TERM_BYTES
        ]
        self._runs = TextBuffer(token_bytes, offsets)
        self._paired = bigram_starts
        self._term_of_run = np.cumsum(np.bincount(token_indices)) - 1

    def split_insults(
        self, svm: KernelMachine
    ) -> Iterator[tuple[bytes, float, list[int]]]:
        """Yield (space-separated words, margin, term positions) for each bigram that is toxic when concatenated."""
        starts = self._runs.offsets[self._paired]
        lengths = self._runs.offsets[self._paired + 2] - starts
        indices, margins = svm.ranges_above(
            self._runs.data, starts, lengths, _FULL_MARGIN
        )
        for token_idx, margin in zip(
            self._paired[indices], margins.astype(float).round(3)
        ):
            words = (
                self._runs.data[start:end].tobytes()
                for start, end in pairwise(
                    self._runs.offsets[token_idx : token_idx + 3]
                )
            )
            yield b" ".join(words), margin, self._term_of_run[
                token_idx : token_idx + 2
            ].tolist()

    def stems(self) -> pa.Array:
        """Return each vocabulary term's prefix, with a marker appended so that it cannot collide with a term."""
        return pc.binary_replace_slice(self.vocabulary, _STEM_BYTES, _TERM_BYTES, b"-")


class _MarginCache:
    """Per-task cache of margins keyed by term hash. Retains the first terms seen, which include the most frequent."""

    def __init__(self, svm: KernelMachine):
        self._machine = svm
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._margins = np.array([BIAS])

    def of(self, vocabulary: pa.Array) -> np.ndarray:
        terms = TextBuffer.of(vocabulary)
        hashes = BlockReader(terms.data).hash(terms.offsets[:-1], terms.lengths)
        positions = np.searchsorted(self._hashes, hashes)
        margins = self._margins[positions]
        misses = np.flatnonzero(self._hashes[positions] != hashes)
        margins[misses] = (
            _deobfuscated_margins(self._machine, vocabulary.take(misses))
            .astype(float)
            .round(3)
        )
        if len(self._hashes) < _MAX_CACHED_TERMS:
            misses = misses[np.argsort(hashes[misses])]
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._margins = np.insert(self._margins, positions[misses], margins[misses])
        return margins


def _deobfuscated_margins(svm: KernelMachine, terms: pa.Array) -> np.ndarray:
    """Score terms, raising each positive margin to the maximum over the term's single-character deletions.

    The kernel detects a toxic term with an inserted character, but that margin alone is too small to flag a document.
    """
    margins = svm.margins(TextBuffer.of(terms))
    candidates = {
        idx: terms[idx].as_py().decode(errors="ignore")
        for idx in np.flatnonzero(margins > 0)
    }
    term_indices = np.array(
        [idx for idx, term in candidates.items() for _ in term[1:]], int
    )
    variants = [
        (term[:pos] + term[pos + 1 :]).encode()
        for term in candidates.values()
        for pos in range(1, len(term))
    ]
    np.maximum.at(margins, term_indices, svm.margins(to_text_buffer(variants)))
    return margins


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_landmarks: int = 384,
) -> ToxicityModel:
    """Train a model on the rows of ``docs`` whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    ``max_examples`` caps the hash sample of labelled documents, and the sentences and margins collected to the driver.
    Null labels are ignored and conflicting labels resolve to toxic. Without toxic examples, the model flags nothing.
    """
    labels_by_doc = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
    )
    sampled_labels = hash_sample(
        labels_by_doc.agg(F.max("toxic").alias("toxic")), "doc_id", max_examples
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.keep(
            repartition_if_small(_prepare_texts(docs)).join(
                F.broadcast(sampled_labels), "doc_id"
            )
        )
        term_counts = examples.mapInArrow(
            _count_terms, "term binary, is_stem boolean, toxic long, clean long"
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("toxic", "clean"))
        term_counts = scratch.keep(
            term_counts.groupBy("term", "is_stem").agg(*sum_exprs)
        )
        sentences = _collect_toxic_sentences(examples, term_counts, max_examples)
        svm = _fit_kernel_machine(
            sentences,
            repartition_if_small(term_counts.filter("clean > 0 AND NOT is_stem")),
            n_landmarks,
        )
        harmless_bigrams = _find_harmless_bigrams(examples.filter("NOT toxic"), svm)
        top_terms = _find_most_toxic_terms(examples, svm, harmless_bigrams)
        margins = (
            top_terms.select("toxic", "highest", "second").limit(max_examples).toArrow()
        )
    max_clean_margin = np.max(
        margins.filter(~pc.field("toxic"))["highest"].to_numpy(), initial=1
    )
    return ToxicityModel(
        svm, _calibrate(margins), float(max_clean_margin), harmless_bigrams
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and ``worst_term`` per row.

    Each document is scored in full within its partition. Null documents and those without terms get the baseline
    margin and a null ``worst_term``. Ties for the most toxic term resolve to the first occurrence. Every input row
    produces a result regardless of its id, and other columns are ignored.
    """
    highest_weight, second_weight, intercept = model.weights
    log_odds = (
        F.col("highest") * highest_weight + F.col("second") * second_weight + intercept
    )
    excess_margin = F.col("highest") - model.decisive
    probability = 1 / (
        1 + F.exp(-F.greatest(log_odds, F.when(excess_margin > 0, excess_margin)))
    )
    return _find_most_toxic_terms(
        repartition_if_small(_prepare_texts(docs)), model.machine, model.harmless
    ).select(
        "doc_id",
        probability.alias("score"),
        (probability >= 0.5).cast("int").alias("predicted"),
        F.make_valid_utf8(F.col("term").cast("string")).alias("worst_term"),
    )


def _find_harmless_bigrams(
    clean_texts: DataFrame, svm: KernelMachine
) -> frozenset[bytes]:
    def extract_flagged_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            bigrams = {
                bigram for bigram, _, _ in _TermBatch(batch["text"]).split_insults(svm)
            }
            yield pa.record_batch({"pair": pa.array(bigrams, pa.binary())})

    return frozenset(
        bytes(row.pair)
        for row in clean_texts.mapInArrow(extract_flagged_bigrams, "pair binary")
        .distinct()
        .collect()
    )


def _find_most_toxic_terms(
    texts: DataFrame, svm: KernelMachine, harmless_bigrams: frozenset[bytes]
) -> DataFrame:
    """Replace ``text`` with its most toxic ``term`` and its top two term margins, ``highest`` and ``second``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin_cache = _MarginCache(svm)
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            terms = _TermBatch(batch["text"])
            term_margins = margin_cache.of(terms.vocabulary)[terms.numbers]
            merged_terms = {}
            for bigram, margin, positions in terms.split_insults(svm):
                if (
                    margin > term_margins[positions].max()
                    and bigram not in harmless_bigrams
                ):
                    term_margins[positions], merged_terms[positions[1]] = (
                        BIAS,
                        margin,
                    ), bigram.replace(b" ", b"")
            top_terms = [None] * len(batch)
            top_margins = np.full((2, len(batch)), BIAS)
            for row, (start, end) in enumerate(pairwise(terms.offsets)):
                if start < end:
                    top_pos = start + term_margins[start:end].argmax()
                    top_terms[row] = (
                        merged_terms.get(top_pos)
                        or terms.vocabulary[terms.numbers[top_pos]].as_py()
                    )
                    top_margins[:, row] = np.partition(
                        np.append(term_margins[start:end], BIAS), -2
                    )[-2:]
            result_columns = {
                "term": pa.array(top_terms, pa.binary()),
                "highest": top_margins[1],
                "second": top_margins[0],
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names if name != "text"}
                | result_columns
            )

    passthrough_schema = texts.drop("text").schema.toNullable().toDDL()
    return texts.mapInArrow(
        score_batches,
        f"{passthrough_schema}, term binary, highest double, second double",
    )


def _calibrate(margins: pa.Table) -> list[float]:
    """Fit a logistic regression regularised toward the prior weights. A Hessian bound keeps steps from overshooting."""
    features = np.column_stack(
        [margins["highest"], margins["second"], np.ones(len(margins))]
    )
    targets = np.asarray(margins["toxic"], float)
    weights = _PRIOR_WEIGHTS
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(3))
    for _ in range(_CALIBRATION_STEPS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        weights = weights + inv_hessian_bound @ (
            features.T @ (targets - probabilities) + _PRIOR_WEIGHTS - weights
        )
    return weights.round(3).tolist()


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and clean document frequencies of each term and stem, per batch."""
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        terms = _TermBatch(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(terms.offsets))
        stems = terms.stems().dictionary_encode()
        encodings = {
            False: (terms.vocabulary, terms.numbers),
            True: (stems.dictionary, stems.indices.take(terms.numbers)),
        }
        for is_stem, (vocabulary, term_ids) in encodings.items():
            pair_keys = np.sort(doc_indices << 32 | np.asarray(term_ids))
            pair_docs, pair_terms = np.divmod(
                pair_keys[run_offsets(pair_keys)[:-1]], 1 << 32
            )
            ids_by_label = {
                "toxic": pair_terms[is_toxic[pair_docs]],
                "clean": pair_terms[~is_toxic[pair_docs]],
            }
            counts = {
                label: np.bincount(ids, minlength=len(vocabulary))
                for label, ids in ids_by_label.items()
            }
            yield pa.record_batch(
                {
                    "term": vocabulary,
                    "is_stem": np.full(len(vocabulary), is_stem),
                    **counts,
                }
            )


def _collect_toxic_sentences(
    examples: DataFrame, term_counts: DataFrame, limit: int
) -> dict[tuple[bytes, ...], int]:
    """Count toxic sentences, keyed by their most discriminative terms with the initial candidate term first."""
    n_toxic, n_docs = examples.agg(F.count_if("toxic"), F.count("*")).first()
    base_rate = (n_toxic + 1) / (n_docs + 2)
    term_rate = (F.col("toxic") + 0.1) / (F.col("toxic") + F.col("clean") + 0.2)
    # Log-likelihood ratio (LLR) of the term's toxic document rate against the base rate.
    llr = F.col("toxic") * F.log(term_rate / base_rate) + F.col("clean") * F.log(
        (1 - term_rate) / (1 - base_rate)
    )
    discriminative = term_counts.filter(term_rate > (1 + base_rate) / 2).select(
        "term", llr.alias("evidence")
    )
    discriminative = (
        discriminative.orderBy(F.desc("evidence"), "term")
        .limit(_MAX_DISCRIMINATIVE_TERMS)
        .toArrow()
    )
    llr_terms = whole(discriminative["term"])
    llr_values = np.append(discriminative["evidence"].to_numpy(), 0)
    llr_threshold = math.log(term_counts.count() + 1)

    def extract_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            terms = _TermBatch(batch["text"])
            keys = terms.vocabulary, terms.stems()
            term_llr, stem_llr = (
                llr_values[pc.index_in(key, llr_terms).fill_null(-1).to_numpy()][
                    terms.numbers
                ]
                for key in keys
            )
            total_llr, bags = term_llr + stem_llr, []
            for start, end in pairwise(np.unique(terms.offsets)):
                candidates = np.flatnonzero(
                    term_llr[start:end] > llr_threshold
                ).tolist() or [total_llr[start:end].argmax()]
                for candidate in start + np.array(candidates):
                    sentence_start, sentence_end = np.searchsorted(
                        terms.sentences, terms.sentences[candidate] + [0, 1]
                    )
                    alternatives = (
                        sentence_start
                        + np.argsort(
                            -total_llr[sentence_start:sentence_end], kind="stable"
                        )[: _TERMS_PER_SENTENCE - 1]
                    )
                    alternatives = alternatives[
                        (term_llr[alternatives] > 0)
                        & (term_llr[candidate] <= llr_threshold)
                    ]
                    bags.append(
                        terms.vocabulary.take(
                            terms.numbers[[candidate, *alternatives]]
                        ).to_pylist()
                    )
            yield pa.record_batch({"terms": pa.array(bags, pa.list_(pa.binary()))})

    bags = (
        examples.filter("toxic")
        .mapInArrow(extract_bags, "terms array<binary>")
        .groupBy("terms")
        .count()
    )
    return {
        tuple(map(bytes, terms)): count
        for terms, count in bags.orderBy(F.desc("count"), "terms").take(limit)
    }


def _fit_kernel_machine(
    sentences: dict[tuple[bytes, ...], int], clean_terms: DataFrame, n_landmarks: int
) -> KernelMachine:
    """Fit the SVM with hard negative mining, using the most frequent toxic terms for up to half the landmarks.

    The other landmarks are clean terms, with more added before each refit. They are seeded with fragments of toxic
    terms, so that tolerance for inserted characters does not turn those fragments into false positives.
    """
    top_terms, candidates = [terms[0] for terms in sentences], sorted(
        {term for terms in sentences for term in terms}
    )
    fragments = {
        fragment
        for term in top_terms[: n_landmarks // 16]
        for fragment in (term[2:], term[:-2])
    }
    negative_landmarks = sorted(fragments - {b"", *candidates})
    negatives = dict.fromkeys(negative_landmarks, 1)
    for refits_left in reversed(range(_TRAINING_ROUNDS)):
        positives = Counter()
        for term, count in zip(top_terms, sentences.values()):
            positives[term] += count
        landmark_terms = [
            term for term, _ in positives.most_common(n_landmarks // 2)
        ] + negative_landmarks
        svm = KernelMachine.fit(
            Landmarks(landmark_terms),
            *_build_training_examples(positives, negatives, n_landmarks),
        )
        if refits_left:
            margins = dict(zip(candidates, svm.margins(to_text_buffer(candidates))))
            top_terms = [max(terms, key=margins.get) for terms in sentences]
            hard_negatives = _mine_hard_negatives(clean_terms, svm)
            negatives |= hard_negatives
            landmark_budget = max(n_landmarks - len(landmark_terms), 0) // refits_left
            negative_landmarks += [
                term for term in hard_negatives if term not in landmark_terms
            ][:landmark_budget]
    return svm


def _build_training_examples(
    positives: Counter, negatives: dict[bytes, int], n_augmented: int
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return terms, label signs and costs, augmenting the top ``n_augmented`` positives with character insertions."""
    examples = [(term, _COST * count) for term, count in positives.items()]
    examples += [(term, -_COST * count) for term, count in negatives.items()]
    for term, count in positives.most_common(n_augmented):
        examples += [
            (term[:pos] + b"_" + term[pos:], _INSERTION_COST * count / len(term))
            for pos in range(1, len(term))
        ]
    signed_costs = np.array([cost for _, cost in examples])
    return [term for term, _ in examples], np.sign(signed_costs), np.abs(signed_costs)


def _mine_hard_negatives(
    clean_terms: DataFrame, svm: KernelMachine
) -> dict[bytes, int]:
    """Return the clean terms with the highest margins, mapped to their clean document frequency."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "margin", pa.array(svm.margins(TextBuffer.of(batch["term"])))
            )

    scored = clean_terms.select("term", "clean").mapInArrow(
        score_batches, "term binary, clean long, margin float"
    )
    hard_negatives = scored.orderBy(F.desc(F.round("margin", 3)), "term").take(
        _HARD_NEGATIVES
    )
    return {bytes(row.term): row.clean for row in hard_negatives}
