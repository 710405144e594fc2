"""Detect licences by the Dice coefficient of word bigrams, using only DataFrame functions and no shuffle.

A licence is usually a small part of a document, so every passage is a candidate: each span of consecutive lines or
sentences, up to the whole text. Two exact filters prune nearly all comparisons. The prefix filter requires a text to
contain one of the templates' key bigrams, and the length filter requires a passage's bigram count to be close enough
to the template's.

Each text is scanned in a single pass, in segments split at line and sentence boundaries. Its distinct bigrams are kept
most recent first, so the passages ending at the current segment are prefixes of that list, even in repetitive text.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import evaluate_once
from orderloom.llm.licence_templates import TEMPLATES, LicenceTemplate

_WORD_DELIMITER_PATTERN = r"[^\p{L}\p{N}]+"
_SEGMENT_DELIMITER_PATTERN = r"(?<=[.!?])\s[^\p{L}\p{N}]*+(?!\p{N})|\n"
_CATALOGUE_TYPE = "array<struct<licence: string, bigrams: array<string>, fewest: int, most: int, quotes: array<string>>>"
# ``start`` and ``end`` are the indices of the segments in which a passage or bigram begins and ends.
_MATCHES_TYPE = "array<struct<minus_dice: double, licence: string, start: int, end: int, quotes: array<string>>>"
_RECENT_BIGRAMS_TYPE = "array<struct<bigram: string, start: int>>"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, the sorted ``licences`` detected, and the best ``licence`` with its ``dice`` score.

    A passage matches its most similar template if the Dice coefficient is at least ``threshold``; ties go to the first
    licence by name. Normalisation ignores case and punctuation and treats "licence" as "license". A text with no match,
    including any null, empty or one-word text, gets an empty ``licences`` array and null ``licence`` and ``dice``.
    Every row is scanned in full and produces one output row regardless of its id; other columns are ignored.

    A match is suppressed if it lies within a longer match whose template contains most of its licence's wording. For
    example, the two-clause BSD licence is not reported inside the three-clause one.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator()
    catalogue, key_bigrams, max_passage_size = _build_catalogue(
        templates, exact_threshold
    )
    vocabulary = sorted(
        {bigram for _, text in templates for bigram in _template_bigrams(text)}
    )

    def scan_segment(state: Column, segment: Column) -> Column:
        def update_state(recent: Column) -> Column:
            matches = _matches(
                recent, segment["number"], catalogue, vocabulary, exact_threshold
            )
            return F.struct(
                recent.alias("recent"),
                F.aggregate(matches, state["tally"], _merge_match).alias("tally"),
            )

        # Keep one more bigram than any template allows, so that a truncated passage cannot match.
        return evaluate_once(
            _latest(segment, state["recent"], max_passage_size + 1), update_state
        )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    empty_matches = F.array().cast(_MATCHES_TYPE)
    empty_tally = F.struct(empty_matches.alias("seen"), empty_matches.alias("named"))
    initial_state = F.struct(
        F.array().cast(_RECENT_BIGRAMS_TYPE).alias("recent"), empty_tally.alias("tally")
    )
    doc_matches = F.aggregate(
        _split_segments(text),
        initial_state,
        scan_segment,
        lambda state: state["tally"]["named"],
    )
    has_key_bigram = evaluate_once(
        _tokenise(text), lambda words: _contains_any_bigram(words, key_bigrams)
    )
    matches_df = docs.select(
        "doc_id",
        F.when(has_key_bigram, doc_matches).otherwise(empty_matches).alias("matches"),
    )
    best = F.array_min("matches")
    licences = F.sort_array(F.array_distinct("matches.licence")).alias("licences")
    return matches_df.select(
        "doc_id",
        licences,
        best["licence"].alias("licence"),
        (-best["minus_dice"]).alias("dice"),
    )


def _build_catalogue(
    templates: Sequence[LicenceTemplate], threshold: Fraction
) -> tuple[Column, list[str], int]:
    """Return the template catalogue as a constant column, the key bigrams, and the maximum passage size.

    Each entry holds the range of passage sizes, in distinct bigrams, that its template can match. A template's key
    bigrams are its longest ones, just enough of them that the rest cannot reach the threshold alone. ``quotes`` lists
    a licence if the template contains most of the bigrams of one of that licence's templates.
    """
    entries = []
    key_bigrams = set()
    min_overlap_ratio = threshold / (2 - threshold)
    bigram_sets = [(licence, _template_bigrams(text)) for licence, text in templates]
    for licence, bigram_set in bigram_sets:
        if not (
            bigrams := sorted(bigram_set, key=lambda bigram: (len(bigram), bigram))
        ):
            raise ValueError(f"a template of {licence} has fewer than two words")
        min_size = math.ceil(len(bigrams) * min_overlap_ratio)
        max_size = math.floor(len(bigrams) / min_overlap_ratio)
        quotes = sorted(
            {
                name
                for name, other in bigram_sets
                if 2 * len(bigram_set & other) > len(other)
            }
        )
        entries.append(
            {
                "licence": licence,
                "bigrams": bigrams,
                "fewest": min_size,
                "most": max_size,
                "quotes": quotes,
            }
        )
        key_bigrams.update(bigrams[min_size - 1 :])
    max_passage_size = max((entry["most"] for entry in entries), default=0)
    return (
        F.from_json(F.lit(json.dumps(entries)), _CATALOGUE_TYPE),
        sorted(key_bigrams),
        max_passage_size,
    )


def _template_bigrams(text: str) -> set[str]:
    return set(
        map(
            " ".join,
            pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))),
        )
    )


def _contains_any_bigram(words: Column, bigrams: Sequence[str]) -> Column:
    """Check whether ``words`` contains any of ``bigrams``, concatenating a pair only if its first word matches."""
    first_words = sorted({bigram.split()[0] for bigram in bigrams})

    def starts_bigram(word: Column, index: Column) -> Column:
        return word.isin(first_words) & F.concat_ws(
            " ", word, F.get(words, index + 1)
        ).isin(bigrams)

    return F.size(F.filter(words, starts_bigram)) > 0


def _split_segments(text: Column) -> Column:
    """Split text into line or sentence segments, dropping those with no words.

    Each segment has its index (``number``), its distinct ``bigrams``, and the bigram spanning the boundary with the
    previous segment (``link``).
    """

    def to_structs(segments: Column) -> Column:
        def to_struct(words: Column, index: Column) -> Column:
            boundary = F.when(
                index > 0,
                F.concat_ws(
                    " ", F.element_at(F.get(segments, index - 1), -1), words[0]
                ),
            )
            return F.struct(
                index.alias("number"),
                _distinct_bigrams(words).alias("bigrams"),
                boundary.alias("link"),
            )

        return F.transform(segments, to_struct)

    segments = F.transform(
        F.split(text, _SEGMENT_DELIMITER_PATTERN),
        lambda segment: F.array_remove(_tokenise(segment), ""),
    )
    return evaluate_once(
        F.filter(segments, lambda words: F.size(words) > 0), to_structs
    )


def _tokenise(text: Column) -> Column:
    return F.split(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
        _WORD_DELIMITER_PATTERN,
    )


def _distinct_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.array_distinct(
        F.transform(
            next_words, lambda word, index: F.concat_ws(" ", words[index], word)
        )
    )


def _latest(segment: Column, recent: Column, limit: int) -> Column:
    """Add a segment and return the ``limit`` most recent distinct bigrams, each with its latest start segment."""

    def with_start(bigrams: Column, start: Column) -> Column:
        return F.transform(
            bigrams,
            lambda bigram: F.struct(bigram.alias("bigram"), start.alias("start")),
        )

    current = segment["bigrams"]
    boundary = segment["link"]
    index = segment["number"]
    boundary_bigrams = F.filter(
        F.array(boundary),
        lambda bigram: bigram.isNotNull() & ~F.array_contains(current, bigram),
    )
    older = F.filter(
        recent,
        lambda entry: (entry["bigram"] != boundary)
        & ~F.array_contains(current, entry["bigram"]),
    )
    return F.slice(
        F.concat(
            with_start(current, index), with_start(boundary_bigrams, index - 1), older
        ),
        1,
        limit,
    )


def _matches(
    recent: Column,
    end: Column,
    catalogue: Column,
    vocabulary: Sequence[str],
    threshold: Fraction,
) -> Column:
    """Return the matches for passages ending at the current segment, shortest first."""

    def filter_candidates(known_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            overlap = F.size(F.array_intersect(template["bigrams"], known_bigrams))
            return (F.size(known_bigrams) >= template["fewest"]) & (
                overlap >= template["fewest"]
            )

        return F.filter(catalogue, has_min_overlap)

    def match_passages(templates: Column) -> Column:
        def match_prefix(entry: Column, index: Column) -> Column:
            start = entry["start"]
            passage = F.slice(recent["bigram"], 1, index + 1)
            match = evaluate_once(
                passage,
                lambda bigrams: _find_best_template(
                    bigrams, start, end, templates, threshold
                ),
            )
            return F.when(~start.eqNullSafe(F.get(recent, index + 1)["start"]), match)

        matches = F.filter(
            F.transform(recent, match_prefix), lambda match: match.isNotNull()
        )
        return F.when(F.size(templates) > 0, matches).otherwise(F.array())

    return evaluate_once(
        evaluate_once(
            F.filter(recent["bigram"], lambda bigram: bigram.isin(vocabulary)),
            filter_candidates,
        ),
        match_passages,
    )


def _find_best_template(
    bigrams: Column, start: Column, end: Column, catalogue: Column, threshold: Fraction
) -> Column:
    def score(template: Column) -> Column:
        overlap = F.size(F.array_intersect(bigrams, template["bigrams"]))
        dice = 2 * overlap / (F.size(bigrams) + F.size(template["bigrams"]))
        licence, quotes = (template[name].alias(name) for name in ("licence", "quotes"))
        return F.struct(
            (-dice).alias("minus_dice"),
            licence,
            start.alias("start"),
            end.alias("end"),
            quotes,
        )

    candidates = F.filter(
        catalogue,
        lambda template: F.size(bigrams).between(template["fewest"], template["most"]),
    )
    return F.array_min(
        F.filter(
            F.transform(candidates, score),
            lambda result: -result["minus_dice"] >= float(threshold),
        )
    )


def _merge_match(tally: Column, match: Column) -> Column:
    """Add ``match`` to ``tally`` unless it overlaps a match for the same licence with an equal or higher score.

    Adding a match also drops the matches it contains whose licence is in its ``quotes``. Earlier matches never end
    later, so comparing starts is enough to test containment. Both arrays are deduplicated by licence and score to keep
    them small: ``seen`` needs only the last duplicate, and ``named`` (the matches to report) only the first.
    """

    def is_contained(other: Column) -> Column:
        return other["start"] >= match["start"]

    def is_duplicate(other: Column) -> Column:
        return (other["licence"] == match["licence"]) & (
            other["minus_dice"] == match["minus_dice"]
        )

    def suppresses_match(other: Column) -> Column:
        overlaps = other["end"] >= match["start"]
        return (
            overlaps
            & (other["licence"] == match["licence"])
            & (other["minus_dice"] <= match["minus_dice"])
        )

    seen = F.concat(
        F.filter(tally["seen"], lambda other: ~is_duplicate(other)), F.array(match)
    )
    remaining = F.filter(
        tally["named"],
        lambda other: ~(
            is_contained(other) & F.array_contains(match["quotes"], other["licence"])
        ),
    )
    reported = evaluate_once(
        remaining,
        lambda matches: F.when(F.exists(matches, is_duplicate), matches).otherwise(
            F.concat(matches, F.array(match))
        ),
    )
    updated_tally = F.struct(seen.alias("seen"), reported.alias("named"))
    return F.when(F.exists(tally["seen"], suppresses_match), tally).otherwise(
        updated_tally
    )
