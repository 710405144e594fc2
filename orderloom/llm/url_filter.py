"""Classify URLs by rules, falling back to two character-level language models. Uses only DataFrame functions.

One Markov model is trained on the URLs that the rules allow, the other on those they block. Each predicts a character
from the longest sufficiently frequent context, interpolated with shorter contexts using Witten-Bell smoothing. A URL's
score is the per-character log-likelihood ratio of the two models. A fifth of the rule-labelled URLs is held out of
training to calibrate scores into probabilities. URLs are deduplicated before training and scoring.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.frames import evaluate_once
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import ScratchSpace, keep

VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_NUM_FOLDS = 5


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    max_context: int = 4,
    min_context_count: int = 3,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``block_probability`` per page.

    The longest matching rule sets the verdict, with ties resolving to block. If no rule matches, ``rule`` is null and
    the URL is blocked if its probability exceeds ``block_threshold``. ASCII letters in the host are lower-cased. A URL
    that is null or lacks ``://`` gets an empty host and path, but its text is still scored, with no length limit. If
    there are too few held-out URLs to calibrate, the raw score is used as the log-odds. If no rule matches any URL,
    all URLs are allowed. Every input row produces a result regardless of its id, and other columns are ignored.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"a rule's verdict must be one of {VERDICTS}")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    pages_with_rules = pages.select(
        "page_id",
        F.xxhash64(url).alias("url_key"),
        _ascii_lower(url).alias("url"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    ).withColumn("fit", _match_longest_rule(rules))

    with ScratchSpace(pages.sparkSession) as scratch:
        is_held_out = (F.pmod("url_key", _NUM_FOLDS) == 0).alias("held_out")
        urls = scratch.keep(
            pages_with_rules.select(
                "url_key", "url", F.col("fit.verdict").alias("label"), is_held_out
            ).distinct()
        )
        ngrams = urls.select(
            "url_key",
            "label",
            "held_out",
            F.explode(_url_ngrams(max_context)).alias("gram"),
        )
        log_ratios = scratch.keep(
            _compute_log_likelihood_ratios(
                ngrams, max_context, min_context_count, scratch
            )
        )
        by_url = lookup(
            ngrams, log_ratios, "gram", "inner", spread_by=["url_key"]
        ).groupBy("url_key", "label", "held_out")
        scores = keep(by_url.agg(F.avg("log_ratio").cast("double").alias("score")))

    slope, intercept = _fit_calibration(scores)
    probability = 1 / (1 + F.exp(-(F.col("score") * slope + intercept)))
    verdict = F.coalesce(
        "fit.verdict", F.when(probability > block_threshold, "block").otherwise("allow")
    )
    return lookup(
        pages_with_rules,
        scores.select("url_key", "score"),
        "url_key",
        spread_by=["page_id"],
    ).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "score",
        probability.alias("block_probability"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{host}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _url_ngrams(max_context: int) -> Column:
    """Build an n-gram for each URL character and the end marker, including the preceding ``max_context`` characters."""

    def build_ngrams(characters: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(characters) - max_context)
        return F.transform(
            starts,
            lambda start: F.array_join(F.slice(characters, start, max_context + 1), ""),
        )

    return evaluate_once(
        F.split(F.concat(F.lit(_START * max_context), "url", F.lit(_END)), ""),
        build_ngrams,
    )


def _compute_log_likelihood_ratios(
    ngrams: DataFrame, max_context: int, min_context_count: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each distinct n-gram's last character.

    Ratios are cast to decimal so that their sums do not depend on aggregation order.
    """
    train_count_exprs = [
        F.count_if((F.col("label") == verdict) & ~F.col("held_out")).alias(verdict)
        for verdict in VERDICTS
    ]
    suffixes = F.array(
        *[F.right("gram", F.lit(context + 1)) for context in range(max_context + 1)]
    )
    ngram_counts = scratch.keep(ngrams.groupBy("gram").agg(*train_count_exprs))
    ngram_suffixes = ngram_counts.select(
        "*", F.posexplode(suffixes).alias("order", "ending")
    )

    # Window partitions stay small: each context has at most one row per character in the alphabet.
    context = Window.partitionBy(F.left("ending", F.length("ending") - 1))

    def compute_smoothing_terms(verdict: str) -> Column:
        total = F.sum(verdict).over(context)
        distinct_chars = F.count_if(F.col(verdict) > 0).over(context)
        discounted_prob = F.col(verdict) / (total + distinct_chars)
        backoff_weight = distinct_chars / (total + distinct_chars)
        return F.when(
            total >= max(min_context_count, 1),
            F.struct(discounted_prob.alias("own"), backoff_weight.alias("shorter")),
        )

    suffix_counts = ngram_suffixes.groupBy("ending").agg(
        *[F.sum(verdict).alias(verdict) for verdict in VERDICTS]
    )
    model = scratch.keep(
        suffix_counts.select(
            "ending",
            *[compute_smoothing_terms(verdict).alias(verdict) for verdict in VERDICTS],
        )
    )
    smoothing_terms = lookup(
        ngram_suffixes.drop(*VERDICTS), model, "ending", "inner", spread_by=["gram"]
    )
    backoff_chains = smoothing_terms.groupBy("gram").agg(
        F.sort_array(F.collect_list(F.struct("order", *VERDICTS))).alias("steps")
    )

    def interpolate_probability(verdict: str) -> Column:
        non_null_steps = F.array_compact(F.col("steps")[verdict])
        return F.aggregate(
            non_null_steps,
            F.lit(_UNSEEN_CHAR_PROBABILITY),
            lambda acc, step: step["own"] + step["shorter"] * acc,
        )

    log_ratio = F.log(
        interpolate_probability("block") / interpolate_probability("allow")
    )
    return backoff_chains.select(
        "gram", log_ratio.cast("decimal(14,9)").alias("log_ratio")
    )


def _fit_calibration(scores: DataFrame) -> tuple[float, float]:
    """Fit the score-to-log-odds slope and intercept on held-out URLs, assuming Gaussian classes with equal variance."""
    moments = (
        F.count("*").alias("n"),
        F.avg("score").alias("mean"),
        F.var_pop("score").alias("variance"),
    )
    class_stats = sorted(
        scores.filter("held_out AND label IS NOT NULL")
        .groupBy("label")
        .agg(*moments)
        .collect()
    )
    sum_of_squares = sum(stats.n * stats.variance for stats in class_stats)
    if (
        len(class_stats) < 2
        or not sum_of_squares
        or class_stats[1].mean <= class_stats[0].mean
    ):
        return 1.0, 0.0
    allowed, blocked = class_stats
    slope = (blocked.mean - allowed.mean) * (allowed.n + blocked.n) / sum_of_squares
    return (
        slope,
        math.log(blocked.n / allowed.n) - slope * (allowed.mean + blocked.mean) / 2,
    )
