"""All addresses here are made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import pytest

from orderloom.llm.queries import URL_RULES
from orderloom.llm.url_filter import UrlRule, filter_urls
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows


def make_pages_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "page_id bigint, url string", rows))


def fit_reference_witten_bell(urls, max_context, min_count):
    def iter_transitions(url):
        padded = "\x02" * max_context + url + "\x03"
        for end in range(max_context, len(padded)):
            yield [
                padded[end - length : end] for length in range(max_context + 1)
            ], padded[end]

    transition_counts = defaultdict(Counter)
    for contexts, character in (
        transition for url in urls for transition in iter_transitions(url)
    ):
        for context in contexts:
            transition_counts[context][character] += 1

    def mean_log_likelihood(url):
        total = 0
        for contexts, character in iter_transitions(url):
            probability = 1 / 256
            for counts in (
                transition_counts[context]
                for context in contexts
                if transition_counts[context].total() >= min_count
            ):
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
            total += math.log(probability)
        return total / (len(url) + 1)

    return mean_log_likelihood


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://WWW.Example.COM/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/fr/http://a.com/\n": (
            "net",
            "/fr/http://a.com/\n",
            "net/fr/",
            "block",
        ),
        "http://a.net/es/"
        + "x" * 50_000: ("a.net", "/es/" + "x" * 50_000, "net/es/", "block"),
        "http://example.com?to=/en/": ("example.com", "", None),
        "http://É.com:80/": ("É.com:80", "/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = [*enumerate(cases), (None, None), (None, None)]
    actual = collect_sorted_rows(
        filter_urls(make_pages_df(spark, rows), URL_RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[1:] if row[3] else row[1:4] for row in actual] == [
        cases[None],
        cases[None],
        *cases.values(),
    ]
    assert {row[4] for row in actual} == {"allow", "block"}


def test_scores_match_reference_markov_models_and_generalise_to_unmatched_urls(
    spark, no_broadcast
):
    rng = random.Random(0)
    topics = {
        "allow": ["garden", "library", "school", "news"],
        "block": ["casino", "pills", "free-bets", "win"],
    }
    expected_verdicts = {}
    for verdict, tld in [("allow", "good"), ("block", "bad")] * 150 + [
        ("allow", "org"),
        ("block", "org"),
    ] * 30:
        host, folder, page = rng.choices(topics[verdict], k=3)
        expected_verdicts[f"http://{host}.{tld}/{folder}/{page}"] = verdict
    urls = list(expected_verdicts)
    rules = [UrlRule("allow", "good"), UrlRule("block", "bad")]
    pages = make_pages_df(spark, enumerate(urls))
    actual = collect_sorted_rows(
        filter_urls(pages, rules, 3, 2), "page_id", "verdict", "score"
    )

    training_urls = [
        url
        for (url,) in pages.filter("pmod(xxhash64(url), 5) != 0")
        .select("url")
        .collect()
    ]
    allow_model, block_model = (
        fit_reference_witten_bell(
            [url for url in training_urls if host_suffix in url], 3, 2
        )
        for host_suffix in (".good/", ".bad/")
    )
    assert [score for *_, score in actual] == pytest.approx(
        [block_model(url) - allow_model(url) for url in urls], abs=1e-6
    )
    assert [verdict for _, verdict, _ in actual] == list(expected_verdicts.values())


@pytest.mark.parametrize("urls", [[], ["http://a.org/"]])
def test_allows_all_urls_without_training_data(spark, urls):
    assert collect_sorted_rows(
        filter_urls(make_pages_df(spark, enumerate(urls)), []), "verdict"
    ) == [("allow",)] * len(urls)
