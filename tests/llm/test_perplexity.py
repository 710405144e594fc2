import math
import random
from collections import Counter, defaultdict

import pytest

from orderloom.llm.kneser_ney import (
    END,
    FALLBACK_DISCOUNTS,
    START,
    KneserNeyModel,
    estimate_discounts,
)
from orderloom.llm.perplexity import classify_quality
from orderloom.llm.queries import document_quality
from tests.llm.support import documents, words
from tests.support import make_df, collect_sorted_rows


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts if text for ngram in self.grams(text))
        for n in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *estimate_discounts(
                    *(counts_of_counts[count] for count in range(1, 5))
                ),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = START * (self.order - 1) + (text or "").encode() + END
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discounts = {
            other: self.discounts[len(ngram)][min(count, 3)]
            for other, count in counts.items()
        }
        return (
            counts.get(ngram, 0)
            - discounts.get(ngram, 0)
            + sum(discounts.values()) * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        ngram_counts = Counter(self.grams(text))
        return math.exp(
            -sum(
                count * math.log(self.probability(ngram))
                for ngram, count in ngram_counts.items()
            )
            / ngram_counts.total()
        )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts(100, 0, 20, 10)
        == estimate_discounts(100, 1, 90, 10)
        == list(FALLBACK_DISCOUNTS)
    )


@pytest.mark.parametrize("order", [3, 5])
def test_perplexities_and_thresholds_match_reference_model(spark, no_broadcast, order):
    rng = random.Random(order)
    training_texts = [" ".join(words(rng, 40, 900)) for _ in range(30)] + [None, ""]
    texts = [" ".join(words(rng, 30, 2000)) for _ in range(30)] + [
        None,
        "",
        "é📦\0",
        "w1 w2 " * 400_000,
    ]
    rows = [
        (doc_id, text, ("en", "de", None)[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    rows.append(rows[-1])
    model = KneserNeyModel.train(documents(spark, enumerate(training_texts)), order)
    actual = collect_sorted_rows(
        classify_quality(
            documents(spark, [*rows, (None, "x", "en")], ", lang string"),
            model,
            0.5,
            1.1,
        )
    )

    reference = ReferenceKneserNey(training_texts, order)
    assert sum(
        reference.probability(b"w12 "[1 - order :] + bytes([byte]))
        for byte in range(256)
    ) == pytest.approx(1)
    assert [row[2] for row in actual] == pytest.approx(
        [reference.perplexity(text) for _, text, _ in rows], rel=1e-5
    )
    for _, lang, perplexity, threshold, keep in actual:
        perplexities = sorted(row[2] for row in actual if row[1] == lang)
        assert threshold == pytest.approx(
            1.1 * perplexities[(len(perplexities) - 1) // 2], abs=2e-4
        )
        assert keep == (perplexity <= threshold)


def test_calibrates_tolerance_per_language_from_labels(spark):
    rng = random.Random(0)
    model = KneserNeyModel.train(
        documents(spark, enumerate(" ".join(words(rng, 200, 50)) for _ in range(30)))
    )
    texts = [
        " ".join(words(rng, 200, 50) + words(rng, doc_id // 3)) for doc_id in range(90)
    ]
    rows = [
        (doc_id, text, ("en", None, "de")[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    quality_by_id = {
        doc_id: int(doc_id < (54 if lang else 75))
        for doc_id, _, lang in rows
        if lang != "de"
    }
    labels = make_df(
        spark,
        "doc_id bigint, quality int",
        [*quality_by_id.items(), (0, 0), (2, None), (None, 1)],
    )
    actual = collect_sorted_rows(
        classify_quality(documents(spark, rows, ", lang string"), model, labels=labels)
    )
    tolerances = {}
    for lang in ("en", None, "de"):
        perplexities = {row[0]: row[2] for row in actual if row[1] == lang}
        median = (
            math.ceil(
                sorted(perplexities.values())[(len(perplexities) - 1) // 2] * 10_000
            )
            / 10_000
        )
        _, _, tolerances[lang] = min(
            (
                sum(
                    (perplexities[doc_id] <= median * factor) != quality_by_id[doc_id]
                    for doc_id in perplexities
                    if doc_id in quality_by_id
                ),
                distance,
                factor,
            )
            for distance, factor in (
                (abs(percent - 150), percent / 100) for percent in range(100, 400)
            )
        )
        assert [row[3] for row in actual if row[1] == lang] == pytest.approx(
            [median * tolerances[lang]] * len(perplexities)
        )
    assert tolerances["en"] < tolerances[None] < tolerances["de"] == 1.5


def test_empty_tables(spark):
    empty_df = documents(spark, [], ", lang string")
    uniform_model = KneserNeyModel.train(empty_df)
    assert collect_sorted_rows(classify_quality(empty_df, uniform_model)) == []
    (row,) = classify_quality(
        documents(spark, [(1, "text", "en")], ", lang string"), uniform_model
    ).collect()
    assert (row.perplexity, row.keep) == (pytest.approx(256), True)


def test_keeps_high_quality_and_drops_most_low_quality_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    classified_df = document_quality(spark, f"{data_root}/sf0.01").join(
        labels, "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_rows(classified_df, "quality", "keep"))
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > 3 * confusion_matrix[0, True]
    )
