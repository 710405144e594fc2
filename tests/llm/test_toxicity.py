"""The insults here are made up for the tests."""

import math
import pickle
import random
import time
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm import subsequence_kernel as kernel
from orderloom.llm.queries import toxicity_scores
from orderloom.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import documents, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

INSULTS = ["idiot", "moron", "stupid", "worthless"]
NEUTRAL_WORDS = "you are a the such what idea idiom morning more student studio worth less kind good friend person".split()


def train(spark, rows, **options):
    labels = make_df(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, label) for doc_id, (_, label) in enumerate(rows)],
    )
    docs = documents(spark, enumerate(text for text, _ in rows))
    return train_toxicity(docs, with_conflicting_columns(labels), **options)


@pytest.fixture(scope="module")
def machine(spark):
    rng = random.Random(0)
    rows = [(None, 1), ("", 0), ("!!!", 1), ("idiot", None)]
    for i in range(300):
        sentence = rng.choices(NEUTRAL_WORDS, k=6) + rng.choices(INSULTS, k=i % 3 == 0)
        rows.append((" ".join(rng.sample(sentence, len(sentence))), int(i % 3 == 0)))
    return train(spark, rows)


def test_kernel_matches_brute_force_sum_over_subsequences():
    def extract_features(string):
        padded, weights = b" " + string + b" ", Counter()
        for positions in combinations(range(len(padded)), kernel.SUBSEQUENCE_BYTES):
            if (
                skipped := positions[-1] - positions[0] + 1 - len(positions)
            ) <= kernel.MAX_SKIPPED:
                weights[bytes(padded[position] for position in positions)] += (
                    kernel.DECAY**skipped
                )
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    landmarks = [b"idiot", b"banana", b"a"]
    strings = [b"idxiot", b"ananas", b"a", "été".encode(), b"banana"]
    expected = [
        [
            sum(
                weight * extract_features(landmark).get(key, 0)
                for key, weight in extract_features(string).items()
            )
            for landmark in landmarks
        ]
        for string in strings
    ]
    actual = kernel.Landmarks(landmarks).project(
        kernel.to_text_buffer(strings), np.eye(3)
    )
    assert actual == pytest.approx(np.array(expected) ** kernel.DEGREE, abs=1e-5)


def test_detects_insults_with_gaps_and_inserted_characters(spark, machine):
    toxic = [
        "What an IDIOT!",
        "you i d i o t",
        "m.o.r.o.n",
        "stu-pid person",
        "stuupid",
        "worthxless",
        "you,moron",
    ]
    clean = [
        "what a good idea",
        "a kind student",
        "worth more",
        "an idiom",
        "entirely unseen vocabulary",
        "i d e a",
    ]
    actual = collect_sorted_rows(
        score_toxicity(documents(spark, enumerate(toxic + clean)), machine),
        "doc_id",
        "predicted",
    )
    assert {text: predicted for text, (_, predicted) in zip(toxic + clean, actual)} == {
        text: int(text in toxic) for text in toxic + clean
    }


def test_detects_insults_split_by_space(spark, machine):
    # The split insults are synthetic test data.
    split_insults = [
        (f"such a {word[:offset]} {word[offset:]} person", word)
        for word in INSULTS
        for offset in range(1, len(word))
    ]
    toxic = [(text, word) for text, word in split_insults if "worth less" not in text]
    clean = ["worth less", "a stu dent", "stu. Pid", "stu", "pid"]
    actual = collect_sorted_rows(
        score_toxicity(
            documents(spark, enumerate([text for text, _ in toxic] + clean)), machine
        )
    )
    assert [row[2:] for row in actual[: len(toxic)]] == [(1, word) for _, word in toxic]
    assert [row[2] for row in actual[len(toxic) :]] == [0] * len(clean)


@pytest.mark.parametrize("least", [-1, 0, 1, 100])
def test_pruning_keeps_all_strings_above_margin(machine, least):
    rng = random.Random(0)
    parts = [
        word[start:end]
        for word in [*INSULTS, *NEUTRAL_WORDS, "été"]
        for start, end in [(0, 3), (0, None), (-3, None)]
    ]
    strings = kernel.to_text_buffer(
        ["".join(rng.choices(parts, k=rng.randint(1, 3))).encode() for _ in range(5000)]
    )
    expected, (indices, margins) = machine.machine.margins(
        strings
    ), machine.machine.above(strings, least)
    assert indices.tolist() == np.flatnonzero(expected > least).tolist()
    assert margins == pytest.approx(expected[indices], abs=1e-4)


@pytest.mark.parametrize("least", [-1.2, 0, 1])
def test_pruning_keeps_all_ranges_above_margin(machine, least):
    text = "".join(
        random.Random(0).choices([*INSULTS, *NEUTRAL_WORDS, "été", "idiot" * 15], k=60)
    ).encode()
    spans = [
        (start, length)
        for start in range(len(text))
        for length in (*range(1, 11), 32, 64, 65)
    ]
    starts, lengths = np.array([span for span in spans if sum(span) <= len(text)]).T
    expected = machine.machine.margins(
        kernel.to_text_buffer(
            [text[offset : offset + size] for offset, size in zip(starts, lengths)]
        )
    )
    indices, margins = machine.machine.ranges_above(
        np.frombuffer(text, np.uint8), starts, lengths, least
    )
    assert (
        len(indices) and indices.tolist() == np.flatnonzero(expected > least).tolist()
    )
    assert margins == pytest.approx(expected[indices], abs=1e-4)


def make_ill_conditioned_model(syllables):
    """Return a model whose large coefficients cancel across similar landmarks, and synthetic words from the same syllables."""
    rng = random.Random(0)
    words = list(
        dict.fromkeys(
            "".join(rng.choices(syllables, k=rng.randint(2, 7))).encode()
            for _ in range(6000)
        )
    )
    labels = np.where(np.arange(2000) < 20, 1, -1)
    return (
        kernel.KernelMachine.fit(
            kernel.Landmarks(words[:384]), words[:2000], labels, np.full(2000, 100)
        ),
        words,
    )


def test_pruning_skips_most_kernel_evaluations_when_coefficients_cancel(monkeypatch):
    model, words = make_ill_conditioned_model("th he an er on re in ed".split())
    expected = model.margins(kernel.to_text_buffer(words))
    projected_counts = []
    original_project = model.landmarks.project

    def project_spy(strings, weights):
        projected_counts.append(len(strings.lengths))
        return original_project(strings, weights)

    monkeypatch.setattr(model.landmarks, "project", project_spy)
    indices, margins = model.above(kernel.to_text_buffer(words), 0.5)
    assert len(indices) and indices.tolist() == np.flatnonzero(expected > 0.5).tolist()
    assert margins == pytest.approx(expected[indices], abs=1e-4)
    assert sum(projected_counts) < len(words) / 10


@pytest.mark.parametrize("least", [-1.5, -1.2, -1, 0, 0.5])
def test_pruning_with_negative_landmarks_keeps_all_strings_above_margin(least):
    # The digits have the same low bits as "q" and "r", and the long repeats overflow 16-bit sums.
    model, words = make_ill_conditioned_model("qr 12 q2 1r an é aa".split())
    strings = kernel.to_text_buffer(
        words + [word * repeats for word in words[:20] for repeats in (2, 5, 300)]
    )
    indices, _ = model.above(strings, least)
    assert (
        len(indices)
        and indices.tolist() == np.flatnonzero(model.margins(strings) > least).tolist()
    )


def test_pickle_round_trip_preserves_scores_and_speed():
    model, words = make_ill_conditioned_model("th he an er on re in ed".split())
    unpickled_model = pickle.loads(pickle.dumps(model))
    strings = kernel.to_text_buffer(words)

    def measure_cpu_seconds(scorer):
        start = time.thread_time()
        scorer.margins(strings)
        return time.thread_time() - start

    assert unpickled_model.margins(strings).tolist() == model.margins(strings).tolist()
    assert (
        min(
            measure_cpu_seconds(unpickled_model) / measure_cpu_seconds(model)
            for _ in range(3)
        )
        < 2
    )


def test_projection_skips_landmarks_without_matching_subsequence():
    rng = random.Random(0)
    words = [bytes(rng.choices(range(97, 123), k=30)) for _ in range(512)]
    landmarks = kernel.Landmarks(words[:384])
    strings = kernel.to_text_buffer(words[384:])
    landmarks.project(strings, np.ones(384))
    tracemalloc.start()
    landmarks.project(strings, np.ones(384))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4_000_000


def test_detects_single_obfuscated_insult_when_trained_on_two_per_example(spark):
    rng, rows = random.Random(0), []
    for i in range(600):
        sentence = rng.choices(NEUTRAL_WORDS, k=6) + rng.choices(
            INSULTS, k=2 * (i % 3 == 0)
        )
        rows.append((" ".join(rng.sample(sentence, len(sentence))), int(i % 3 == 0)))
    texts = [
        "a good idiot",
        "a good idxiot",
        "such a worthlless person",
        "a good idiom",
        "such a student",
    ]
    actual = collect_sorted_rows(
        score_toxicity(documents(spark, enumerate(texts)), train(spark, rows))
    )
    assert [predicted for _, _, predicted, _ in actual] == [1, 1, 1, 0, 0]
    assert actual[0][1] == actual[1][1]


def test_handles_edge_case_rows(spark, machine):
    rows = [
        (None, "idiot"),
        (1, None),
        (2, ""),
        (3, "?!"),
        (3, "?!"),
        (4, "i d"),
        (5, "i o t"),
        (6, "q" * 100_000),
    ]
    rows.append((7, "good friend. " * 100_000 + "idiot"))
    actual = collect_sorted_rows(score_toxicity(documents(spark, rows), machine))
    assert [predicted for _, _, predicted, _ in actual] == [1, 0, 0, 0, 0, 0, 0, 0, 1]
    assert (
        actual[0][1:] == actual[-1][1:]
        and actual[0][3] == "idiot"
        and actual[1][3] is None
    )
    assert all(0 < score < 1 for _, score, _, _ in actual)
    assert collect_sorted_rows(score_toxicity(documents(spark, []), machine)) == []


@pytest.mark.parametrize(
    ("rows", "predicted"), [([], 0), ([("good", 0)], 0), ([("idiot", 1)] * 3, 1)]
)
def test_trains_on_empty_or_single_class_data(spark, rows, predicted):
    assert (
        score_toxicity(documents(spark, [(1, "idiot")]), train(spark, rows))
        .first()
        .predicted
        == predicted
    )


def test_held_out_accuracy(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = Counter(collect_sorted_rows(held_out_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )
