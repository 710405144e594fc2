import random
from itertools import groupby

import numpy as np
import pytest

from orderloom.llm import suffix_sort
from orderloom.llm.suffix_dedup import remove_repeated_passages
from tests.llm.support import documents, apply_random_edits, words
from tests.support import get_query_plan, collect_sorted_rows


def brute_force_suffix_dedup(rows, min_length):
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    first_doc_ids, expected = {}, []
    for doc_id, text in sorted(texts):
        duplicate_mask = [False] * len(text)
        for start in range(len(text) - min_length + 1):
            if (
                first_doc_ids.setdefault(text[start : start + min_length], doc_id)
                < doc_id
            ):
                duplicate_mask[start : start + min_length] = [True] * min_length
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduped_text = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        expected.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], deduped_text)
        )
    return sorted(expected)


def test_requires_min_length_and_keeps_first_occurrence(spark):
    passage = "the quick brown fox jumps over the lazy dog again."
    rows = [
        (7, f"B{passage}B"),
        (-3, f"A{passage}A"),
        (9, f"C{passage[1:]}C"),
        (1, passage[:25]),
        (2, passage[25:]),
    ]
    actual = collect_sorted_rows(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "spans", "kept"
    )
    assert [row for row in actual if row[1]] == [(7, [(1, 51)], b"BB")]


@pytest.mark.parametrize(
    ("length", "hot_seed_count"),
    [(50, 50_000), (50, 3), (7, 20), (2, 50_000), (600, 50_000)],
)
def test_matches_brute_force(spark, length, hot_seed_count):
    rng = random.Random(length)
    originals = [words(rng, rng.randrange(5, 400), 30) for _ in range(12)]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(6), 30)
        for _ in range(120)
    ]
    texts += [
        "".join(rng.choices("a\0é", [30, 1, 1], k=rng.randrange(200)))
        for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    result_df = remove_repeated_passages(
        documents(spark, rows), length, hot_seed_count=hot_seed_count
    )
    assert collect_sorted_rows(result_df) == brute_force_suffix_dedup(rows, length)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(words(random.Random(0), 60_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "x" * 80),
        (3, "x" * 60),
        (3, "x" * 60),
        (3, "y" + "x" * 70),
        (4, "x" * 49),
    ]
    rows += [
        (5, "x" * 300_000),
        (6, long_text),
        (7, long_text[:150_000] + "!" + long_text[150_000:]),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(documents(spark, rows))
    ) == brute_force_suffix_dedup(rows, 50)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeated_passages(documents(spark, []))) == []


def test_expands_spans_to_character_boundaries_and_passes_through_columns(spark):
    # The accented letters in each pair share one of their two UTF-8 bytes.
    docs = documents(
        spark, [(1, "ĩ-middle-é", "fr"), (2, "<é-middle-è>", None)], ", lang string"
    )
    byte_level_df = remove_repeated_passages(docs, 8)
    assert collect_sorted_rows(byte_level_df, "doc_id", "kept")[1] == (2, b"<\xc3\xa8>")
    char_aligned_df = remove_repeated_passages(
        docs, 8, whole_characters=True, carry=["lang", "kept"]
    )
    assert collect_sorted_rows(char_aligned_df) == [
        (1, "fr", 12, [], "ĩ-middle-é".encode()),
        (2, None, 14, [(1, 13)], b"<>"),
    ]


def test_text_shuffle_is_reused_across_passes(spark, data_root):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    )
    result_df.collect()
    assert (
        get_query_plan(result_df).split("== Initial Plan ==")[0].count("ReusedExchange")
        == 2
    )


def test_sort_retries_on_hash_collision(monkeypatch):
    sort_calls = []
    original_merge_sort = suffix_sort._merge_sort
    monkeypatch.setattr(
        suffix_sort,
        "_merge_sort",
        lambda *args: sort_calls.append(1) or original_merge_sort(*args),
    )
    suffixes = np.random.default_rng(3).integers(0, 3, (60, 40), dtype=np.uint8)
    result = suffix_sort.sort_suffixes(suffixes, np.array([0, 60]), modulus=257)
    assert suffixes[np.argsort(result.ranks)].tolist() == sorted(suffixes.tolist())
    assert len(sort_calls) > 1
