import random
import re

import numpy as np
import pytest

from orderloom.llm.arrays import BlockReader
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.wu_manber import PatternSet
from tests.llm.support import documents, apply_random_edits, words
from tests.support import make_df, collect_sorted_rows


def brute_force_contamination(rows, items, width):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    ngram_index = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - width + 1, bool(tokens))):
            ngram_index.setdefault(tuple(tokens[start : start + width]), set()).add(
                "" if item_id is None else str(item_id)
            )
    expected = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for start in range(len(tokens)):
            for end in range(start + 1, min(start + width, len(tokens)) + 1):
                if item_ids := ngram_index.get(tuple(tokens[start:end])):
                    matched_positions = matched_positions.union(range(start, end))
                    matched_items = matched_items | item_ids
        expected.append(
            (
                doc_id,
                len(tokens),
                sorted(matched_positions),
                sorted(matched_items),
                bool(matched_positions),
            )
        )
    return expected


def search(spark, rows, items, *options):
    benchmark = make_df(spark, "item_id bigint, text string", items)
    return collect_sorted_rows(
        find_contamination(documents(spark, rows), benchmark, *options)
    )


@pytest.mark.parametrize(("width", "shard_bytes"), [(10, 1 << 20), (3, 1500)])
def test_matches_brute_force(spark, width, shard_bytes):
    rng = random.Random(width)
    items = [words(rng, rng.choice([2, 3, 9, 10, 11, 40]), 30) for _ in range(60)]
    texts = [
        apply_random_edits(
            rng, rng.choice(items) + words(rng, 90, 30) + rng.choice(items), 6, 30
        )
        for _ in range(200)
    ]
    rows = [(0, texts[0]), *enumerate(texts)]
    items = list(enumerate(map(" ".join, items + items[:5])))
    assert search(spark, rows, items, width, shard_bytes) == brute_force_contamination(
        rows, items, width
    )


def test_handles_edge_case_rows(spark):
    items = [
        (10, "Été, b_c!"),
        (9, "ÉTé b c"),
        (9, "z"),
        (None, "x y"),
        (3, None),
        (4, " ... "),
    ]
    rows = [
        (None, "z"),
        (1, None),
        (2, ""),
        (3, "x"),
        (4, "y zz"),
        (5, "(ÉTé\tB\0c)"),
        (6, "été b c"),
        (7, "x\n--y"),
    ]
    rows.append((8, "a " * 50_000 + "x y"))
    assert search(spark, rows, items) == brute_force_contamination(rows, items, 10)
    assert search(spark, rows, []) == brute_force_contamination(rows, [], 10)
    assert search(spark, [], items) == []


def test_wu_manber_shifts_skip_most_positions(monkeypatch):
    rng = np.random.default_rng(0)
    probe_counts = []
    original_read = BlockReader.read
    text = rng.integers(97, 123, 200_000, dtype=np.uint8)
    patterns = PatternSet(text[-5000:], np.arange(0, 5000, 50), np.full(100, 50))
    monkeypatch.setattr(
        BlockReader,
        "read",
        lambda self, offsets, lengths: probe_counts.append(len(offsets))
        or original_read(self, offsets, lengths),
    )
    assert sorted(patterns.find(text)[0]) == list(range(195_000, 200_000, 50))
    assert sum(probe_counts) < len(text) / 20
