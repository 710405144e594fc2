import random
from fractions import Fraction
from itertools import combinations

import pytest

from orderloom.llm import jaccard_join as module
from orderloom.llm.jaccard_join import jaccard_join
from tests.llm.support import documents, apply_random_edits, words
from tests.support import collect_sorted_rows


def brute_force_jaccard_clusters(rows, width, threshold):
    rows = [
        (doc_id, (text or "").encode().lower().split())
        for doc_id, text in rows
        if doc_id is not None
    ]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for _, tokens in rows
    ]
    components = [{row} for row in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if (overlap := len(shingle_sets[a] & shingle_sets[b])) and Fraction(
            overlap, len(shingle_sets[a] | shingle_sets[b])
        ) >= Fraction(str(threshold)):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if components[a] is not components[b]:
                for row in (merged := components[a] | components[b]):
                    components[row] = merged
    component_ids = [min(rows[row][0] for row in component) for component in components]
    return sorted(
        zip(
            [doc_id for doc_id, _ in rows],
            map(len, shingle_sets),
            component_ids,
            link_counts,
        )
    )


def make_near_duplicates(seed):
    rng = random.Random(seed)
    originals = [words(rng, size, 40) for size in (6, 30, 80, 80, 200, 400)]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(7), 40)
        for _ in range(300)
    ]
    chain_tokens = words(rng, 300)
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 200, 5)]
    return list(zip(rng.sample(range(-1000, 2**40), len(texts)), texts))


def test_threshold_is_inclusive(spark):
    shared_tokens = [f"s{i}" for i in range(17)]
    rows = [
        (1, [*shared_tokens, "a", "b"]),
        (2, [*shared_tokens, "c"]),
        (3, [*shared_tokens, "d", "e", "f"]),
    ]
    result_df = jaccard_join(
        documents(spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in rows]),
        1,
        0.85,
    )
    assert collect_sorted_rows(result_df) == [
        (1, 19, 1, 1),
        (2, 18, 1, 1),
        (3, 20, 3, 0),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "cell_sets"), [(4, 0.85, 512), (5, 0.8, 7), (2, 0.5, 3)]
)
def test_matches_brute_force(spark, width, threshold, cell_sets):
    rows = make_near_duplicates(width)
    result_df = jaccard_join(
        documents(spark, rows), width, threshold, cell_sets=cell_sets
    )
    assert collect_sorted_rows(result_df) == brute_force_jaccard_clusters(
        rows, width, threshold
    )


def test_components_are_the_same_without_link_counts_or_broadcasts(spark, no_broadcast):
    rows = make_near_duplicates(0)
    result_df = jaccard_join(documents(spark, rows), count_links=False, cell_sets=9)
    assert collect_sorted_rows(result_df) == [
        row[:3] for row in brute_force_jaccard_clusters(rows, 5, 0.8)
    ]


def test_handles_edge_case_rows(spark):
    long_text = words(random.Random(0), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, "a b"),
        (4, "A\vb"),
        (5, " a  B\r"),
        (6, "a b c"),
    ]
    rows += [
        (7, "É"),
        (8, "é"),
        (9, "x y"),
        (9, "x y"),
        (10, "a\u00a0b"),
        (11, "a b\0"),
    ]
    rows += [(12, " ".join(long_text)), (13, " ".join(long_text[500:]))]
    assert collect_sorted_rows(
        jaccard_join(documents(spark, rows), 4, 0.85)
    ) == brute_force_jaccard_clusters(rows, 4, 0.85)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(jaccard_join(documents(spark, []))) == []


def test_prunes_cell_pairs_close_to_same_pivot(spark):
    text = " ".join(words(random.Random(0), 200))
    threshold = Fraction(4, 5)
    docs = documents(
        spark, [(doc_id, f"{text} page{doc_id}") for doc_id in range(2000)]
    )
    cells = module._partition_into_cells(
        module._build_ordered_sets(docs, 5, threshold), threshold, True, 10
    ).cache()
    assert cells.count() >= 200
    assert module._find_candidate_cell_pairs(cells).count() < 5 * cells.count()
