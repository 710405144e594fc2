import random
import re
from collections import Counter, defaultdict

import pytest

from orderloom.llm import mixing
from tests.llm.support import documents
from tests.support import make_df, get_query_plan, collect_sorted_rows


def plan_mix(spark, rows):
    docs = documents(spark, rows, ", source string")
    doc_sizes = mixing.compute_document_sizes(docs)
    return (
        docs,
        doc_sizes,
        mixing.compute_source_targets(
            doc_sizes, mixing.assign_round_robin_weights(doc_sizes, (1, 2, 3))
        ),
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # A 100-word budget is split by weights 1, 2, 3, 1. "b" hits its cap immediately, and "a" only after redistribution.
    rows = [
        (1, "w " * 45, "Z"),
        (2, "w\v" * 10, "a"),
        (3, "w\u00a0w", "b"),
        (5, None, "b"),
        (6, " ", "b"),
    ]
    rows += [(4, "w " * 22, None), (4, "w " * 22, None), (None, "w", "c")]
    docs, doc_sizes, targets = plan_mix(spark, rows)
    segments = mixing.schedule_mix(doc_sizes, targets, block_words=4).cache()
    assert collect_sorted_rows(
        mixing.count_sampled_words(doc_sizes, targets, segments),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    ) == [
        (1, 45, 45, 33.5, 34),
        (2, 10, 10, 30, 30),
        (3, 1, 1, 3, 3),
        (4, 22, 44, 33.5, 12),
        (4, 22, 44, 33.5, 22),
        (5, 0, 1, 3, 0),
        (6, 0, 1, 3, 0),
    ]
    assert collect_sorted_rows(
        mixing.build_mixed_documents(docs, segments).filter("doc_id > 2"),
        "doc_id",
        "epoch",
        "taken",
        "text",
    ) == [
        *[(3, epoch, 1, "w\u00a0w") for epoch in range(3)],
        (4, 0, 12, " ".join("w" * 12)),
        (4, 0, 22, "w " * 22),
    ]


def test_schedule_interleaves_full_blocks_in_target_proportions(
    spark, configure, no_broadcast
):
    rng = random.Random(0)
    rows = [(i, "w " * rng.randrange(200), rng.choice("aabc")) for i in range(400)] + [
        (-1, "w " * 9000, "a")
    ]
    _, doc_sizes, targets = plan_mix(spark, rows)
    columns = "slot", "offset", "source", "doc_id", "epoch", "first_word", "words"
    segments = collect_sorted_rows(
        mixing.schedule_mix(doc_sizes, targets, block_words=50), *columns
    )

    slot_sources = {}
    slot_sizes = Counter()
    sampled_positions = defaultdict(list)
    for slot, offset, source, doc_id, epoch, first_word, count in segments:
        assert (
            slot_sources.setdefault(slot, source) == source
            and offset == slot_sizes[slot]
        )
        slot_sizes[slot] += count
        sampled_positions[doc_id, epoch] += range(first_word, first_word + count)
    assert sum(count != 50 for count in slot_sizes.values()) <= 3
    assert all(
        positions == list(range(len(positions)))
        for positions in sampled_positions.values()
    )
    for start in range(0, len(slot_sources) - 70, 7):
        window_counts = Counter(list(slot_sources.values())[start : start + 60])
        assert [window_counts[source] for source in "abc"] == pytest.approx(
            [10, 20, 30], abs=3
        )

    configure("spark.sql.shuffle.partitions", "3")
    rerun_df = mixing.schedule_mix(doc_sizes, targets, block_words=50)
    assert collect_sorted_rows(rerun_df, *columns) == segments
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_query_plan(rerun_df))


@pytest.mark.parametrize("rows", [[], [(1, "", "a"), (2, "no weight", "b")]])
def test_samples_nothing_from_empty_or_unweighted_sources(spark, rows):
    doc_sizes = mixing.compute_document_sizes(documents(spark, rows, ", source string"))
    targets = mixing.compute_source_targets(
        doc_sizes, make_df(spark, "source string, weight double", [("a", 1.0)])
    )
    result_df = mixing.count_sampled_words(
        doc_sizes, targets, mixing.schedule_mix(doc_sizes, targets)
    )
    assert collect_sorted_rows(result_df, "target", "taken") == [(0, 0)] * len(rows)


def test_heavily_duplicated_rows_are_each_sampled_once(spark, no_broadcast):
    docs, doc_sizes, targets = plan_mix(spark, [(1, "one two", "a")] * 30_000)
    mixed_df = mixing.build_mixed_documents(
        docs, mixing.schedule_mix(doc_sizes, targets)
    )
    assert collect_sorted_rows(
        mixed_df.groupBy("doc_id", "epoch", "taken", "text").count()
    ) == [(1, 0, 2, "one two", 30_000)]
