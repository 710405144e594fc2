"""The corpus here, its insults included, is made up for the tests."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderloom.sources.scratch import keep
from tests.llm.support import with_conflicting_columns, words
from tests.support import make_arrow_table, collect_sorted_rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(corpus_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(0)

    def make_text(num_words=80):
        return " ".join(words(rng, num_words, 300))

    texts, passage, benchmark_text = (
        {i: make_text() for i in range(60)},
        f"é{make_text(60)}é",
        make_text(12),
    )
    texts |= {i: f"{make_text()} you idiot" for i in range(60, 80)}
    texts |= {
        80: texts[0],
        81: f"{texts[1]} more",
        82: f"{make_text()}<{passage}>",
        83: f"start({passage})end",
    }
    texts |= {
        84: texts[2][20:120],
        85: f"{make_text()} {benchmark_text.upper()}",
        86: None,
        87: "",
        None: "no id",
    }
    docs = [
        (doc_id, text, None, ("a", "b", None)[(doc_id or 0) % 3], None)
        for doc_id, text in texts.items()
    ]
    labels = [(i, int(i >= 60)) for i in range(80)]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*docs, docs[5]],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    corpus_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    remaining_ids, dropped_ids_by_stage = set(texts), [
        {None, *range(60, 80)},
        {80, 81},
        {84},
        {85},
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.PIPELINE_STAGES, dropped_ids_by_stage
    ):
        corpus_df, remaining_ids = (
            keep(stage(spark, corpus_df, corpus_dir)),
            remaining_ids - expected,
        )
        assert tuple(corpus_df.columns) == corpus_pipeline.COLUMNS
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(corpus_df, "doc_id")
        } == remaining_ids
    texts[83] = "start()end"
    expected = {
        (doc_id, texts[doc_id], len(texts[doc_id])) for doc_id in remaining_ids - {86}
    }
    assert set(
        collect_sorted_rows(corpus_df, "doc_id", "text", "n_chars")
    ) == expected | {(86, None, None)}

    words_by_source = dict(
        corpus_pipeline.mix_sources(spark, corpus_df, corpus_dir)
        .groupBy("source")
        .sum("taken")
        .collect()
    )
    assert [words_by_source["b"], words_by_source[None]] == pytest.approx(
        [2 * words_by_source["a"], 3 * words_by_source["a"]], abs=2
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        mixed_df.columns == [*corpus_pipeline.COLUMNS, "epoch", "slot", "taken"]
        and mixed_df.isEmpty()
    )
