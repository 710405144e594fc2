"""Compare the predefined queries with brute-force and SQL references on the sample tables."""

from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from orderloom.llm import queries, sql
from tests.llm import test_decontamination, test_jaccard_join, test_suffix_dedup
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def read_texts(data_dir, table="documents"):
    return [
        tuple(row.values())[:2]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def test_near_duplicate_groups(spark, data_dir):
    expected = test_jaccard_join.brute_force_jaccard_clusters(
        read_texts(data_dir), 4, 0.85
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, data_dir)) == expected
    )


def test_repeated_passages(spark, data_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in test_suffix_dedup.brute_force_suffix_dedup(
            read_texts(data_dir), 50
        )
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == expected


def test_benchmark_overlap(spark, data_dir):
    reference_rows = test_decontamination.brute_force_contamination(
        read_texts(data_dir), read_texts(data_dir, "benchmark"), 10
    )
    expected = [
        (
            doc_id,
            size,
            len(matched_positions),
            len(matched_items),
            sha256(",".join(matched_items).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, size, matched_positions, matched_items, contaminated in reference_rows
    ]
    assert collect_sorted_rows(queries.benchmark_overlap(spark, data_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
    ],
    ids=["near_duplicate_groups", "benchmark_overlap", "repeated_passages"],
)
def test_exact_queries_match_reference_sql(spark, data_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    assert_same_rows(query(spark, data_dir).toArrow(), connection, statement)
