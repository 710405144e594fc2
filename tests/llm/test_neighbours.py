import math

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.dimension_scan import TopKSearch, VectorBatch
from orderloom.llm.neighbours import nearest_neighbours
from orderloom.llm.queries import similar_embeddings
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows


def make_embeddings_table(ids, vectors):
    return pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )


def assert_high_recall(actual, vectors, query_ids):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(vectors))
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [similarities[row[0], row[2]] for row in actual], abs=1e-12
    )
    assert (
        np.mean(
            [
                score >= np.sort(similarities[query_id])[-5] - 1e-12
                for query_id, _, _, score in actual
            ]
        )
        >= 0.93
    )


def test_recall_on_sample_table(spark, data_root):
    embeddings = (
        spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
        .toArrow()
        .sort_by("vec_id")
    )
    actual = collect_sorted_rows(similar_embeddings(spark, f"{data_root}/sf0.1"))
    assert_high_recall(
        actual,
        np.array(embeddings["embedding"].to_pylist()),
        range(0, len(embeddings), 50),
    )


def test_skewed_inverted_list_and_many_queries_are_split_into_tiles(
    spark, no_broadcast
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 40))[rng.integers(0, 20, 1500)] + rng.normal(
        size=(1500, 40)
    )
    vectors[::3] = vectors[0]
    embeddings = spark.createDataFrame(
        make_embeddings_table(range(1500), list(vectors.astype(np.float32)))
    )
    actual = collect_sorted_rows(
        nearest_neighbours(
            embeddings,
            embeddings.filter("vec_id % 5 = 0"),
            tile_rows=64,
            sample_rows=400,
        )
    )
    assert_high_recall(
        actual, vectors.astype(np.float32).astype(float), range(0, 1500, 5)
    )
    assert [vec_id for query_id, _, vec_id, _ in actual if query_id == 1485] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 0, 0],
    ]
    valid_vectors = [[1, 0], [0, 2], [0, 2], [0, -1e30], [-1, 0], [1, 0]]
    embeddings = make_embeddings_table(
        [1, 2, 2, 3, 4, None, *range(10, 17)], valid_vectors + invalid_vectors
    )
    embeddings = with_conflicting_columns(spark.createDataFrame(embeddings))
    result_df = nearest_neighbours(
        embeddings, embeddings.filter("vec_id = 1 OR vec_id >= 10 OR vec_id IS NULL")
    )
    assert collect_sorted_rows(result_df) == [(1, 1, 2, 0), (1, 2, 3, 0), (1, 3, 4, -1)]
    assert (
        result_df.dtypes == nearest_neighbours(embeddings.limit(0), embeddings).dtypes
    )
    assert (
        collect_sorted_rows(
            nearest_neighbours(embeddings.filter("vec_id = 1"), embeddings.limit(0))
        )
        == []
    )


def test_duplicate_rows_do_not_displace_other_neighbours(spark):
    ids = [*range(60), *[1] * 20, *[2] * 20, *[3] * 20]
    embeddings = spark.createDataFrame(
        make_embeddings_table(ids, [[1, vec_id / 100] for vec_id in ids])
    )
    result_df = nearest_neighbours(
        embeddings, embeddings.filter("vec_id = 0"), k=20, target_recall=1.0
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [
        (rank, rank) for rank in range(1, 21)
    ]


def test_close_neighbour_prunes_other_candidates_in_first_block():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(500, 128))
    vectors[1] = vectors[0] + 0.1 * vectors[1]
    rotation = np.linalg.qr(rng.normal(size=(128, 128)))[0]
    batch = VectorBatch(
        make_embeddings_table(range(500), list(vectors.astype(np.float32))), rotation
    )
    search = TopKSearch(batch, batch, 1, 2.1)
    search.scan(np.array([0]), np.array([1]))
    del batch.blocks[1:]
    assert search.survivors(np.array([0]), np.arange(500))[1].tolist() == [1]
