"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from hitmill.llm import neighbours
from hitmill.llm.kmeans_tree import KMeansTree
from hitmill.llm.neighbours import (
    build_index,
    calibrate_leaf_probes,
    nearest_neighbours,
)
from hitmill.llm.queries import similar_vectors
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, make_df

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count):
    rng = np.random.RandomState(0)
    centroids = rng.standard_normal((40, 12)) * 4
    noise = rng.standard_normal((count, 12))
    return (centroids[rng.randint(40, size=count)] + noise).astype(np.float32)


def compute_recall(result_df, matrix, query_ids, k=10):
    rows, hits = sorted(result_df.collect()), 0
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        distances = np.linalg.norm(matrix.astype(float) - matrix[query_id], axis=1)
        distances[query_id] = np.inf
        top_k = [(row.score, row.vec_id) for row in rows[i * k : (i + 1) * k]]
        assert top_k == sorted(top_k)
        assert all(
            math.isclose(score, distances[vec_id], rel_tol=1e-12)
            for score, vec_id in top_k
        )
        hits += len(
            {vec_id for _, vec_id in top_k}
            & set(np.argsort(distances, kind="stable")[:k])
        )
    return hits / len(rows)


def test_best_bin_first_visits_every_leaf_once():
    sample = make_clustered_vectors(500).astype(float)
    tree = KMeansTree.fit(sample, branching=4, leaf_size=8)
    assert sorted(tree.best_bins(sample[0])) == list(range(tree.leaves))
    assert set(tree.leaves_of(sample)) <= set(range(tree.leaves))


def test_clustered_data_needs_few_probes_even_for_uncalibrated_queries(spark):
    matrix = make_clustered_vectors(4_000)
    vectors_df = make_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, max_sample=1_500, branching=8)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    assert index.leaf_sizes.sum() == 4_000
    n_probes = calibrate_leaf_probes(index, queries_df.limit(50).toArrow(), 10, 0.95)
    assert n_probes < len(index.leaf_sizes) / 5
    result_df = nearest_neighbours(
        index, queries_df, max_calibration_queries=50, block_rows=150
    )
    assert compute_recall(result_df, matrix, range(0, 4_000, 10)) >= 0.9


def test_vectors_are_shuffled_only_for_queries_that_probe_them(spark, monkeypatch):
    original_with_blocks = neighbours._with_blocks
    captured_dfs = []

    def with_blocks_spy(*args):
        captured_dfs.extend(original_with_blocks(*args))
        return captured_dfs

    monkeypatch.setattr(neighbours, "_with_blocks", with_blocks_spy)
    matrix = make_clustered_vectors(4_000)
    vectors_df = make_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    result_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id < 1000"), block_rows=50
    )
    assert compute_recall(result_df, matrix, range(1_000)) >= 0.9
    probes_df, indexed_df = captured_dfs
    assert probes_df.groupBy("cell", "block").count().filter("count > 100").isEmpty()
    # The queries fill 20 blocks, so full replication would copy each vector 20 times.
    assert indexed_df.count() < 5 * len(matrix)


def test_splits_skewed_leaf_and_breaks_ties_by_lowest_id(spark):
    matrix = make_clustered_vectors(900)
    matrix[::3] = matrix[0]
    vectors_df = make_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    result_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 3"), 3, block_rows=40
    )
    assert_rows_equal(result_df, [(3, 1, 0, 0.0), (3, 2, 6, 0.0), (3, 3, 9, 0.0)])


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (10, [3.0, 0.0]),
        *[(11, [0.0, 4.0])] * 2,
    ]
    vectors_df = with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))
    result_df = nearest_neighbours(build_index(vectors_df), vectors_df)
    assert_rows_equal(result_df, [(10, 1, 11, 5.0), (11, 1, 10, 5.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors_df = make_df(spark, rows, VECTOR_SCHEMA)
    assert nearest_neighbours(build_index(vectors_df), vectors_df).count() == 0


def test_query_meets_recall_target(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(
            similar_vectors(spark, large_dir), matrix, range(0, len(matrix), 100)
        )
        >= 0.9
    )
