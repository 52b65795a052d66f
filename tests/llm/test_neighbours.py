"""Test nearest-neighbour search against a brute-force reference implementation."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendframe.llm import jobs
from lendframe.llm.neighbours import (
    build_index,
    calibrate_leaf_count,
    find_nearest_neighbours,
    search,
)
from tests.llm import support
from tests.llm.support import make_partitioned_df

VECTORS_DDL = "vec_id long, embedding array<float>"


def make_vector_df(spark, matrix):
    return make_partitioned_df(spark, list(enumerate(matrix.tolist())), VECTORS_DDL)


def collect_neighbours(result):
    neighbours_by_query = defaultdict(list)
    for row in sorted(result.collect()):
        assert row.rank == len(neighbours_by_query[row.query_id]) + 1
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
    return neighbours_by_query


def compute_recall(result, matrix, query_ids):
    neighbours_by_query = collect_neighbours(result)
    matrix = matrix.astype(np.float64)
    hits = 0
    assert sorted(neighbours_by_query) == list(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        scores = (matrix * matrix[query_id]).sum(axis=1)
        neighbour_ids = [vec_id for vec_id, _ in neighbours]
        assert len(set(neighbour_ids) - {query_id}) == 20
        assert [score for _, score in neighbours] == pytest.approx(
            scores[neighbour_ids], rel=1e-12
        )
        assert neighbours == sorted(neighbours, key=lambda pair: (-pair[1], pair[0]))
        scores[query_id] = -math.inf
        hits += len(set(neighbour_ids) & set(np.argsort(-scores, kind="stable")[:20]))
    return hits / (20 * len(neighbours_by_query))


def test_search_probes_few_leaves_for_clustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 24))
    matrix = centres[rng.integers(60, size=6000)] + 0.3 * rng.standard_normal(
        (6000, 24)
    )
    matrix = (matrix * rng.uniform(0.5, 2, (6000, 1))).astype(np.float32)
    vectors = make_vector_df(spark, matrix)
    index = build_index(vectors, k=20, leaf_rows=40, sample_values=24 * 2000)
    queries = vectors.filter("vec_id % 10 = 0")
    leaf_count = calibrate_leaf_count(index, queries, 0.95, sample_queries=100)
    assert index.rows.count() == len(matrix)
    assert leaf_count * index.leaf_sizes.mean() < 0.25 * len(matrix)
    assert (
        compute_recall(search(index, queries, leaf_count), matrix, range(0, 6000, 10))
        >= 0.9
    )


def test_search_handles_duplicate_vectors_and_is_independent_of_tile_size(spark):
    matrix = np.random.default_rng(2).standard_normal((900, 8)).astype(np.float32)
    matrix[::3] = 3 * matrix[0]
    vectors = make_vector_df(spark, matrix)
    index = build_index(vectors, k=20, trees=2)
    queries = vectors.filter("vec_id % 20 = 0")
    leaf_count = calibrate_leaf_count(index, queries, 1.0)
    assert (
        compute_recall(search(index, queries, leaf_count), matrix, range(0, 900, 20))
        == 1
    )
    assert collect_neighbours(
        search(index, queries, leaf_count, tile_rows=16)
    ) == collect_neighbours(search(index, queries, leaf_count))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (3, [-1.0, 0.0]),
        (3, [-4.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors = make_partitioned_df(
        spark,
        [
            *valid_rows,
            *[(20, vector) for vector in invalid_vectors],
            (None, [9.0, 9.0]),
        ],
        VECTORS_DDL,
    )
    vectors = support.with_conflicting_columns(vectors, "leaves", "score", "rank")
    actual = collect_neighbours(
        find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
    )
    assert actual == {0: [(1, 2.0), (2, 2.0), (3, -1.0)]}


def test_returns_no_neighbours_for_empty_input_or_self_match(spark):
    empty_df = make_partitioned_df(spark, [], VECTORS_DDL)
    single_row_df = make_partitioned_df(spark, [(0, [1.0])], VECTORS_DDL)
    for candidates, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert find_nearest_neighbours(candidates, queries).collect() == []


def test_job_meets_recall_threshold_on_sample_embeddings(spark, training_dir):
    table = pq.read_table(f"{training_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(
            jobs.embedding_neighbours(spark, training_dir),
            matrix,
            range(0, len(matrix), 20),
        )
        >= 0.9
    )
