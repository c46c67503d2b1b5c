"""Tests for vantage-point tree search, checked against brute-force k-nearest neighbors."""

import math

import numpy as np
import pytest

from caregap.llm import queries
from caregap.llm.neighbors import find_nearest_neighbors, compute_recall
from caregap.llm.vantage_tree import VantagePointTree

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
NEIGHBORS_SCHEMA = "query_id long, rank int, vec_id long, distance double"


def brute_force_knn(rows, query_rows, k: int) -> list[tuple]:
    return [
        (query_id, rank, vec_id, distance)
        for query_id, query in sorted(query_rows)
        for rank, (distance, vec_id) in enumerate(
            sorted((math.dist(query, v), i) for i, v in rows if i != query_id)[:k], 1
        )
    ]


def assert_same_neighbors(actual, expected) -> None:
    rows = sorted(actual.collect())
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert [row[3] for row in rows] == pytest.approx(
        [row[3] for row in expected], rel=1e-14
    )


def test_pruning_reduces_comparisons_and_approximation_error_is_bounded():
    vectors = np.random.default_rng(1).random((4000, 4))
    ids = np.arange(4000)
    tree = VantagePointTree(ids, vectors, 16)
    exact, approximate = (
        tree.search(ids[:50], vectors[:50], 5, factor) for factor in (1, 3)
    )
    rows = list(enumerate(vectors.tolist()))
    assert exact.neighbors.ravel().tolist() == [
        row[2] for row in brute_force_knn(rows, rows[:50], 5)
    ]
    assert approximate.compared < exact.compared < 0.1 * 50 * 4000
    assert (approximate.distances <= 3 * exact.distances).all()


def test_factor_one_is_exact_across_shards_with_ties_and_duplicates(table):
    grid = np.random.default_rng(2).integers(1, 5, (400, 3)).astype(float).tolist()
    rows = list(enumerate([*grid, *[[2.0, 2.0, 2.0]] * 200]))
    vectors = table(VECTORS_SCHEMA, rows)
    actual = find_nearest_neighbors(
        vectors, vectors.filter("vec_id % 3 = 0"), 10, 1, 300, leaf_size=4
    )
    assert_same_neighbors(actual, brute_force_knn(rows, rows[::3], 10))


def test_routing_prunes_most_leaves_without_missing_neighbors():
    vectors = np.random.default_rng(3).random((4000, 4))
    routing_tree = VantagePointTree(np.arange(512), vectors[:512], 4)
    assigned_leaves = np.full(len(vectors), -1)
    for leaf, members in routing_tree.leaves_near(
        vectors, np.full(len(vectors), -np.inf)
    ):
        assert (assigned_leaves[members] == -1).all()
        assigned_leaves[members] = leaf
    routes = routing_tree.leaves_near(vectors[:100], np.full(100, 0.1))
    probes = {
        (query, leaf) for leaf, query_indices in routes for query in query_indices
    }
    within_radius = np.linalg.norm(vectors[:100, None] - vectors, axis=2) <= 0.1
    assert {
        (query, assigned_leaves[neighbor])
        for query, neighbor in np.argwhere(within_radius)
    } <= probes
    assert len(probes) < 0.15 * 100 * len(set(assigned_leaves))


@pytest.mark.parametrize("sample_values", [1, 10_000])
def test_exact_search_is_independent_of_sample_size(table, sample_values):
    rng = np.random.default_rng(4)
    rows_2d, rows_3d = (
        list(
            enumerate(
                rng.integers(1, 99, (120, dim)).astype(float).tolist(), 1000 * dim
            )
        )
        for dim in (2, 3)
    )
    vectors = table(VECTORS_SCHEMA, rows_2d + rows_3d)
    actual = find_nearest_neighbors(
        vectors, vectors, shard_values=30, sample_values=sample_values
    )
    assert_same_neighbors(
        actual,
        brute_force_knn(rows_2d, rows_2d, 10) + brute_force_knn(rows_3d, rows_3d, 10),
    )


def test_ignores_invalid_vectors(table):
    valid_rows = [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (2, [0.0, 2.0]), (3, [4.0, 4.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    vectors = table(VECTORS_SCHEMA, rows).selectExpr(
        "*", "0 AS length", "0 AS shard", "0 AS rank"
    )
    assert_same_neighbors(
        find_nearest_neighbors(vectors, vectors),
        brute_force_knn(valid_rows, dict(valid_rows).items(), 10),
    )


def test_returns_no_rows_when_either_input_is_empty(table):
    vectors = table(VECTORS_SCHEMA, [(1, [1.0])])
    empty_df = table(VECTORS_SCHEMA, [])
    assert (
        find_nearest_neighbors(vectors, empty_df).count()
        == find_nearest_neighbors(empty_df, vectors).count()
        == 0
    )


def test_query_has_high_recall(spark, table, sample_folder):
    sf_dir = str(sample_folder.with_name("sf0.1"))
    rows = (
        queries.read_table(spark, sf_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    exact = table(
        NEIGHBORS_SCHEMA,
        brute_force_knn(rows, [row for row in rows if row[0] % 100 == 0], 10),
    )
    assert compute_recall(queries.nearest_embeddings(spark, sf_dir), exact) >= 0.95
    assert compute_recall(exact.filter("rank <= 4"), exact) == pytest.approx(0.4)
