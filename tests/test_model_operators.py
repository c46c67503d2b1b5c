"""Tests for model fitting on data with known solutions and on degenerate inputs."""

import numpy as np
import pytest
from pyspark.sql.functions import array_agg, col

from caregap.operators.clustering import k_means
from caregap.operators.regression import fit_poisson, least_squares
from tests.expected import collect_sorted


def test_least_squares_returns_null_for_zero_variance(table):
    points = [
        ("line", 1, 3),
        ("line", 2, 5),
        ("line", 3, 7),
        ("one x", 1, 1),
        ("one x", 1, 2),
    ]
    points += [("one y", 1, 4), ("one y", 2, 4)]
    fit_exprs = least_squares(col("y"), col("x")).values()
    assert collect_sorted(
        table("name string, x double, y double", points).groupBy("name").agg(*fit_exprs)
    ) == [
        ("line", 2, 1, 1),
        ("one x", None, None, None),
        ("one y", 0, 4, None),
    ]


def _fit_poisson_model(table, rows):
    counts = table("n long, people double, a double, b double", rows)
    return fit_poisson(counts, "n", "people", ["a", "b"])


def test_poisson_fit_recovers_known_coefficients(table):
    rng = np.random.default_rng(1)
    exposure = rng.lognormal(8, 1.5, 4000)
    a = rng.random(4000)
    b = rng.normal(10, 1, 4000)
    counts = rng.poisson(exposure * np.exp(-3 + 2 * a - 0.4 * b))
    coefficients = _fit_poisson_model(table, zip(counts, exposure, a, b))
    assert coefficients == pytest.approx([-3, 2, -0.4], abs=0.1)
    design = np.column_stack([np.ones_like(a), a, b])
    assert (
        counts - exposure * np.exp(design @ coefficients)
    ) @ design == pytest.approx([0] * 3, abs=1e-5)


@pytest.mark.parametrize(
    "rows",
    [
        [(4, 100, 0.2, 9)],
        [(4, 100, 0.2, 9), (900, 10, 0.4, 8)],
        [(1, 10, 1, 2), (2, 10, 2, 4), (4, 10, 3, 6)],
    ],
    ids=["one row", "two rows", "collinear"],
)
def test_poisson_fit_reproduces_counts_with_rank_deficient_features(table, rows):
    coefficients = _fit_poisson_model(table, rows)
    for count, exposure, a, b in rows:
        assert exposure * np.exp(np.dot(coefficients, [1, a, b])) == pytest.approx(
            count
        )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, 10, 1, 1), (0, 10, 2, 3)],
        [(5, 10, 0, 0), (3, 10, 0, 1), (0, 10, 1, 0), (0, 10, 2, 5)],
    ],
    ids=["no rows", "all zero", "zeros separated"],
)
def test_poisson_fit_returns_none_when_mle_does_not_exist(table, rows):
    assert _fit_poisson_model(table, rows) is None


def _collect_clusters(clustered) -> set[frozenset]:
    members = clustered.groupBy("cluster").agg(array_agg("id"))
    return {frozenset(ids) for _, ids in members.collect()}


def test_k_means_finds_small_distant_cluster_regardless_of_partitioning(table):
    rng = np.random.default_rng(2)
    blobs = {
        (-1, 0): range(1000),
        (1, 0): range(1000, 2000),
        (0, 25): range(2000, 2003),
    }
    rows = [(n, *rng.normal(center, 0.1)) for center, ids in blobs.items() for n in ids]
    points = table("id int, x double, y double", rows)
    for df in (points, points.repartition(5)):
        clustered = k_means(df, "id", ["x", "y"], 3)
        assert _collect_clusters(clustered) == set(map(frozenset, blobs.values()))


def test_k_means_caps_cluster_count_at_distinct_points(table):
    points = table("id int, x double", [(1, 0), (2, 0), (3, 1)])
    assert _collect_clusters(k_means(points, "id", ["x"], 5)) == {
        frozenset([1, 2]),
        frozenset([3]),
    }


def test_k_means_assigns_outlier_to_its_own_cluster(spark):
    points = spark.range(20_000).selectExpr(
        "id", "if(id = 777, 500, id % 2 + id / 1e6) AS x"
    )
    assert frozenset([777]) in _collect_clusters(k_means(points, "id", ["x"], 3))


def test_poisson_fit_raises_when_max_steps_is_exceeded(table):
    df = table("n int, people double, a double", [(1, 10, 0), (4, 10, 1), (30, 10, 2)])
    with pytest.raises(RuntimeError, match="neither converged nor diverged"):
        fit_poisson(df, "n", "people", ["a"], max_steps=2)
