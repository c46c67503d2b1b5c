"""K-means whose result does not depend on the order or partitioning of the rows."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    expr,
    from_json,
    lit,
    min_by,
    posexplode,
)

from caregap.functions.numbers import double_literal

_NUM_RESTARTS = 24
_MAX_ITERATIONS = 200

# A restart stops once an iteration lowers its cost by less than this fraction.
_RESTART_TOLERANCE = 1e-3

# The fraction of rows that may still be closer to another cluster's mean at convergence.
_CONVERGENCE_TOLERANCE = 0.005


def k_means(df: DataFrame, key: str, features: Sequence[str], k: int) -> DataFrame:
    """Add ``cluster``, one of ``k`` non-empty clusters, or fewer if there are fewer distinct points.

    Several restarts are initialized and run together on all rows, one aggregation per iteration,
    and the best is refined until it converges. Initial centers are sampled by hashing the unique
    ``key``; MLlib samples them by partition, so its clusters change with the file layout. The
    features should be standardized and ``df`` materialized.
    """
    initial_centers = _seed(df, key, features, k)
    if initial_centers.shape[1] <= 1:
        return df.withColumn("cluster", lit(0))
    centers = _select_best_restart(df, features, initial_centers)
    previous_cluster = lit(-1)
    all_clusters_nonempty = False
    for _ in range(_MAX_ITERATIONS):
        nearest = _find_nearest_center(centers, features)
        cluster_stats = (
            df.select(
                *features, nearest.alias("nearest"), previous_cluster.alias("before")
            )
            .groupBy("nearest.cluster")
            .agg(
                count("*").alias("members"),
                expr("count_if(before != nearest.cluster) AS newcomers"),
                array(*map(avg, features)).alias("mean"),
            )
            .collect()
        )
        n_reassigned = sum(row.newcomers for row in cluster_stats)
        n_rows = sum(row.members for row in cluster_stats)
        if all_clusters_nonempty and n_reassigned <= _CONVERGENCE_TOLERANCE * n_rows:
            return df.withColumn("cluster", previous_cluster)
        for row in cluster_stats:
            centers[row.cluster] = row.mean
        empty_clusters = set(range(len(centers))) - {
            row.cluster for row in cluster_stats
        }
        if empty_clusters:
            farthest_point = (
                df.orderBy(nearest.distance.desc(), key).select(*features).first()
            )
            centers[min(empty_clusters)] = farthest_point
        previous_cluster = nearest.cluster
        all_clusters_nonempty = not empty_clusters
    raise RuntimeError(f"K-means did not settle within {_MAX_ITERATIONS} passes")


def _find_nearest_center(centers: np.ndarray, features: Sequence[str]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest center and its ``cluster`` index."""
    candidates = []
    for cluster, center in enumerate(centers):
        squared_diffs = [
            f"pow({name} - {double_literal(coordinate)}, 2)"
            for name, coordinate in zip(features, center)
        ]
        candidates.append(
            f"struct({' + '.join(squared_diffs)} AS distance, {cluster} AS cluster)"
        )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _seed(df: DataFrame, key: str, features: Sequence[str], k: int) -> np.ndarray:
    """Initialize every restart with k-means++, sampling rows weighted by squared distance."""
    centers = np.empty((_NUM_RESTARTS, 0, len(features)))
    for step in range(k):
        uniform_expr = f"(shiftrightunsigned(xxhash64({key}, restart, {step}), 12) + 0.5) / pow(2, 52)"
        sampled_centers = (
            _assign_clusters_per_restart(df, features, centers)
            .filter("distance > 0")
            .withColumn("draw", expr(f"-ln({uniform_expr}) / distance"))
            .groupBy("restart")
            # Scalars allow hash aggregation. For an array Spark would sort every restart's rows.
            .agg(array(*[min_by(name, "draw") for name in features]))
            .collect()
        )
        if not sampled_centers:
            break
        centers = np.concatenate(
            [centers, [[point] for _, point in sorted(sampled_centers)]], axis=1
        )
    return centers


def _select_best_restart(
    df: DataFrame, features: Sequence[str], centers: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm until each restart's cost plateaus; return the lowest-cost centers."""
    costs = np.full(len(centers), np.inf)
    active_restarts = np.arange(len(centers))
    while len(active_restarts):
        cluster_stats_df = (
            _assign_clusters_per_restart(df, features, centers[active_restarts])
            .groupBy("restart", "cluster")
            .agg(
                F.sum("distance").alias("cost"),
                array(*map(avg, features)).alias("mean"),
            )
        )
        previous_costs, costs[active_restarts] = costs[active_restarts], 0.0
        for row in sorted(cluster_stats_df.collect()):
            centers[active_restarts[row.restart], row.cluster] = row.mean
            costs[active_restarts[row.restart]] += row.cost
        active_restarts = active_restarts[
            costs[active_restarts] < previous_costs * (1 - _RESTART_TOLERANCE)
        ]
    # Compare with a tolerance so that summation order cannot break ties between restarts.
    return centers[np.isclose(costs, costs.min(), rtol=1e-9).argmax()]


def _assign_clusters_per_restart(
    df: DataFrame, features: Sequence[str], centers: np.ndarray
) -> DataFrame:
    """Return each row once per ``restart``, with its nearest ``cluster`` and squared ``distance``."""
    # Pass the centers as data rather than inline literals, so new values need no new codegen.
    centers_col = from_json(
        lit(json.dumps(centers.tolist())), "array<array<array<double>>>"
    )
    distances_sql = ", ".join(
        " + ".join(
            f"pow({name} - centers[{cluster}][{axis}], 2)"
            for axis, name in enumerate(features)
        )
        for cluster in range(centers.shape[1])
    )
    return (
        df.select("*", posexplode(centers_col).alias("restart", "centers"))
        .withColumn("distances", expr(f"array({distances_sql or '1D'})"))
        .withColumn("distance", array_min("distances"))
        .withColumn("cluster", expr("array_position(distances, distance) - 1"))
    )
