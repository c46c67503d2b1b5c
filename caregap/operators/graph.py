"""Graph algorithms as iterative joins. Iterations are materialized, so executor loss is cheap."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from caregap.operators.columns import union_by_name
from caregap.operators.joins import lookup_join, hint_shuffle_if_large
from caregap.session import materialize

_JUMPS_PER_PASS = 3
_HOPS_PER_COMPACTION = 6


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge of a two-column table in both directions, as ``node`` and ``neighbor``."""
    return edges.toDF("a", "b").selectExpr("stack(2, a, b, b, a) AS (node, neighbor)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge table with its ``component``, a member node's ID.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its
    minimum neighbor under an ordering that changes with each iteration. The graph is expected to
    shrink by a constant factor each time, so even a long chain takes few iterations. The edges of
    a high-degree node are only aggregated or joined, never collected.
    """
    active_edges = materialize(symmetrize_edges(edges))
    contractions: list[DataFrame] = []
    while not contractions or not active_edges.isEmpty():
        leaders = hint_shuffle_if_large(
            materialize(_leaders(active_edges, seed=len(contractions)))
        )
        contractions.append(leaders)
        labeled_edges = lookup_join(active_edges, leaders, ["node"])
        labeled_edges = lookup_join(
            labeled_edges, leaders.toDF("neighbor", "other_leader"), ["neighbor"]
        )
        contracted = labeled_edges.selectExpr(
            "leader AS node", "other_leader AS neighbor"
        )
        active_edges = materialize(contracted.filter("node != neighbor").distinct())

    labels = contractions.pop()
    for leaders in reversed(contractions):
        labels = lookup_join(
            leaders, labels.toDF("leader", "later"), ["leader"]
        ).selectExpr("node", "coalesce(later, leader) AS leader")
    return labels.toDF("node", "component")


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return the minimum of each node and its neighbors by seeded hash. Seed 0 orders by ID."""

    def sort_key_sql(column: str) -> str:
        hash_sql = f"xxhash64({column}, {seed})" if seed else "0"
        return f"named_struct('draw', {hash_sql}, 'id', {column})"

    leader_sql = (
        f"min(least({sort_key_sql('node')}, {sort_key_sql('neighbor')})).id AS leader"
    )
    return edges.groupBy("node").agg(expr(leader_sql))


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and the ``hops`` to it for each ``node`` that can reach one.

    Runs a multi-source breadth-first search from the nodes in the one-column table ``sources``.
    Ties go to the lowest source. Every few hops, edges into visited nodes are pruned and the
    completed layers are compacted into one table, so later hops join fewer edges.
    """
    frontier = sources.toDF("node").selectExpr("node", "node AS source", "0 AS hops")
    active_edges = symmetrize_edges(edges)
    compacted = []
    layers = [frontier]
    for hops in count(1):
        if hops % _HOPS_PER_COMPACTION == 1:
            compacted.append(materialize(union_by_name(layers)))
            visited = compacted[-1].selectExpr("node AS neighbor")
            active_edges = materialize(
                lookup_join(active_edges, visited, ["neighbor"], "left_anti")
            )
            layers = []
        frontier = (
            lookup_join(active_edges, frontier, ["node"], "inner")
            .groupBy(col("neighbor").alias("node"))
            .agg(F.min("source").alias("source"), lit(hops).alias("hops"))
        )
        if layers:
            # In an undirected graph, a hop can only revisit the current or previous layer.
            frontier = frontier.join(union_by_name(layers[-2:]), "node", "left_anti")
        frontier = materialize(frontier)
        if frontier.isEmpty():
            break
        layers.append(frontier)
    return union_by_name(compacted + layers)


def resolve_chains(edges: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Follow each ``node`` through its single ``target`` to the ``final`` node, counting ``hops``.

    A node is final if it has no target or points to itself. Both results are null for a node that
    leads into a cycle. Pointer jumping doubles the distance covered in each iteration. If an
    iteration resolves no further chains, only cycles remain.
    """
    chains = materialize(
        edges.selectExpr(
            *partition_cols,
            "node",
            "target",
            "bigint(node != target) AS hops",
            "node = target AS ended",
        )
    )
    prev_unresolved = None
    n_unresolved = chains.filter("NOT ended").count()
    while n_unresolved not in (0, prev_unresolved):
        successors = chains.toDF(
            *partition_cols, "target", "next_target", "next_hops", "next_ended"
        )
        chains = materialize(
            lookup_join(chains, successors, [*partition_cols, "target"]).selectExpr(
                *partition_cols,
                "node",
                "coalesce(next_target, target) AS target",
                "hops + zeroifnull(next_hops) AS hops",
                "coalesce(next_ended, true) AS ended",
            )
        )
        prev_unresolved = n_unresolved
        n_unresolved = chains.filter("NOT ended").count()
    return chains.selectExpr(
        *partition_cols,
        "node",
        "if(ended, target, NULL) AS final",
        "if(ended, hops, NULL) AS hops",
    )


def order_cycles(edges: DataFrame) -> DataFrame:
    """Return each node's ``cycle`` and position in a permutation from ``node`` to ``target``.

    A cycle is identified by its lowest node, and ``steps_left`` is the distance to that node.
    Pointer jumping extends the lookahead in each iteration until no node finds a lower one.
    """
    pointers = materialize(
        edges.selectExpr("node", "target", "node AS cycle", "0L AS steps_left")
    )
    stride = 1
    while True:
        successors = pointers.toDF("target", "next_target", "next_cycle", "next_steps")
        for jump in range(1, _JUMPS_PER_PASS + 1):
            pointers = pointers.join(successors, "target").selectExpr(
                "node",
                "next_target AS target",
                "least(cycle, next_cycle) AS cycle",
                f"if(next_cycle < cycle, {jump * stride} + next_steps, steps_left) AS steps_left",
            )
        pointers = materialize(pointers)
        if pointers.filter(f"steps_left >= {stride}").isEmpty():
            return pointers.drop("target")
        stride *= _JUMPS_PER_PASS + 1
