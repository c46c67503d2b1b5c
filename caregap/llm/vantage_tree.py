"""A vantage-point tree (Yianilos, 1993) over one shard, with batched nearest-neighbor search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Relative tolerance for rounding error, so that pruning never drops a true neighbor or a tie.
_EPSILON = 1e-9


@dataclass(frozen=True)
class _Leaf:
    ids: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class _Fork:
    vantage: np.ndarray
    radius: float
    inside: "_Fork | _Leaf"
    outside: "_Fork | _Leaf"


class VantagePointTree:
    """A tree that recursively splits vectors at the median distance from a vantage point."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        id_order = np.argsort(ids, kind="stable")
        self._root = _build_tree(ids[id_order], vectors[id_order], leaf_size)

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
        max_distances: np.ndarray | float = np.inf,
    ) -> "Search":
        """Find each query's ``k`` nearest vectors, excluding those with the query's own ID.

        Vectors farther from a query than its entry in ``max_distances`` are ignored.
        """
        search = Search(
            ids, queries, k, relaxation, np.broadcast_to(max_distances, len(queries))
        )
        query_indices = np.arange(len(queries))
        search.descend(self._root, query_indices)
        search.backtrack(
            self._root,
            query_indices,
            np.zeros(len(queries)),
            np.ones(len(queries), bool),
        )
        return search

    def leaves_near(
        self, points: np.ndarray, search_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield leaves, identified by their first ID, with the indices of the points routed there.

        The leaves partition the whole space. A point is routed to the leaf that contains it, and
        to every leaf that the triangle inequality cannot place beyond its search radius.
        """
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, active = stack.pop()
            if isinstance(node, _Leaf):
                yield int(node.ids[0]), active
                continue
            distances = _euclidean_distances(points[active], node.vantage)
            boundary_distance = np.abs(distances - node.radius) - _EPSILON * (
                distances + node.radius
            )
            is_inside = distances <= node.radius
            crosses_boundary = boundary_distance <= search_radii[active]
            children = (node.inside, is_inside | crosses_boundary), (
                node.outside,
                ~is_inside | crosses_boundary,
            )
            stack += [(child, active[mask]) for child, mask in children if mask.any()]


def _build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> _Fork | _Leaf:
    if len(ids) <= leaf_size:
        return _Leaf(ids, vectors)
    # Use the point farthest from the centroid: distances from it vary most, so they prune best.
    vantage = vectors[
        _euclidean_distances(vectors, vectors.mean(axis=0)).argmax()
    ].copy()
    distances = _euclidean_distances(vectors, vantage)
    inside, outside = np.array_split(np.argsort(distances, kind="stable"), 2)
    children = [
        _build_tree(ids[indices], vectors[indices], leaf_size)
        for indices in (inside, outside)
    ]
    return _Fork(vantage, distances[inside[-1]], *children)


class Search:
    """The state of a batched k-nearest-neighbor search.

    Attributes:
        distances: Each query's smallest distances so far, ascending; infinite where none is known.
        neighbors: The corresponding vector IDs. Ties are broken by the smaller ID.
        compared: The number of query-vector pairs that were not pruned.
    """

    def __init__(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
        max_distances: np.ndarray,
    ):
        self._ids = ids
        self._queries = queries
        self._relaxation = relaxation
        self._limits = max_distances.copy()
        self.distances = np.full((len(queries), k), np.inf)
        self.neighbors = np.zeros((len(queries), k), np.int64)
        self.compared = 0

    def descend(self, node: _Fork | _Leaf, active: np.ndarray) -> None:
        """Scan the leaf that contains each query to get an initial bound on neighbor distances."""
        if isinstance(node, _Leaf):
            self._scan(node, active)
        elif len(active):
            is_inside = (
                _euclidean_distances(self._queries[active], node.vantage) <= node.radius
            )
            self.descend(node.inside, active[is_inside])
            self.descend(node.outside, active[~is_inside])

    def backtrack(
        self,
        node: _Fork | _Leaf,
        active: np.ndarray,
        lower_bounds: np.ndarray,
        on_descent_path: np.ndarray,
    ) -> None:
        """Scan the remaining leaves, pruning subtrees by the triangle inequality."""
        in_range = lower_bounds * self._relaxation <= self._limits[active]
        active = active[in_range]
        lower_bounds = lower_bounds[in_range]
        on_descent_path = on_descent_path[in_range]
        if isinstance(node, _Leaf):
            self._scan(node, active[~on_descent_path])
        elif len(active):
            distances = _euclidean_distances(self._queries[active], node.vantage)
            signed_distance = distances - node.radius
            tolerance = _EPSILON * (distances + node.radius)
            for child, child_bound, contains_query in (
                (node.inside, signed_distance, signed_distance <= 0),
                (node.outside, -signed_distance, signed_distance > 0),
            ):
                self.backtrack(
                    child,
                    active,
                    np.maximum(lower_bounds, child_bound - tolerance),
                    on_descent_path & contains_query,
                )

    def _scan(self, leaf: _Leaf, active: np.ndarray) -> None:
        """Find candidates with a matrix product, then update the top k with their exact distances."""
        queries = self._queries[active]
        self.compared += len(active) * len(leaf.ids)
        squared_norms = np.square(queries).sum(axis=1)[:, None] + np.square(
            leaf.vectors
        ).sum(axis=1)
        approx_squared_distances = (
            squared_norms * (1 - _EPSILON) - 2 * queries @ leaf.vectors.T
        )
        is_candidate = approx_squared_distances <= np.square(self._limits[active, None])
        is_candidate &= self._ids[active, None] != leaf.ids
        has_candidates = is_candidate.any(axis=1)
        active, rows, columns = (
            active[has_candidates],
            *is_candidate[has_candidates].nonzero(),
        )
        exact_distances = np.full((len(active), len(leaf.ids)), np.inf)
        for chunk in np.array_split(
            np.arange(len(rows)), 1 + len(rows) // len(self._queries)
        ):
            pairs = self._queries[active[rows[chunk]]], leaf.vectors[columns[chunk]]
            exact_distances[rows[chunk], columns[chunk]] = _euclidean_distances(*pairs)
        exact_distances[exact_distances > self._limits[active, None]] = np.inf

        distances = np.hstack([self.distances[active], exact_distances])
        neighbors = np.hstack(
            [self.neighbors[active], np.broadcast_to(leaf.ids, exact_distances.shape)]
        )
        top_k = np.lexsort((neighbors, distances))[:, : self.distances.shape[1]]
        self.distances[active] = np.take_along_axis(distances, top_k, axis=1)
        self.neighbors[active] = np.take_along_axis(neighbors, top_k, axis=1)
        self._limits[active] = np.minimum(
            self._limits[active], self.distances[active, -1]
        )


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=1))
