"""Brute-force reference implementations used to verify the distributed algorithms."""

import math

import numpy as np

SHAPES_SCHEMA = (
    "geoid string, geometry array<array<array<struct<x: double, y: double>>>>"
)


def ring(*vertices: tuple[float, float]) -> list[dict]:
    """Build a closed ring from the given vertices."""
    return [{"x": float(x), "y": float(y)} for x, y in [*vertices, vertices[0]]]


def box(west: float, south: float, east: float, north: float) -> list[dict]:
    """Build a counterclockwise rectangular ring."""
    return ring((west, south), (east, south), (east, north), (west, north))


def winding_number(x: float, y: float, points: list[tuple[float, float]]) -> int:
    """Return the number of counterclockwise turns a closed ring makes around a point."""
    angles = np.unwrap([math.atan2(py - y, px - x) for px, py in points])
    return round((angles[-1] - angles[0]) / math.tau)


def contains(geometry: list, x: float, y: float, project=lambda y: y) -> bool:
    """Return whether a point is inside a polygon's outer ring and outside all of its holes."""

    def is_in_ring(vertices: list[dict]) -> bool:
        return (
            winding_number(x, project(y), [(v["x"], project(v["y"])) for v in vertices])
            != 0
        )

    return any(
        is_in_ring(outer) and not any(map(is_in_ring, holes))
        for outer, *holes in geometry
    )


def mercator(lat: float) -> float:
    """Return the Mercator y coordinate of a latitude on the unit sphere."""
    return math.asinh(math.tan(math.radians(lat)))


def distance_km(lon_a: float, lat_a: float, lon_b: float, lat_b: float) -> float:
    """Compute the great-circle distance from the angle between two position vectors."""

    def to_unit_vector(lon: float, lat: float) -> np.ndarray:
        lon, lat = math.radians(lon), math.radians(lat)
        return np.array(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    a = to_unit_vector(lon_a, lat_a)
    b = to_unit_vector(lon_b, lat_b)
    return 2 * 6371 * math.atan2(np.linalg.norm(a - b), np.linalg.norm(a + b))


def edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance over Unicode code points."""
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]


def hop_counts(edges: list[tuple], start: object) -> dict:
    """Return the hop count from ``start`` to each reachable node, using undirected BFS."""
    hops, frontier = {start: 0}, {start}
    while frontier:
        depth = max(hops.values()) + 1
        incident_edges = (edge for edge in edges if frontier.intersection(edge))
        frontier = {node for edge in incident_edges for node in edge} - set(hops)
        hops |= dict.fromkeys(frontier, depth)
    return hops
