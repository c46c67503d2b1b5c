"""Compare spatial operators with brute force on U-shapes, holes, exclaves and very uneven sizes."""

import math
import random
from collections import Counter

import pytest

from caregap.operators.nearest import find_nearest_sites
from caregap.operators.outlines import dissolve_shapes
from caregap.operators.polygons import (
    compute_interior_points,
    locate_points,
    find_shared_borders,
)
from tests.brute_force import (
    SHAPES_SCHEMA,
    box,
    contains,
    distance_km,
    mercator,
    ring,
    winding_number,
)
from tests.expected import collect_sorted

STAR = ring(
    *[
        (
            -20 + (3 + n % 2 * 4) * math.cos(n / 32),
            10 + (3 + n % 2 * 4) * math.sin(n / 32),
        )
        for n in range(200)
    ]
)

SHAPES = {
    "u": [[ring((0, 0), (6, 0), (6, 6), (5, 6), (5, 2), (2, 2), (2, 6), (0, 6))]],
    "filling": [[box(2, 2, 5, 6)]],
    "frame": [[box(6, 6, 16, 16), box(7, 7, 15, 15)[::-1]]],
    "enclave": [[box(7, 7, 15, 15)], [box(-1, -1, -0.99, -0.99)]],
    "polar": [[ring((20, 10), (40, 84), (39, 84))]],
    "diamond": [
        [ring((-5, 20), (-3, 22), (-3, 22), (-5, 24), (-7, 22.000000000000004))]
    ],
    "star": [[STAR]],
}


@pytest.fixture
def shapes(table):
    return table(SHAPES_SCHEMA, SHAPES.items())


def test_adjacency_requires_shared_edge_not_just_vertex(shapes):
    assert collect_sorted(find_shared_borders(shapes)) == [
        ("enclave", "frame", 4),
        ("filling", "u", 3),
    ]


def test_interior_points_are_inside_shapes_in_web_mercator(shapes):
    points = {
        geoid: (lon, lat)
        for geoid, lon, lat in compute_interior_points(shapes).collect()
    }
    assert points.keys() == SHAPES.keys()
    assert points["u"] == pytest.approx((1, 4), abs=0.01)
    for geoid, point in points.items():
        assert contains(SHAPES[geoid], *point, project=mercator)


def test_point_in_polygon_matches_brute_force(table, shapes):
    rng = random.Random(1)
    points = [(rng.uniform(-28, 18), rng.uniform(-2, 25)) for _ in range(900)]
    points += [(-0.995, -0.995), (1.0, 2.0), (-6.0, 22.0), (-8.0, 22.0), (39.2, 83.0)]
    points_df = table("lon double, lat double", [*points, *points, (None, None)])
    expected = [
        (*p, geoid) for p in points for geoid in SHAPES if contains(SHAPES[geoid], *p)
    ]
    assert collect_sorted(locate_points(points_df, shapes)) == sorted(expected)


def test_nearest_sites_match_brute_force_worldwide(table):
    rng = random.Random(2)

    def sample_points(lon: float, lat: float, spread: float, count: int) -> list[tuple]:
        return [
            (lon + rng.uniform(-2, 2) * spread, lat + rng.uniform(-1, 1) * spread)
            for _ in range(count)
        ]

    sites = (
        sample_points(-100, 30, 0.01, 150)
        + sample_points(-100, 30, 3, 100)
        + [(179.9, 5.0), (10.0, 89.9)]
    )
    sites += sites[:30]
    origins = (
        sample_points(0, 0, 90, 40)
        + sample_points(-100, 30, 0.02, 25)
        + sample_points(-100, 30, 4, 25)
    )
    origins += [(-179.9, 5.0), (-170.0, 89.9), (80.0, -30.0), sites[0]]
    nearest_df = find_nearest_sites(
        table(
            "origin int, lon double, lat double",
            [(n, *o) for n, o in enumerate(origins)],
        ),
        table(
            "site int, lon double, lat double", [(n, *s) for n, s in enumerate(sites)]
        ),
        "origin",
        ["site"],
        sites_per_leaf=4,
    )
    results = collect_sorted(nearest_df, "origin", "site", "distance_km")
    assert len(results) == len(origins)
    for (_, site, km), origin in zip(results, origins):
        expected_km, expected_site = min(
            (distance_km(*origin, *s), n) for n, s in enumerate(sites)
        )
        assert (site, km) == (expected_site, pytest.approx(expected_km, abs=1e-6))


def _make_grid(table, classes: dict[tuple[int, int], int]):
    """Build a grid of unit squares with alternating winding order."""
    cells = [
        (f"{x} {y}", [[box(x, y, x + 1, y + 1)[:: (-1) ** (x + y)]]], kind)
        for (x, y), kind in classes.items()
    ]
    return table(f"{SHAPES_SCHEMA}, kind int", cells)


def test_dissolve_merges_adjacent_shapes_and_preserves_holes(table):
    classes = {(x, y): int((x, y) == (1, 1)) for x in range(3) for y in range(3)} | {
        (3, 3): 0
    }
    outlines = dissolve_shapes(_make_grid(table, classes), "kind", 64).collect()
    assert sorted(
        (o.kind, o.is_hole, sorted(map(tuple, o.ring[1:]))) for o in outlines
    ) == [
        (0, False, [(0, 0), (0, 3), (3, 0), (3, 3)]),
        (0, False, [(3, 3), (3, 4), (4, 3), (4, 4)]),
        (0, True, [(1, 1), (1, 2), (2, 1), (2, 2)]),
        (1, False, [(1, 1), (1, 2), (2, 1), (2, 2)]),
    ]


@pytest.mark.parametrize("resolution", [48, 5])
def test_dissolved_outlines_tile_map_with_bounded_vertex_count(table, resolution):
    rng = random.Random(3)
    classes = {(x, y): rng.choice([0, 0, 1, 2]) for x in range(16) for y in range(16)}
    outlines = dissolve_shapes(_make_grid(table, classes), "kind", resolution).collect()
    assert all(outline.ring[0] == outline.ring[-1] for outline in outlines)
    assert (
        sum(len(outline.ring) - 1 for outline in outlines)
        <= 4 * min(resolution, 16) ** 2
    )
    for (x, y), kind in classes.items():
        winding_by_kind = Counter()
        for outline in outlines:
            winding_by_kind[outline.kind] += winding_number(
                x + 0.5, y + 0.5, outline.ring
            )
        assert sorted(filter(None, winding_by_kind.values())) == [1]
        assert resolution < 16 or winding_by_kind[kind] == 1
