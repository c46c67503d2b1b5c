"""Compare graph algorithms with brute-force results on chains, hubs, cycles and random graphs."""

import random
from collections import defaultdict
from itertools import pairwise

from caregap.operators.covering import greedy_cover
from caregap.operators.graph import (
    connected_components,
    resolve_chains,
    find_nearest_sources,
    order_cycles,
)
from tests.brute_force import hop_counts
from tests.expected import collect_sorted


def test_connected_components_on_chain_hub_and_random_edges(table):
    rng = random.Random(1)
    edges = [
        *pairwise(range(200)),
        *((999, leaf) for leaf in range(800, 990)),
        (700, 700),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(110)]
    members = defaultdict(set)
    labels = connected_components(table("a int, b int", edges + edges[:20])).collect()
    for node, component in labels:
        members[component].add(node)
    assert len(labels) == len({node for edge in edges for node in edge})
    for component, nodes in members.items():
        assert nodes == set(hop_counts(edges, component))


def test_connected_components_on_empty_graph(table):
    assert connected_components(table("a int, b int", [])).isEmpty()


def test_find_nearest_sources_breaks_ties_by_lowest_id(table):
    rng = random.Random(2)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(70)]
    edges += [*pairwise(range(100, 109)), (200, 201)]
    edges += [(node, node + step) for node in range(400, 460) for step in (1, 2)]
    sources = [3, 17, 42, 100, 108, 300, 400, 401]
    hops_by_source = {source: hop_counts(edges, source) for source in sources}
    expected = [
        (
            node,
            *min(
                (hops[node], source)
                for source, hops in hops_by_source.items()
                if node in hops
            ),
        )
        for node in sorted(set().union(*hops_by_source.values()))
    ]
    nearest = find_nearest_sources(
        table("a int, b int", edges), table("id int", zip(sources))
    )
    assert collect_sorted(nearest, "node", "hops", "source") == expected


def test_resolve_chains_returns_terminal_node_or_null_for_cycles(table):
    edges = [("a", *edge) for edge in pairwise(range(21))]
    edges += [("a", 30, 31), ("a", 31, 31)]
    edges += [("a", 40, 41), ("a", 41, 42), ("a", 42, 41)]
    edges += [("b", 20, 50)]
    resolved = resolve_chains(
        table("part string, node int, target int", edges), ["part"]
    )
    assert collect_sorted(resolved) == [
        *[("a", node, 20, 20 - node) for node in range(20)],
        ("a", 30, 31, 1),
        ("a", 31, 31, 0),
        *[("a", node, None, None) for node in (40, 41, 42)],
        ("b", 20, 50, 1),
    ]


def test_order_cycles_returns_distance_to_minimum_node(table):
    nodes = random.Random(3).sample(range(1000), 140)
    cycles = [nodes[:1], nodes[1:3], nodes[3:7], nodes[7:23], nodes[23:]]
    edges = [edge for cycle in cycles for edge in pairwise([*cycle, cycle[0]])]
    expected = [
        (node, min(cycle), (cycle.index(min(cycle)) - index) % len(cycle))
        for cycle in cycles
        for index, node in enumerate(cycle)
    ]
    assert collect_sorted(order_cycles(table("node int, target int", edges))) == sorted(
        expected
    )


def test_find_nearest_sources_counts_hops_on_long_cycle(table):
    cycle_edges = table("a int, b int", [(node, (node + 1) % 29) for node in range(29)])
    nearest = find_nearest_sources(cycle_edges, table("id int", [(0,)]))
    expected = [(node, min(node, 29 - node)) for node in range(29)]
    assert sorted(nearest.select("node", "hops").collect()) == expected


def test_greedy_cover_matches_sequential_algorithm(table):
    rng = random.Random(5)
    weights = {item: rng.randint(1, 3) for item in range(60)}
    items_by_site = {site: set(rng.sample(range(60), 3)) for site in range(50)}
    pairs = [
        (site, item, weights[item])
        for site in items_by_site
        for item in items_by_site[site]
    ]
    expected, position = [], 0
    while any(items_by_site.values()):
        gains = {
            site: sum(map(weights.get, items)) for site, items in items_by_site.items()
        }
        best_site, position = max(gains, key=gains.get), position + 1
        covered = items_by_site[best_site]
        expected += [
            (item, best_site, gains[best_site], len(covered), position)
            for item in covered
        ]
        items_by_site = {site: items - covered for site, items in items_by_site.items()}
    cover = greedy_cover(table("site int, item int, weight long", pairs))
    rows = cover.select("item", "site", "gain", "n_items", "position").collect()
    assert sorted(rows) == sorted(expected)
