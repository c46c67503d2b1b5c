"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from caregap.llm import queries
from caregap.llm.simhash import SimHash, fingerprint
from tests.llm.corpora import to_multiset, edge_case_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = (
        2 * column.count("1") > len(hashes) for column in zip(*hashes, strict=True)
    )
    return int("0" + "".join("01"[bit] for bit in majority_bits), 2)


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_close_pairs(values, radius: int):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_groups(rows) -> Counter:
    hashed = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in hashed}
    groups = find_connected_components(values, find_close_pairs(values, 3))
    return Counter(
        (
            i,
            fp,
            min(
                (j for j, v in hashed if v in groups[fp] and j is not None),
                default=None,
            ),
        )
        for i, fp in hashed
    )


def test_fingerprint_matches_reference():
    for _, text in edge_case_rows():
        assert fingerprint((text or "").encode(), 3) == reference_fingerprint(text)
    assert fingerprint(b"A\x0bB", 3) == xxh64_intdigest(b"a b", 42)
    assert fingerprint(b"a b", 1) == xxh64_intdigest(b"a", 42) & xxh64_intdigest(
        b"b", 42
    )


@pytest.mark.parametrize(
    "method",
    [SimHash(), SimHash(tile_size=7, region_size=20), SimHash(radius=6, region_size=1)],
    ids=["one region", "small tiles", "wide radius"],
)
def test_tiling_preserves_connected_components(table, method):
    rng, values = random.Random(3), {0, -1, -(2**63)}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
            values.add(value - 2**63)
    edges = method.links(
        table("fingerprint long", [(value,) for value in values])
    ).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_close_pairs(values, method.radius)
    )


def test_near_duplicate_cluster_is_not_expanded_into_all_pairs(table):
    cluster = [12345 << 20 ^ 1 << a ^ 1 << b for a, b in combinations(range(63), 2)]
    edges = (
        SimHash()
        .links(table("fingerprint long", [(value,) for value in cluster]))
        .collect()
    )
    assert len(edges) < 3 * len(cluster) < len(find_close_pairs(cluster, 3)) / 20
    assert len(find_connected_components(cluster, edges)[cluster[0]]) == len(cluster)


def test_groups_edge_case_rows(odd_docs):
    rows = SimHash().groups(odd_docs).collect()
    assert Counter(
        (i, value % 2**64, group) for i, value, group in rows
    ) == expected_groups(edge_case_rows())


def test_deduplication_keeps_one_full_row_per_group(odd_docs):
    deduplicated_df = SimHash().keep_one_per_group(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        zip([3, 4, 4, None, 5, 9, -2, 2**40])
    )


def test_empty_input_produces_no_groups(no_docs):
    assert SimHash().groups(no_docs).count() == 0


def test_query_groups_all_sample_documents(spark, sample_folder):
    docs = queries.read_table(spark, sample_folder, "documents").select(
        "doc_id", "text"
    )
    expected = {
        (i, f"{value:016x}", group)
        for i, value, group in expected_groups(docs.collect())
    }
    assert (
        set(to_multiset(queries.simhash_groups(spark, str(sample_folder)))) == expected
    )
