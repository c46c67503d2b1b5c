"""Tests for suffix arrays and substring deduplication, checked against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caregap.llm import queries
from caregap.llm.repeats import remove_duplicate_substrings
from caregap.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpora import DOCUMENTS_SCHEMA, to_multiset, edge_case_rows, random_text


def brute_force_dedup(rows, length: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(t[i : i + length]) for _, t in texts for i in range(len(t) - length + 1)
    )
    results = Counter()
    for doc_id, text in texts:
        keep_mask = bytearray([1]) * len(text)
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                keep_mask[start : start + length] = bytes(length)
        spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        results[doc_id, spans, bytes(compress(text, keep_mask))] += 1
    return results


def collect_dedup_results(deduped) -> Counter:
    return Counter(
        (r.doc_id, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in deduped.collect()
    )


@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 254, 255]), st.integers(1, 40)), max_size=12
    )
)
@settings(deadline=None, max_examples=200)
def test_suffix_array_orders_substrings_too_long_for_one_pass(runs):
    text = b"".join(bytes([symbol]) * length for symbol, length in runs) * 2
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes), st.integers(1, 5)
)
@settings(deadline=None, max_examples=200)
def test_suffix_array_and_lcp_match_brute_force(pattern, repetitions):
    text = pattern * repetitions
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [b"", *(text[start:] for start in suffix_array)]
    expected_lcp = [
        len(os.path.commonprefix(suffixes[i : i + 2])) for i in range(len(text))
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def test_removes_only_duplicate_substrings_from_edge_case_rows(odd_docs):
    deduped = remove_duplicate_substrings(odd_docs)
    assert collect_dedup_results(deduped) == brute_force_dedup(edge_case_rows(), 400)
    assert deduped.columns == [*odd_docs.columns, "kept", "kept_text"]
    assert to_multiset(deduped.filter("text IS NULL"), "kept_text", "data") == {
        (None, "mine"): 2
    }


def test_match_boundary_conditions(table):
    passage = "".join(random.Random(1).choices("abcdefgh", k=1200))
    rows = [
        (1, f"<{passage[:400]}> <{passage[400:799]}>"),
        (2, f"[{passage[:400]}] [{passage[400:799]}]"),
        (3, "x" * 400),
        (4, "y" * 401),
        (5, "ab" * 100_000),
        (6, random_text(1, 90) + passage[800:1000]),
        (7, passage[1000:] + random_text(2, 90)),
        (8, passage[800:]),
        (9, f"aé{random_text(3, 90)}éa"),
        (10, f"bĩ{random_text(3, 90)}èb"),
    ]
    deduped = remove_duplicate_substrings(table(DOCUMENTS_SCHEMA, rows))
    assert collect_dedup_results(deduped) == brute_force_dedup(rows, 400)
    text_by_id = dict(deduped.select("doc_id", "kept_text").collect())
    assert text_by_id[1] == f"<> <{passage[400:799]}>"
    assert [text_by_id[i] for i in (3, 4, 8, 9, 10)] == [
        "x" * 400,
        "",
        passage[800:],
        "aa",
        "bb",
    ]


@pytest.mark.parametrize(("length", "alphabet"), [(11, "ab"), (48, "abcd")])
def test_splits_skewed_anchors_without_missing_duplicates(table, length, alphabet):
    rng = random.Random(length)

    def random_padding(max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    shared_passages = [
        random_text(7, 30)[: length - 1],
        random_text(8, 30)[: 2 * length],
        "z" * length,
        "",
    ]
    rows = [
        (
            i,
            random_padding(length)
            + rng.choice(shared_passages)
            + random_padding(length),
        )
        for i in range(150)
    ]
    deduped = remove_duplicate_substrings(
        table(DOCUMENTS_SCHEMA, rows), length, shard_bytes=8 * length
    )
    assert collect_dedup_results(deduped) == brute_force_dedup(rows, length)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_duplicate_substrings(no_docs).count() == 0


def test_query_matches_brute_force_on_full_sample(spark, sample_folder):
    docs = (
        queries.read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    byte_lengths = {doc_id: len((text or "").encode()) for doc_id, text in docs}
    expected = {
        (
            i,
            byte_lengths[i],
            byte_lengths[i] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for i, spans, kept_bytes in brute_force_dedup(docs, 400)
    }
    assert (
        set(to_multiset(queries.repeated_passages(spark, str(sample_folder))))
        == expected
    )
