"""Tests for spaced-seed matching, checked against a brute-force sliding-window comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from caregap.llm import queries
from caregap.llm.decontamination import SpacedSeedMatcher
from tests.llm.corpora import DOCUMENTS_SCHEMA, to_multiset, random_text

BENCHMARK_SCHEMA = "item_id long, text string"


def has_overlap(document: str, item: str) -> bool:
    doc_words = document.split()
    item_words = item.split()
    window_size, max_mismatches = (
        (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
    )
    return window_size >= 7 and any(
        sum(doc_words[i + n] != item_words[j + n] for n in range(window_size))
        <= max_mismatches
        for i in range(len(doc_words) - window_size + 1)
        for j in range(len(item_words) - window_size + 1)
    )


def test_tolerates_two_substitutions_but_not_three(table):
    item = random_text(1, 30).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    quotes = [
        ["x" if i in positions else word for i, word in enumerate(item[5:18])]
        for positions in substitutions
    ]
    docs = table(
        DOCUMENTS_SCHEMA,
        enumerate(f"so {' '.join(quote)} and so on" for quote in quotes),
    )
    report = SpacedSeedMatcher().report(
        docs, table(BENCHMARK_SCHEMA, [(1, " ".join(item))])
    )
    flags = dict(report.select("doc_id", "contaminated").collect())
    assert flags == {
        doc_id: len(positions) == 2 for doc_id, positions in enumerate(substitutions)
    }


@pytest.mark.parametrize("most_broadcast_seeds", [0, 10_000])
def test_overlaps_match_brute_force(table, most_broadcast_seeds):
    rng = random.Random(4)
    docs, items = (
        [
            (i, " ".join(rng.choices("aab", k=rng.randint(0, max_words))))
            for i in range(count)
        ]
        for count, max_words in ((40, 30), (14, 20))
    )
    matcher = SpacedSeedMatcher(most_broadcast_seeds=most_broadcast_seeds)
    overlaps = matcher.overlaps(
        table(DOCUMENTS_SCHEMA, docs), table(BENCHMARK_SCHEMA, items)
    )
    expected = {
        (i, j) for i, doc in docs for j, item in items if has_overlap(doc, item)
    }
    assert set(to_multiset(overlaps, "doc_id", "item_id")) == expected
    assert 10 < len(expected) < 400


def test_locates_overlap_ignoring_case_and_punctuation(table):
    item = random_text(1, 30).split()
    quote = ",\n".join([*item[4:12], "other", *item[13:24]]).upper()
    overlaps = SpacedSeedMatcher().overlaps(
        table(DOCUMENTS_SCHEMA, [(1, f"As they say: {quote}!")]),
        table(BENCHMARK_SCHEMA, [(9, " ".join(item))]),
    )
    assert to_multiset(overlaps.drop("key")) == {(1, 9, 3, 4, 20, 19): 1}


def test_document_containing_entire_benchmark_overlaps_every_item(table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    items = [random_text(item_id, 30) for item_id in range(3000)]
    docs = table(DOCUMENTS_SCHEMA, [(1, " ".join(" ".join(items).split()[5:-5]))])
    overlaps = SpacedSeedMatcher().overlaps(
        docs, table(BENCHMARK_SCHEMA, enumerate(items))
    )
    full_matches = [(item_id, 30 * item_id - 5, 0, 30) for item_id in range(1, 2999)]
    expected = [(0, 0, 5, 25), *full_matches, (2999, 30 * 2999 - 5, 0, 25)]
    assert to_multiset(
        overlaps, "item_id", "doc_start", "item_start", "n_words"
    ) == Counter(expected)


def test_handles_edge_cases_in_documents_and_benchmark(odd_docs, table):
    suffix = " ".join(random_text(5, 70_000).split()[-13:])
    items = [
        (1, random_text(3, 30)),
        (1, random_text(3, 30)),
        (None, random_text(4, 15)),
        (2, suffix),
        (3, None),
    ]
    benchmark = table(BENCHMARK_SCHEMA, [*items, (4, ""), (5, "One")]).selectExpr(
        "*", "1 AS words"
    )
    report = SpacedSeedMatcher().report(odd_docs, benchmark).collect()
    assert len(report) == 12
    assert {row.doc_id: row[2:] for row in report if row.contaminated} == {
        4: ([1], 30),
        None: ([], 15),
        2**40: ([2], 13),
    }
    clean_docs = SpacedSeedMatcher().drop_contaminated(odd_docs, benchmark)
    assert clean_docs.columns == odd_docs.columns
    assert to_multiset(odd_docs, "doc_id") - to_multiset(
        clean_docs, "doc_id"
    ) == Counter([(4,), (None,), (2**40,)])


def test_empty_inputs_report_no_contamination(table, no_docs):
    rows = [(1, random_text(1, 20))]
    assert (
        SpacedSeedMatcher().report(no_docs, table(BENCHMARK_SCHEMA, rows)).count() == 0
    )
    clean_docs = SpacedSeedMatcher().drop_contaminated(
        table(DOCUMENTS_SCHEMA, rows), table(BENCHMARK_SCHEMA, [])
    )
    assert clean_docs.count() == 1


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask finds"):
        SpacedSeedMatcher(masks=("111111",))


def test_query_flags_documents_containing_benchmark_items(spark, sample_folder):
    docs, items = (
        queries.read_table(spark, sample_folder, t) for t in ("documents", "benchmark")
    )
    item_texts = [row.text for row in items.collect()]
    exact_match_ids = {
        row.doc_id
        for row in docs.collect()
        if any(text in row.text for text in item_texts)
    }
    report = queries.benchmark_contamination(spark, str(sample_folder))
    flagged_ids = {row.doc_id for row in report.filter("contaminated").collect()}
    assert exact_match_ids <= flagged_ids
    assert 0 < len(flagged_ids) <= 1.2 * len(exact_match_ids)
