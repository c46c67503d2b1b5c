"""Compare ranking, quantile and join operators with brute-force results on skewed random data."""

import random
from datetime import UTC, datetime, timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from caregap.operators.joins import (
    hot_key_join,
    lookup_join,
    next_event_join,
    substring_join,
)
from caregap.operators.quantiles import Quantile, exact_quantiles
from caregap.operators.ranking import (
    ascending,
    descending,
    deduplicate_by_key,
    add_running_totals,
)
from caregap.operators.similarity import fuzzy_join
from tests.brute_force import edit_distance
from tests.expected import collect_sorted


def test_deduplicate_by_key_sorts_nulls_last_and_keeps_null_key(table):
    df = table(
        "key int, name string",
        [(1, "b"), (1, "Z"), (1, None), (None, "Y"), (None, "X")],
    )
    assert collect_sorted(deduplicate_by_key(df, ["key"], ascending("name"))) == [
        (1, "Z"),
        (None, "X"),
    ]


def test_running_totals_carry_across_partitions(table):
    rng = random.Random(1)
    grades = [None, 1, 2, 3]
    rows = [
        (rng.choice("aaaabc"), rng.choice(grades), n, rng.randrange(9))
        for n in range(600)
    ]
    totals = add_running_totals(
        table("team string, grade int, id int, points int", rows),
        ["team"],
        descending("grade") + ascending("id"),
        {"position": lit(1), "total": col("points")},
    )
    expected = []
    for team in "abc":
        ordered = sorted(
            (r for r in rows if r[0] == team), key=lambda r: (-(r[1] or 0), r[2])
        )
        sums = accumulate(row[3] for row in ordered)
        expected += [
            (row[2], n, total) for n, (row, total) in enumerate(zip(ordered, sums), 1)
        ]
    assert collect_sorted(totals, "id", "position", "total") == sorted(expected)


@pytest.mark.parametrize("accuracy", [10, 200, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(table, accuracy):
    rng = np.random.default_rng(2)
    groups = {
        "smooth": rng.lognormal(size=12_001).tolist(),
        "a third zeros": [0.0] * 1000 + rng.random(2000).tolist(),
        "two values": [1.0] * 250 + [9.0] * 750,
        "small": [1.0, 2.0, 3.0, 10.0],
        "single": [7.0],
        "empty": [],
    }
    probabilities = [0.0, 0.02, 0.25, 0.5, 0.75, 0.98, 1.0]
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = exact_quantiles(
        table("name string, value double", rows).repartition(7),
        ["name"],
        {f"cut_{n}": Quantile(col("value"), p) for n, p in enumerate(probabilities)},
        accuracy,
    )
    results = {name: values for name, *values in quantiles.collect()}
    assert results.pop("empty") == [None] * len(probabilities)
    assert results["small"][2:5] == [1.75, 2.5, 4.75]
    for name, values in results.items():
        assert values == pytest.approx(
            np.quantile(groups[name], probabilities), rel=1e-12
        )


def test_lookup_join_never_matches_null_keys(table):
    df = table("zip string, n int", [("1", 1), (None, 2), ("9", 3)])
    lookup = table("zip string, county string", [("1", "a"), (None, "b")])
    joined = lookup_join(df, lookup, ["zip"])
    assert collect_sorted(joined, "n", "county") == [(1, "a"), (2, None), (3, None)]


@pytest.mark.parametrize("hot_from", [1, 5, 12, 100])
def test_hot_key_join_matches_left_join_at_any_threshold(table, hot_from):
    zips = ["1"] * 10 + ["9"] * 6 + [None] * 6 + ["2", "8"]
    counties = {"1": "a", "2": "b", "3": "c"}
    joined = hot_key_join(
        table("n int, zip string", enumerate(zips)),
        table("zip string, county string", [*counties.items(), (None, "never")]),
        ["zip"],
        hot_from,
    )
    expected = [
        (n, zip_code, counties.get(zip_code)) for n, zip_code in enumerate(zips)
    ]
    assert collect_sorted(joined, "n", "zip", "county") == expected


def test_lookup_join_rejects_mismatched_key_types(table):
    with pytest.raises(TypeError):
        lookup_join(table("key int", [(1,)]), table("key long", [(1,)]), ["key"])


def test_substring_join_finds_all_matches(table):
    rng = random.Random(3)

    def make_random_word(max_length: int) -> str:
        return "".join(rng.choices("ab.%😀", k=rng.randint(0, max_length)))

    texts = {(rng.choice("xxy"), make_random_word(9)) for _ in range(150)}
    patterns = {(rng.choice("xxyz"), make_random_word(4)) for _ in range(120)}
    joined = substring_join(
        table("key string, text string", [*texts, ("x", None), (None, "ab")]),
        table("key string, pattern string", patterns),
        ["key"],
        "text",
        "pattern",
    )
    expected = {
        (k, text, p)
        for k, text in texts
        for key, p in patterns
        if k == key and p in text
    }
    assert set(collect_sorted(joined, "key", "text", "pattern")) == expected


def test_next_event_join_matches_first_event_within_time_window(table):
    rng = random.Random(4)
    week = timedelta(hours=168)
    epsilon = timedelta(microseconds=1)

    def make_random_timestamp() -> datetime:
        return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(
            hours=rng.randrange(0, 2400, 3)
        )

    events = {(rng.choice("aab"), make_random_timestamp()) for _ in range(40)}
    events = sorted(
        events | {(key, event_ts + timedelta(seconds=9)) for key, event_ts in events}
    )
    rows = [(rng.choice("aabc"), make_random_timestamp()) for _ in range(300)]
    rows += [
        (key, event_ts - gap)
        for key, event_ts in events
        for gap in (-epsilon, 0 * epsilon, week, week + epsilon)
    ]
    joined = next_event_join(
        table(
            "key string, asked timestamp, id int",
            [(*row, n) for n, row in enumerate(rows)],
        ),
        table(
            "key string, at timestamp, event int",
            [(*e, n) for n, e in enumerate(events)],
        ),
        ["key"],
        "asked",
        "at",
        week,
    )
    events_in_window = [
        [
            n
            for n, (k, event_ts) in enumerate(events)
            if k == key and start_ts <= event_ts <= start_ts + week
        ]
        for key, start_ts in rows
    ]
    expected = [min(candidates, default=None) for candidates in events_in_window]
    assert collect_sorted(joined, "id", "event") == list(enumerate(expected))


def test_fuzzy_join_finds_all_pairs_at_any_string_length(table):
    rng = random.Random(5)
    alphabet = "abcé😀"

    def apply_random_edits(word: str) -> str:
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(word))
            word = (
                word[:index]
                + rng.choice(["", *alphabet])
                + word[index + rng.randint(0, 1) :]
            )
        return word

    lengths = [*range(6), *range(26, 36), 70] * 3
    words = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    queries = {apply_random_edits(word) for word in sorted(words) for _ in range(4)}
    queries |= {
        variant for word in words for variant in (word[2:], word[:-2], f"aa{word}")
    }
    joined = fuzzy_join(
        table("key int, query string", [(1, query) for query in queries]),
        table(
            "key int, word string", [(key, word) for word in words for key in (1, 2)]
        ),
        ["key"],
        "query",
        "word",
    )
    candidate_pairs = [
        (q, w) for q in queries for w in words if abs(len(q) - len(w)) <= 2
    ]
    expected = [
        (q, w, distance)
        for q, w in candidate_pairs
        if (distance := edit_distance(q, w)) <= 2
    ]
    assert collect_sorted(joined, "query", "word", "distance") == sorted(expected)
