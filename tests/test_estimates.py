"""Tests for sketches, sampling and models on synthetic nulls, ties and degenerate features."""

import numpy as np
import pytest

from caregap.plans import estimates, models
from tests.expected import collect_sorted

METRICS_SCHEMA = (
    "state string, county_geoid string, eligible_for_rate boolean, total_pop double, "
    "pop_65p double, aging_share double, providers_total long, "
    "hha_per_10k_65p double, snf_per_10k_65p double"
)

IMPLAUSIBLE_COUNTIES = [
    ("TX", "small", False, 900, 90, 0.1, 5, 0, 0),
    ("TX", "swapped", True, 1000, 5000, 5.0, 5, 0, 0),
    ("TX", "unknown", True, None, 5000, None, 5, 0, 0),
]


def test_approximate_quantiles_stay_within_rank_error_with_many_ties(table):
    rates = np.random.default_rng(1).exponential(size=60_000)
    rates[::3] = 0
    rows = [("TX", 1000, rate) for rate in rates] + [
        ("OK", 999, 5.0),
        ("OK", None, None),
    ]
    counties = table("state string, pop_65p double, providers_per_10k_65p double", rows)
    quantiles = collect_sorted(
        estimates.estimate_quantile_cuts(counties.repartition(6), 1000)
    )
    assert [(scope, n) for scope, _, n, _ in quantiles] == [("ALL", 60_000)] * 4 + [
        ("TX", 60_000)
    ] * 4
    for _, percent, _, cutoff in quantiles:
        assert (
            (rates < cutoff).mean() - 0.001
            <= percent / 100
            <= (rates <= cutoff).mean() + 0.001
        )


def test_estimates_ignore_null_keys_and_zips(table):
    df = table(
        "registry string, state string, release_date int, ccn string, zip string",
        [("hha", "TX", 1, None, None), *[("hha", "TX", 2, "7", "11111")] * 2],
    )
    providers = estimates.estimate_distinct_providers(estimates.provider_sketches(df))
    assert collect_sorted(providers.drop("registry", "state")) == [
        (1, 1, 0),
        (2, 2, 1),
        (None, 3, 1),
    ]
    assert collect_sorted(estimates.crowded_zips(df)) == [("TX", "11111", 2, 2)]


def test_audit_sample_is_uniform_and_includes_small_strata_in_full(table):
    rows = [(str(n // 40), str(n % 40), "hud_usps", "1", "1") for n in range(4000)]
    rows += [("TX", "1", None, None, None), ("TX", None, None, None, None)]
    schema = "state string, ccn string, match_method string, zip5 string, county_geoid string"
    sample = estimates.draw_audit_sample(table(schema, rows))
    assert collect_sorted(sample.filter("state = 'TX'")) == [
        ("TX", "1", "unmatched", None, None, 1, 1.0)
    ]
    sample_counts = [
        n for _, n in sample.filter("weight = 2").groupBy("ccn").count().collect()
    ]
    assert sample_counts == pytest.approx([50] * 40, abs=20)


def test_expected_supply_is_null_when_no_county_has_a_provider(table):
    counties = [
        ("TX", str(n), True, 9000 * n, 1000, 1 / 9 / n, 0, 0, 0) for n in (1, 2, 3)
    ]
    training_df = models.build_supply_training_data(
        table(METRICS_SCHEMA, counties + IMPLAUSIBLE_COUNTIES)
    )
    predictions = models.predict_expected_supply(
        training_df, models.fit_supply_model(training_df)
    )
    assert collect_sorted(predictions) == [
        ("TX", geoid, 0, None, None) for geoid in "123"
    ]


def test_peer_clustering_groups_similar_counties_and_ignores_constant_features(table):
    rates = {"a": 0.0, "b": 3.0, "c": 0.0, "d": 3.0, "e": 9.0}
    counties = [
        ("TX", geoid, True, 7000, 1100, 0.1, 1, rate, 0.7)
        for geoid, rate in rates.items()
    ]
    features = models.build_peer_features(
        table(METRICS_SCHEMA, counties + IMPLAUSIBLE_COUNTIES)
    )
    clustered = models.cluster_counties(
        features, models.compute_scaling_stats(features).collect()
    )
    peers = models.compute_centroid_distances(
        clustered, models.compute_peer_centroids(clustered)
    )
    assert collect_sorted(peers.drop("state")) == [
        (*pair, 0) for pair in zip("abcde", "ababe")
    ]
