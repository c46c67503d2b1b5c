"""Boundary tests for county rates, tier assignment and the tables derived from them."""

import pytest

from caregap import Settings
from caregap.plans import maps, rankings, supply, tiers
from tests.expected import collect_sorted


@pytest.fixture
def rates(table):
    """Return a factory that builds one state's rates from ``{county: (pop_65p, hha_n)}``."""

    def build_rates(counties: dict[str, tuple[float | None, int]]):
        county_rows = [("TX", geoid, geoid) for geoid in counties]
        population_rows = [
            (geoid, 50_000, pop_65p)
            for geoid, (pop_65p, _) in counties.items()
            if pop_65p
        ]
        supply_rows = [
            ("TX", geoid, n, 0, n) for geoid, (_, n) in counties.items() if n
        ]
        return supply.compute_county_rates(
            table("state string, county_geoid string, county_name string", county_rows),
            table(
                "county_geoid string, total_pop double, pop_65p double", population_rows
            ),
            table(
                "state string, county_geoid string, hha_n long, snf_n long, providers_total long",
                [*supply_rows, ("TX", "unlisted", 5, 0, 5)],
            ),
        )

    return build_rates


def _compute_metrics(rates_df, min_pop_65p: int = 1000):
    return tiers.assign_tiers(
        rates_df, tiers.compute_quartile_cuts(rates_df, min_pop_65p), min_pop_65p
    )


def test_rates_include_exactly_the_listed_counties(rates):
    rates_df = rates({"a": (2000, 1), "b": (2000, 0), "c": (None, 3)})
    assert collect_sorted(rates_df, "county_geoid", "providers_total", supply.RATE) == [
        ("a", 1, 5.0),
        ("b", 0, 0.0),
        ("c", 3, None),
    ]


def test_rate_equal_to_cut_falls_in_lower_quartile(table, rates):
    cases = {
        (1834, 0): ("Q1 (Lowest)", 1),
        (18727, 10): ("Q1 (Lowest)", 2),
        (11151, 6): ("Q2", 3),
        (4044, 3): ("Q2", 3),
        (2971, 3): ("Q3", 3),
        (8698, 11): ("Q4 (Highest)", 3),
        (1000, 0): ("Q1 (Lowest)", 1),
        (999, 0): (None, 4),
        (489, 1): (None, 4),
        (None, 0): (None, 4),
    }
    cuts_df = table(
        "state string, q1_cut double, q2_cut double, q3_cut double",
        [("TX", 5.360283468661384, 7.4183976261127595, 10.103139207605963)],
    )
    metrics_df = tiers.assign_tiers(
        rates({str(case): case for case in cases}), cuts_df, 1000
    )
    rows = collect_sorted(
        metrics_df, "pop_65p", "providers_total", "provider_density_quartile", "tier"
    )
    assert {row[:2]: row[2:] for row in rows} == cases


def test_equal_rates_share_a_quartile(rates):
    metrics_df = _compute_metrics(rates({str(n): (n * 1300, n) for n in range(1, 9)}))
    assert collect_sorted(rankings.compute_quartile_distribution(metrics_df)) == [
        ("TX", "Q1 (Lowest)", 8, 100.0)
    ]


def test_legend_includes_empty_tiers_and_min_population(rates):
    legend_df = maps.build_tier_legend(
        _compute_metrics(rates({"a": (2499, 1), "b": (2500, 0)}), 2500), 2500
    )
    assert legend_df.drop("fill_color").collect() == [
        (1, "Zero providers (≥2,500 residents age 65+)", 1),
        (2, "Low density (lowest quartile, >0 providers)", 0),
        (3, "Higher capacity (upper 75%)", 0),
        (4, "Not ranked (<2,500 residents age 65+)", 1),
    ]


def test_extreme_counties_overlap_in_small_state_and_break_ties_by_population(rates):
    metrics_df = _compute_metrics(
        rates({"a": (3000, 0), "b": (1000, 0), "c": (16000, 1)})
    )
    extremes_df = rankings.get_extreme_counties(metrics_df).orderBy(
        "rank_group", "position"
    )
    assert extremes_df.select("county_geoid", supply.RATE).collect() == [
        *[("b", 0), ("a", 0), ("c", 0.62)],
        *[("c", 0.62), ("a", 0), ("b", 0)],
    ]


def test_shortfall_is_minimum_providers_needed_to_exceed_q1_cut(table, rates):
    q1_cut = 3 / 4044 * 10_000
    boundary_populations = range(1348, 1348 * 60, 1348)
    counties = {
        str(pop_65p): (pop_65p, 0)
        for pop_65p in [*boundary_populations, 1000, 4043, 4045]
    }
    cuts_df = table(
        "state string, q1_cut double, q2_cut double, q3_cut double",
        [("TX", q1_cut, 9, 9)],
    )
    shortfall_df = rankings.provider_shortfall(
        tiers.assign_tiers(rates(counties), cuts_df, 1000), cuts_df
    )
    rows = collect_sorted(shortfall_df, "pop_65p", "providers_needed")
    assert len(rows) == len(counties)
    for pop_65p, providers_needed in rows:
        assert (
            (providers_needed - 1) / pop_65p * 10_000
            <= q1_cut
            < providers_needed / pop_65p * 10_000
        )


def test_min_population_must_be_positive():
    with pytest.raises(ValueError, match="min_pop_65p"):
        Settings(min_pop_65p=0)
