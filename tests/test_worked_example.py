"""Check query output on the :mod:`tests.small_world` dataset against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from caregap.catalog import get_builtin_queries
from tests import small_world
from tests.expected import sort_nulls_last, collect_sorted
from tests.small_world import APRIL, ASH, BIRCH, CEDAR, CITY, DUNE, ELM, JANUARY

LOWEST, HIGHEST = "Q1 (Lowest)", "Q4 (Highest)"
HIGHER_CAPACITY_STYLE = ("Higher capacity (Q2–Q4)", "#5B7DAA")

# Texas has 8 providers for 8,500 residents age 65+. The weighted variance of its county rates,
# minus the sampling variance, is 43/289 per million, against a mean of 272,000/289 per million.
STATE_RATE = 80_000 / 8500


def expected_smoothed_row(county_geoid: str, pop_65p: int, rate: float) -> tuple:
    weight = 43 / (43 + 272_000 / pop_65p)
    return (
        "TX",
        county_geoid,
        rate,
        STATE_RATE,
        weight,
        weight * rate + (1 - weight) * STATE_RATE,
    )


def with_texas_state(*rows: tuple) -> list[tuple]:
    return [("TX", *row) for row in rows]


EXPECTED = {
    "qc_ingest_profile": [
        ("hha", "TX", 10, 7, 1, 1, None, 0),
        ("snf", "TX", 4, 4, 0, 1, 0, None),
    ],
    "top_values": [
        ("hha", "TX", 1, "11111", 6),
        ("hha", "TX", 2, "33333", 1),
        ("hha", "TX", 3, "44444", 1),
        ("hha", "TX", 4, "55555", 1),
        ("hha", "TX", 5, None, 1),
        ("snf", "TX", 1, "Ash", 2),
        ("snf", "TX", 2, "Nowhere", 1),
        ("snf", "TX", 3, "Old Birch", 1),
    ],
    "scan_lookup_cache": with_texas_state(
        ("11111", CEDAR, None, "by hand", None),
        ("33333", BIRCH, 0.5, "by hand", date(2023, 5, 1)),
    ),
    "qc_name_match": with_texas_state((4, 4, 3, 75, 1)),
    "qc_unmatched_names": with_texas_state(("Nowhere", 1, 1)),
    "qc_postal_match": with_texas_state((8, 7, 6, 1, 1, 85.71)),
    "qc_match_methods": with_texas_state(
        ("census_zcta", 4), ("hud_usps_cached", 1), ("hud_usps", 1), ("unmatched", 2)
    ),
    "qc_unmatched_postal_codes": with_texas_state(("55555", 1, 1)),
    "qc_rollup_reconciliation": with_texas_state((8, 4, 2, 1, 3, 5, 3, 8)),
    "qc_missing_demand": [("OK", ELM, "Elm County", None, None, 0, 0, 0)],
    "qc_spine_coverage": [("OK", 1, 1, 0, 1, 1), ("TX", 5, 5, 3, 2, 0)],
    "qc_thresholds": [("OK", 1000, None, None, None), ("TX", 1000, 3.75, 7.5, 15)],
    "qc_tier_counts": [("OK", 1, 0, 1, 0, 0, 0), ("TX", 5, 4, 1, 1, 1, 3)],
    "qc_row_fates": [
        ("hha", None, "unknown_state", 1),
        ("hha", "TX", "duplicate", 2),
        ("hha", "TX", "no_county", 2),
        ("hha", "TX", "no_key", 1),
        ("hha", "TX", "counted", 5),
        ("snf", "TX", "no_county", 1),
        ("snf", "TX", "counted", 3),
    ],
    "key_collision_audit": [("hha", "TX", "2", 2, "2A,2B", 2)],
    "shared_key_audit": [("1", 2, "hha TX,snf TX", 3)],
    "recover_missing_keys": [("hha", "TX", "ALPHA", "11111", 1, 1, "1")],
    "recoverable_postal_codes": with_texas_state(("777", None, "00777", 1, DUNE)),
    "recoverable_coordinates": with_texas_state(("11", BIRCH, "swapped", -99.7, 30.1)),
    "crosswalk_disagreement": with_texas_state(("11111", ASH, CEDAR, None, 3)),
    "qc_orphan_codes": [("population", "4800099", 1, None)],
    "qc_override_usage": [
        (1, "TX", "ASH", "9 OAK", "11111", "22222", 1),
        (2, "TX", "ASH", "5 ELM", "11111", "22222", 0),
    ],
    "qc_alias_usage": with_texas_state(("Old Birch", "Birch", None, BIRCH, 1)),
    "qc_shadowed_counties": with_texas_state((CITY, "Ash", ASH, 2)),
    "qc_population_pulls": [
        ("48", 2021, "codes", 1, 0, 0, 0),
        ("48", 2022, "codes", 5, 0, 0, 0),
        ("48", 2023, "codes", 6, 0, 0, 1),
    ],
    "top_areas_by_supply": with_texas_state(
        (1, ASH, 2, 2, 4), (2, BIRCH, 2, 1, 3), (3, CEDAR, 1, 0, 1)
    ),
    "zero_supply_areas": with_texas_state((1, DUNE, "Dune County", 4000, 1000, 0, 0)),
    "state_national_rollup": [
        ("all", None, None, 6, 8, 8500, STATE_RATE),
        ("state", "OK", None, 1, 0, 0, None),
        ("state", "TX", None, 5, 8, 8500, STATE_RATE),
        ("tier", None, 1, 1, 0, 1000, 0),
        ("tier", None, 3, 3, 8, 7000, 80 / 7),
        ("tier", None, 4, 2, 0, 500, 0),
        ("state_tier", "OK", 4, 1, 0, 0, None),
        ("state_tier", "TX", 1, 1, 0, 1000, 0),
        ("state_tier", "TX", 3, 3, 8, 7000, 80 / 7),
        ("state_tier", "TX", 4, 1, 0, 500, 0),
    ],
    "scatter_axes": with_texas_state((0.108, 0.492, 0, 26)),
    "scatter_dataset": with_texas_state(
        (ASH, 0.2, 10, 3, *HIGHER_CAPACITY_STYLE),
        (CEDAR, 0.4, 5, 3, *HIGHER_CAPACITY_STYLE),
        (DUNE, 0.25, 0, 1, "Zero providers (eligible)", "#C65D57"),
    ),
    "linear_trend: n_points slope r2 caption": [
        (
            3,
            -150 / 13,
            3 / 52,
            "Eligible counties trend: slope = -11.54 providers per 10k 65+ per +1.0 in aging share;"
            " R² = 0.058",
        )
    ],
    "chart_notes: note": [
        *[
            (
                "Agencies and nursing facilities count alike. Ranked from 1,000 older residents.",
            )
        ]
        * 2,
        (
            "The top twentieth of rates, above 26, is left out. Gray: under 1,000 older residents.",
        ),
        ("0 of the ranked counties have no provider at all.",),
        ("1 of the ranked counties have no provider at all.",),
    ],
    "figure_labels: title x_low_label x_high_label": [
        (
            "Where Oklahoma has few long-term-care providers for its older residents",
            None,
            None,
        ),
        (
            "Where Texas has few long-term-care providers for its older residents",
            None,
            None,
        ),
        ("Counties of Oklahoma that are large enough to rank", None, None),
        ("Counties of Texas that are large enough to rank", None, None),
        ("Provider density against aging in the counties of Texas", "11%", "49%"),
        ("Largest counties of Texas with no provider", None, None),
        ("How the agencies of Texas were placed in counties", None, None),
    ],
    "neighbor_pooled_rates": [
        ("OK", ELM, 4, 1, 0, 500, 0, False),
        ("TX", ASH, 3, 2, 7, 5000, 14, False),
        ("TX", BIRCH, 3, 3, 8, 7000, 80 / 7, False),
        ("TX", CEDAR, 3, 3, 4, 4000, 10, False),
        ("TX", DUNE, 1, 3, 1, 3500, 20 / 7, True),
        ("TX", CITY, 4, 2, 0, 1500, 0, False),
    ],
    "national_tiers": [
        ("OK", ELM, None, 4, None, 4, None),
        ("TX", ASH, 10, 3, "Q3", 3, 3),
        ("TX", BIRCH, 30, 3, HIGHEST, 3, 4),
        ("TX", CEDAR, 5, 3, "Q2", 3, 2),
        ("TX", DUNE, 0, 1, LOWEST, 1, 1),
        ("TX", CITY, 0, 4, None, 4, None),
    ],
    "threshold_sensitivity": [
        *[
            ("OK", min_pop_65p, None, 0, 0, 0, 1, 0)
            for min_pop_65p in (250, 500, 1000, 2500, 5000)
        ],
        ("TX", 250, 0, 2, 0, 3, 0, 1),
        ("TX", 500, 0, 2, 0, 3, 0, 1),
        ("TX", 1000, 3.75, 1, 0, 3, 1, 0),
        ("TX", 2500, 10, 0, 1, 0, 4, 4),
        ("TX", 5000, None, 0, 0, 0, 5, 4),
    ],
    "registry_gaps": [
        ("OK", ELM, 4, 4, 4, False),
        ("TX", ASH, 3, 3, 3, False),
        ("TX", BIRCH, 3, 3, 3, False),
        ("TX", CEDAR, 3, 3, 1, True),
        ("TX", DUNE, 1, 1, 1, False),
        ("TX", CITY, 4, 4, 4, False),
    ],
    "area_weighted_supply": with_texas_state(
        (ASH, 2, 1.5), (BIRCH, 2, 2.5), (CEDAR, 1, 1)
    ),
    "snapshot_consistency": with_texas_state(
        (ASH, 2000, 4000, "Q2", "Q3", 3, 3, "rate_or_cuts"),
        (CEDAR, 2000, 2000, LOWEST, "Q2", 2, 3, "rate_or_cuts"),
        (DUNE, 900, 1000, None, LOWEST, 4, 1, "eligibility"),
    ),
    "tiers_by_release": [
        (JANUARY, "OK", ELM, 0, 0, None, 4, None),
        (JANUARY, "TX", ASH, 1, 1, 5, 3, None),
        *[(JANUARY, "TX", county, 0, 0, 0, 1, None) for county in (BIRCH, CEDAR, DUNE)],
        (JANUARY, "TX", CITY, 0, 0, 0, 4, None),
        (APRIL, "OK", ELM, 0, 0, None, 4, 4),
        (APRIL, "TX", ASH, 2, 1, 7.5, 3, 3),
        (APRIL, "TX", BIRCH, 2, 1, 30, 3, 1),
        (APRIL, "TX", CEDAR, 1, 0, 5, 3, 1),
        (APRIL, "TX", DUNE, 0, 0, 0, 1, 1),
        (APRIL, "TX", CITY, 0, 0, 0, 4, 4),
    ],
    "smoothed_rates": [
        expected_smoothed_row(ASH, 4000, 10),
        expected_smoothed_row(BIRCH, 1000, 30),
        expected_smoothed_row(CEDAR, 2000, 5),
        expected_smoothed_row(DUNE, 1000, 0),
        expected_smoothed_row(CITY, 500, 0),
    ],
    "demand_forecast": [
        ("OK", ELM, 0, 0, None, None, None),
        ("TX", ASH, 4, 3, 2, 512_000, 40 / 512),
        ("TX", BIRCH, 3, 2, None, None, None),
        ("TX", CEDAR, 1, 2, None, None, None),
        ("TX", DUNE, 0, 2, None, None, None),
        ("TX", CITY, 0, 2, None, None, None),
    ],
    "learned_zip_fallback": with_texas_state(("55555", 1, 2, ASH, 1)),
    "current_supply": with_texas_state(
        (ASH, 2, 1, 3, APRIL, APRIL),
        (BIRCH, 2, 1, 3, APRIL, APRIL),
        (CEDAR, 1, 0, 1, APRIL, APRIL),
    ),
    "settle_namesakes": with_texas_state(
        ("1", "Ash", 2, ASH, ASH, "coordinates"),
        ("11", "Birch", 1, BIRCH, BIRCH, "name"),
        ("12", "Nowhere", 0, None, None, "unmatched"),
        ("13", "Ash", 2, ASH, CITY, "coordinates"),
    ),
    "catchment_access": with_texas_state(
        (ASH, 4000, 1, 2),
        (BIRCH, 1000, 1, 2),
        (CEDAR, 2000, 0, 0),
        (DUNE, 1000, 1, 20 / 3),
        (CITY, 500, 1, 20 / 3),
    ),
    "new_site_plan": with_texas_state((DUNE, 1000, CEDAR, 1, 1, 1000)),
    "gated_publish": [
        ("OK", "name_match", 0, 0, True, False, 0),
        ("OK", "zip_match", 0, 0, True, False, 0),
        ("OK", "population", 0, 1, False, False, 0),
        ("OK", "supply_kept", 0, 0, True, False, 0),
        ("TX", "name_match", 3, 4, False, False, 0),
        ("TX", "zip_match", 6, 7, False, False, 0),
        ("TX", "population", 5, 5, True, False, 0),
        ("TX", "supply_kept", 8, 8, True, False, 0),
    ],
}


@pytest.fixture(scope="module")
def running(request, spark, tmp_path_factory):
    """Submit the selected test cases to a thread pool and yield their futures, keyed by case.

    Each case is a query name, optionally followed by a colon and the columns to select.
    """
    data_dir = small_world.write(tmp_path_factory.mktemp("world"))
    queries = get_builtin_queries()
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]

    def run_query(case: str) -> list[tuple]:
        query_name, _, columns = case.partition(":")
        return collect_sorted(queries[query_name](spark, data_dir), *columns.split())

    pool = ThreadPoolExecutor(6)
    yield {
        (case := item.callspec.params["case"]): pool.submit(run_query, case)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", EXPECTED)
def test_query_returns_expected_rows(running, case):
    assert running[case].result() == [
        pytest.approx(row) for row in sort_nulls_last(EXPECTED[case])
    ]
