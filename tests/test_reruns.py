"""Tests for how reruns use the state persisted by earlier runs."""

from datetime import UTC, date, datetime

import pytest

from caregap import Run, Settings, Study
from caregap.__main__ import main
from caregap.errors import InputError
from caregap.jobs.gate import get_published_metrics_table
from caregap.queries import geography, history, lookups, quality, stages
from caregap.sources.outputs import Outputs
from tests import small_world
from tests.expected import collect_sorted
from tests.small_world import (
    APRIL,
    ASH,
    BIRCH,
    CEDAR,
    CITY,
    DUNE,
    JANUARY,
    make_agency,
    make_response,
)


@pytest.fixture
def world(spark, tmp_path_factory):
    return lambda **overrides: small_world.write(
        tmp_path_factory.mktemp("world"), **overrides
    )


def _run_geocoding(spark, inputs, output, zip_code: str, **settings) -> tuple:
    run = Run(spark, inputs, output, Settings(**settings))
    run.run_stage("geocode_by_postal_code")
    row = (
        run.outputs.dataset("geocode_by_postal_code")
        .filter(f"zip5 = '{zip_code}'")
        .first()
    )
    return row.county_geoid, row.match_method


def _read_csv_rows(directory) -> list[str]:
    return [
        line
        for file in sorted(directory.glob("*.csv"))
        for line in file.read_text().split()[1:]
    ]


def test_cache_prefers_manual_edits_and_persists_without_response_log(
    spark, world, tmp_path
):
    stages.geocode_by_postal_code(spark, world(), tmp_path)
    # Use an older date and a higher GEOID than the stored entry, so ranking alone can't select it.
    edited_cache = [("TX", "33333", CITY, "0.1", "by hand", "2020-01-01")]
    rerun_inputs = world(zip_lookup_cache=edited_cache, zip_lookup_responses=[])
    assert _run_geocoding(spark, rerun_inputs, tmp_path, "33333", offline=True) == (
        CITY,
        "hud_usps_cached",
    )
    assert _run_geocoding(spark, rerun_inputs, tmp_path, "44444") == (None, None)
    assert (
        _run_geocoding(spark, rerun_inputs, tmp_path, "44444", reuse_cache=True)[0]
        == CEDAR
    )
    stored_cache = lookups.lookup_cache_upsert(spark, rerun_inputs, tmp_path)
    assert dict(collect_sorted(stored_cache, "zip5", "county_geoid")) == {
        "11111": CEDAR,
        "33333": CITY,
        "44444": CEDAR,
    }
    assert collect_sorted(
        lookups.unresolved_keys(spark, rerun_inputs, tmp_path), "zip5"
    ) == [("55555",)]


def test_stored_population_snapshot_does_not_require_source_table(
    spark, world, tmp_path
):
    without_source = world(county_population=None)
    with pytest.raises(InputError, match="county_population"):
        stages.population_snapshot(spark, without_source, tmp_path)
    first_snapshot = collect_sorted(
        stages.population_snapshot(spark, world(), tmp_path)
    )
    assert (
        collect_sorted(stages.population_snapshot(spark, without_source, tmp_path))
        == first_snapshot
    )


def test_each_release_uses_its_own_responses_and_accumulated_cache(
    spark, world, tmp_path
):
    july = date(2024, 7, 1)
    midnight = datetime(2024, 4, 1, tzinfo=UTC)
    zips = {"1": "44444", "2": "55555", "3": "55555"}
    releases = (JANUARY, APRIL, july)
    inputs = world(
        agency_feed=[
            make_agency(n, "A", zips[n], release=r) for n in zips for r in releases
        ],
        zip_lookup_responses=[
            make_response(1, "44444", CEDAR, midnight.replace(year=2023)),
            make_response(2, "44444", DUNE, midnight),
            make_response(3, "55555", ASH, midnight),
        ],
    )
    geocoded = history.geocode_successive_runs(spark, inputs, tmp_path).filter(
        "ccn < '3'"
    )
    assert collect_sorted(
        geocoded, "ccn", "release_date", "county_geoid", "match_method"
    ) == [
        ("1", JANUARY, CEDAR, "hud_usps"),
        ("1", APRIL, CEDAR, "hud_usps_cached"),
        ("1", july, CEDAR, "hud_usps_cached"),
        ("2", JANUARY, None, None),
        ("2", APRIL, ASH, "hud_usps"),
        ("2", july, ASH, "hud_usps_cached"),
    ]
    reports_dir = tmp_path / "releases/2024-04-01/reports"
    assert _read_csv_rows(reports_dir / "unresolved_keys") == ["TX,55555,2"]
    assert _read_csv_rows(
        tmp_path / "releases/2024-01-01/reports/qc_match_methods"
    ) == [
        "TX,unmatched,2",
        "TX,hud_usps,1",
    ]
    rerun = history.geocode_successive_runs(spark, inputs, tmp_path).filter("ccn < '3'")
    assert collect_sorted(rerun) == collect_sorted(geocoded)


def test_state_failing_quality_gate_keeps_previously_published_rows(
    spark, world, tmp_path
):
    first_run = quality.gated_publish(spark, world(), tmp_path, min_percent=70)
    assert set(collect_sorted(first_run, "state", "published", "n_published")) == {
        ("OK", False, 0),
        ("TX", True, 5),
    }
    second_run = quality.gated_publish(
        spark, world(county_aliases=[]), tmp_path, min_percent=70
    )
    assert set(
        collect_sorted(second_run.filter("state = 'TX'"), "published", "n_published")
    ) == {(False, 5)}
    outputs = Outputs(spark, tmp_path)
    birch_filter = f"county_geoid = '{BIRCH}'"
    quarantined = outputs.dataset("held_back").filter(birch_filter)
    assert collect_sorted(quarantined, "snf_n", "failed_checks") == [
        (0, ["name_match"])
    ]
    published = get_published_metrics_table(
        outputs, quarantined.drop("failed_checks")
    ).read()
    assert collect_sorted(published.filter(birch_filter), "snf_n") == [(1,)]


def test_tier_command_zero_pads_csv_geoids_and_assigns_tiers(spark, tmp_path):
    (tmp_path / "rates.csv").write_text(
        "state,county_geoid,total_pop,pop_65p,providers_total,providers_per_10k_65p\n"
        "AL,1001,9000,1e3,0,0\nAL,1003,9000,2000,2,10\nAL,1005,NA,NA,1,NA\n"
    )
    assert (
        main(["tier", str(tmp_path / "rates.csv"), str(tmp_path), "--code-width", "5"])
        == 0
    )
    metrics = Outputs(spark, tmp_path).dataset("imported_metrics")
    assert collect_sorted(metrics, "county_geoid", "tier") == [
        ("01001", 1),
        ("01003", 3),
        ("01005", 4),
    ]


def test_zip_overrides_match_regex_when_enabled(spark, world):
    rule = (1, "TX", "ASH", r"^\d\s+OAK", "11111", "22222")
    literal_study = Study.of(spark, world(zip_overrides=[rule]))
    assert literal_study.corrected_agencies.filter("rule_id = 1").isEmpty()
    regex_study = Study(literal_study.inputs, Settings(override_patterns=True))
    assert collect_sorted(
        regex_study.corrected_agencies.filter("rule_id = 1"), "ccn"
    ) == [("3",)]


def test_zip_resolves_ambiguous_county_name_only_if_source_matches_a_candidate(
    spark, world
):
    facilities = [
        small_world.make_facility(z, "Ash", z, "30.1", "-99.7")
        for z in ("22222", "44444")
    ]
    inputs = world(
        facility_feed=facilities,
        zip_lookup_cache=[("TX", "22222", CITY, None, None, None)],
    )
    assert collect_sorted(
        geography.settle_namesakes(spark, inputs), "ccn", "geoid", "settled_by"
    ) == [
        ("22222", CITY, "zip"),
        ("44444", ASH, "unsettled"),
    ]


def test_overview_layer_uses_point_markers_for_small_counties(spark, world):
    markers = geography.overview_map_layer(spark, world(), resolution=2).filter(
        "wkt LIKE 'POINT%'"
    )
    assert collect_sorted(markers.groupBy("tier").sum("n_hidden")) == [
        (1, 1),
        (3, 3),
        (4, 2),
    ]
