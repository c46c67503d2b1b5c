"""Tables that scale with providers or ZIPs must stay off the driver, even if they look small."""

import re

import pytest
from pyspark.sql import DataFrame

from caregap import Study
from caregap.jobs import releases
from caregap.operators import graph, joins
from caregap.operators.nearest import find_pairs_within_radius
from caregap.plans import access, audits, charts, maps, models, postal, scenarios
from caregap.session import materialize
from caregap.sources.inputs import Inputs
from caregap.sources.outputs import Outputs
from caregap.streaming.providers import SupplyCounter
from tests import small_world
from tests.expected import collect_sorted


def _get_executed_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def _get_broadcast_keys(df: DataFrame, capsys) -> set[str]:
    broadcast_joins = re.findall("BroadcastHashJoin.*", _get_executed_plan(df, capsys))
    return set(re.findall(r"(\w+)#", " ".join(broadcast_joins)))


class LargeInputs(Inputs):
    """Inputs that treat every table as large, regardless of its actual size."""

    def are_small(self, *names: str) -> bool:
        return False


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory) -> str:
    return small_world.write(tmp_path_factory.mktemp("world"))


@pytest.fixture(scope="module")
def large(spark, world) -> Study:
    return Study(LargeInputs(spark, world))


def test_origins_are_not_broadcast_per_grid_cell(table, capsys):
    origins = materialize(table("lon double, lat double", [(10.0, 50.0), (20.0, 50.0)]))
    sites = materialize(
        table("site_lon double, site_lat double", [(10.1, 50.0), (15.0, 50.0)])
    )
    pairs = find_pairs_within_radius(origins, sites, 30).select("lon", "site_lon")
    assert "Broadcast" not in _get_executed_plan(pairs, capsys)
    assert collect_sorted(pairs) == [(10.0, 10.1)]


def test_zip_overrides_are_not_replicated_for_every_salt(spark, monkeypatch):
    locality = ["'TX' AS state", "'ASH' AS city"]
    # Skewed input: 50 addresses have one agency each, and one more has all remaining agencies.
    address = "concat('#', least(id, 50), ' ELM ST') AS address"
    listings = spark.range(5000).selectExpr(
        "id AS ccn", *locality, "'11111' AS zip", address
    )
    rules = spark.range(0, 51, 2).selectExpr(
        "id AS rule_id",
        *locality,
        "concat('#', id, ' ELM') AS address_text",
        "'11111' AS zip_from",
        "'22222' AS zip_to",
    )
    agencies = materialize(listings)
    right_dfs = []
    original_join = type(listings).join
    skewed_zips = postal.crowded_zips(agencies)
    monkeypatch.setattr(
        type(listings),
        "join",
        lambda *args: right_dfs.append(args[1]) or original_join(*args),
    )
    corrected = postal.apply_zip_overrides(
        agencies, materialize(rules), skewed_zips, stored=True
    )
    assert list(skewed_zips.salts.values()) == [10]
    assert right_dfs[-1].count() == 25 + 10
    assert collect_sorted(corrected, "ccn", "zip5", "rule_id") == [
        (n, "11111", None) if min(n, 50) % 2 else (n, "22222", min(n, 50))
        for n in range(5000)
    ]


def test_supply_stream_does_not_broadcast_large_lookups(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 2)
    study = Study.of(spark, small_world.write(tmp_path / "inputs"))
    SupplyCounter(study, str(tmp_path / "job")).prepare()
    df = spark.range(1).selectExpr("if(id = 0, 'TX', 'OK') AS state")
    for lookup in (study.zip_lookup, study.name_lookup):
        assert "Broadcast" not in _get_executed_plan(
            joins.lookup_join(df, lookup, ["state"]), capsys
        )


def test_release_geocoding_does_not_broadcast_large_zip_tables(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 2)
    captured, place_by_zip = [], postal.place_by_zip
    monkeypatch.setattr(
        postal,
        "place_by_zip",
        lambda *args: captured.append(args[1]) or place_by_zip(*args),
    )
    feed = [small_world.make_agency("1", "Alpha", "22222")]
    study = Study.of(spark, small_world.write(tmp_path / "inputs", agency_feed=feed))
    geocoded = releases.geocode_releases(
        study, Outputs(spark, str(tmp_path / "outputs"))
    )
    assert collect_sorted(geocoded, "ccn", "county_geoid") == [("1", small_world.BIRCH)]
    (lookup,), zips = captured, geocoded.select("state", "zip5")
    assert "Broadcast" not in _get_executed_plan(place_by_zip(zips, lookup), capsys)
    assert "Broadcast" not in _get_executed_plan(
        postal.find_unresolved_zips(zips, zips), capsys
    )


def test_large_forecast_uses_materialized_supply_and_does_not_broadcast_counties(
    large, capsys
):
    forecast = models.forecast_demand(large.rates, large.population)
    assert not [file for file in forecast.inputFiles() if "_feed" in file]
    assert "county_geoid" not in _get_broadcast_keys(forecast, capsys)
    providers = dict(collect_sorted(forecast, "county_geoid", "providers_total"))
    assert providers == dict(zip(small_world.COUNTIES, (4, 3, 1, 0, 0, 0), strict=True))


def test_orphan_code_audit_does_not_broadcast_county_codes(large, capsys):
    county_codes = large.inputs["county_codes"]
    population = large.inputs["county_population"]
    orphans = audits.find_orphan_codes(
        county_codes, large.supply, population, large.shapes, 7
    )
    assert not _get_broadcast_keys(orphans, capsys)
    assert collect_sorted(orphans) == [("population", "4800099", 1, None)]


def test_large_zip_override_table_is_not_broadcast(spark, world, monkeypatch, capsys):
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 1)
    study = Study(LargeInputs(spark, world))
    corrected = study.correct(study.agencies, postal.UNSALTED_ZIP_KEY)
    assert "address_text" not in _get_broadcast_keys(corrected, capsys)
    assert collect_sorted(corrected.filter("rule_id IS NOT NULL"), "ccn", "zip5") == [
        ("3", "22222")
    ]


def test_large_study_applies_zip_overrides_to_materialized_agencies(large):
    corrected = large.corrected_agencies
    assert not [
        file for file in corrected.inputFiles() if re.search("_feed|_overrides", file)
    ]
    assert collect_sorted(corrected.filter("rule_id IS NOT NULL"), "ccn", "zip5") == [
        ("3", "22222")
    ]


def test_listing_figures_does_not_broadcast_counties(large, capsys):
    limits = materialize(charts.compute_scatter_limits(large.stored_metrics))
    figures = charts.list_available_figures(
        large.stored_metrics, large.shapes, limits, large.agencies
    )
    assert "county_geoid" not in _get_broadcast_keys(figures, capsys)
    assert figures.filter("figure = 'tier_map'").count() == 6


def test_county_hop_counts_are_not_broadcast(large, capsys):
    hops = access.compute_hops_to_capacity(
        large.stored_metrics, access.build_county_adjacency(large.shapes)
    )
    assert not _get_broadcast_keys(hops, capsys)
    expected = dict(zip(small_world.COUNTIES, (0, 0, 0, 1, 2, 3), strict=True))
    assert dict(collect_sorted(hops, "county_geoid", "hops")) == expected


def test_candidate_sites_are_not_broadcast(large, monkeypatch, capsys):
    captured, greedy_cover = [], access.greedy_cover
    monkeypatch.setattr(
        access, "greedy_cover", lambda df: captured.append(df) or greedy_cover(df)
    )
    site_plan = access.plan_new_sites(
        large.stored_metrics, access.build_county_adjacency(large.shapes)
    )
    assert "site" not in _get_broadcast_keys(captured[0], capsys)
    assert collect_sorted(site_plan, "county_geoid", "site_geoid") == [
        (small_world.DUNE, small_world.CEDAR)
    ]


def test_overview_layer_does_not_broadcast_tiers(large, monkeypatch, capsys):
    captured = []
    monkeypatch.setattr(
        maps, "materialize", lambda df: captured.append(df) or materialize(df)
    )
    maps.build_overview_layer(
        large.stored_metrics, large.shapes, large.settings.min_pop_65p
    )
    assert not _get_broadcast_keys(captured[0], capsys)
    assert collect_sorted(captured[0], "tier") == [(1,), (3,), (3,), (3,), (4,), (4,)]


def test_label_placement_does_not_broadcast_boundaries(large, capsys):
    labels = maps.compute_label_points(large.metrics, large.shapes)
    assert "geoid" not in _get_broadcast_keys(labels, capsys)
    assert collect_sorted(labels, "county_geoid") == [(small_world.DUNE,)]


def test_merging_many_gaps_does_not_broadcast_gaps_or_component_labels(
    large, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 1)
    captured = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: captured.append(df) or materialize(df)
    )
    gaps = large.stored_rates.selectExpr("*", "1 AS tier")
    regions = access.find_contiguous_gaps(gaps, large.shapes)
    assert captured and not any(_get_broadcast_keys(df, capsys) for df in captured)
    min_geoid = min(small_world.COUNTIES)
    assert (
        collect_sorted(regions, "region_id", "region_counties") == [(min_geoid, 6)] * 6
    )


def test_large_national_rank_table_is_not_broadcast(large, monkeypatch, capsys):
    expected = collect_sorted(
        scenarios.nationwide_tiers(large.metrics, large.settings.min_pop_65p)
    )
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 1)
    tiers = scenarios.nationwide_tiers(large.metrics, large.settings.min_pop_65p)
    assert _get_broadcast_keys(tiers, capsys) == {"scope"}
    assert collect_sorted(tiers) == expected
