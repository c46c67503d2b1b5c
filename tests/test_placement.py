"""The rules by which providers are placed in counties, on made-up rows."""

import json
from datetime import UTC, date, datetime

import pytest

from caregap import Inputs, Settings, Study
from caregap.errors import InputError
from caregap.plans import names, postal, supply, zip_sources
from caregap.registries import LISTING_DETAILS, REGISTRIES
from caregap.sources.tables import TABLES
from tests.expected import collect_sorted


@pytest.fixture
def states(table):
    return table("state string, state_code string", [("TX", "48"), ("OK", "40")])


@pytest.mark.parametrize(
    ("keep_letters", "keys"),
    [(False, ["45001", None]), (True, ["45E001", "45F001", None])],
)
def test_provider_keys_keep_letters_only_when_enabled(
    spark, tmp_path, keep_letters, keys
):
    raw_ccns = ["45-e001", "45E001", "45F001", "N/A", "pending"]
    csv_lines = ["ccn,state,zip", *[f"{ccn},TX," for ccn in raw_ccns]]
    (tmp_path / "agency_feed.csv").write_text("\n".join(csv_lines))
    (tmp_path / "state_codes.csv").write_text("state,state_code\nTX,48")
    study = Study(Inputs(spark, tmp_path), Settings(keep_key_letters=keep_letters))
    assert collect_sorted(study.agencies, "ccn") == list(zip(keys))


@pytest.mark.parametrize("registry", REGISTRIES, ids=lambda registry: registry.code)
def test_listing_details_preserve_registry_field_order(registry):
    field_names = [field.name for field in registry.details]
    assert [name for name in LISTING_DETAILS if name in field_names] == field_names


def test_names_match_within_state_without_chaining_aliases(table, states):
    shapes = [
        ("4800002", "DeVarn"),
        ("4800001", "Devarn"),
        ("4000001", "Ash"),
        ("4800003", "Old"),
    ]
    aliases = [("TX", "de varn", "Zed"), ("TX", "De Varn County", "DeVarn")]
    aliases += [("TX", "Old", "De Varn"), ("tx", "Ash", "Old")]
    aliases += [("TX", "County", "Old"), ("TX", "Ash", None)]
    lookup = names.name_lookup(
        names.build_name_crosswalk(table("geoid string, name string", shapes), states),
        names.normalize_aliases(table(TABLES["county_aliases"].schema, aliases)),
    )
    raw_names = ["Ash", "Cnty.", "DE  VARN Cnty.", "old", None]
    facilities = table(
        "state string, county_raw string", [("TX", name) for name in raw_names]
    )
    geocoded = names.place_by_name(facilities, lookup)
    assert collect_sorted(geocoded, "county_raw", "county_name", "geoid") == [
        ("Ash", "Ash", None),
        ("Cnty.", None, None),
        ("DE  VARN Cnty.", "Devarn", "4800001"),
        ("old", "De Varn", None),
        (None, None, None),
    ]


def test_zcta_maps_to_county_with_largest_land_overlap_per_state(table, states):
    overlaps = [
        *[("1", "4800003", 10, 1), ("1", "4800001", 10, 1), ("1", "4800000", 10, None)],
        *[("1", "4000001", 99, 0), ("1", "9900001", 500, 0)],
        *[("2", "4800001", None, 9), ("2", "4800002", 0, 0), (None, "4800001", 5, 0)],
    ]
    state_overlaps = zip_sources.filter_state_overlaps(
        table(TABLES["zcta_overlaps"].schema, overlaps), states
    )
    assert collect_sorted(zip_sources.select_dominant_counties(state_overlaps)) == [
        ("OK", "1", "4000001", 1.0, 1, False),
        ("TX", "1", "4800001", 1 / 3, 3, True),
        ("TX", "2", "4800002", None, 2, True),
    ]


def _make_response_body(*results: object) -> str:
    return json.dumps({"data": {"results": results}})


def _parse_candidates(table, states, *responses: tuple[int | None, str | None]):
    rows = [
        (day, datetime(2024, 1, day, 23, tzinfo=UTC), status, "TX", body)
        for day, (status, body) in enumerate(responses, 1)
    ]
    return zip_sources.parse_lookup_candidates(
        table(TABLES["zip_lookup_responses"].schema, rows), states
    )


def test_failed_or_malformed_responses_yield_no_candidates(table, states):
    valid = _make_response_body({"zip": "1", "geoid": "4800001"})
    # Intentionally malformed response bodies.
    malformed = [
        None,
        "<html>",
        valid[:-1],
        valid + "}",
        valid + " junk",
        valid.replace('"', "'"),
        "[]",
    ]
    malformed += [
        '{"data": {"results": {"zip": "1", "geoid": "4800001"}}}',
        '{"data": 3}',
    ]
    malformed += [
        f"{valid},1",
        f"{valid},{valid}",
        f'{valid}],"x":[1',
        f"{valid}]",
        f"[{valid}]",
    ]
    responses = [(500, valid), (None, valid), *[(200, body) for body in malformed]]
    assert _parse_candidates(table, states, *responses).isEmpty()


def test_response_body_allows_duplicate_json_keys(table, states):
    base_body = _make_response_body(7, {"zip": 1, "geoid": "4800001", "tot_ratio": 0.5})
    body = '{"note": 1, "note": 2, ' + base_body[1:]
    candidates = _parse_candidates(table, states, (200, body))
    assert collect_sorted(candidates, "position", "zip5", "tot_ratio") == [
        (2, "00001", 0.5)
    ]


def test_candidates_accept_any_known_field_name(table, states):
    body = _make_response_body(
        7,
        {
            "zip": None,
            "ZIP": 501,
            "GEOID": 4800001,
            "tot_ratio": "0.5",
            "res_ratio": "n/a",
        },
        {"Zip": "1", "geoid": "4800001"},
        {"zip": "1", "geoid": "4000001"},
        {"zip_code": "75001-1234", "geoid": "4800002", "res_ratio": 1e-5},
    )
    candidates = _parse_candidates(table, states, (200, body))
    assert collect_sorted(
        candidates, "position", "zip5", "county_geoid", "res_ratio", "tot_ratio"
    ) == [
        (2, "00501", "4800001", None, 0.5),
        (5, "75001", "4800002", 1e-5, None),
    ]


def test_best_candidate_comes_from_latest_usable_response(table, states):
    def make_result(county: int, tot_ratio: float | None, res_ratio: float) -> dict:
        return {
            "zip": "11111",
            "geoid": f"480000{county}",
            "tot_ratio": tot_ratio,
            "res_ratio": res_ratio,
        }

    candidates = _parse_candidates(
        table,
        states,
        (200, _make_response_body(make_result(9, 1.0, 1.0))),
        (
            200,
            _make_response_body(
                make_result(1, None, 0.9),
                make_result(3, 0.5, 0.2),
                make_result(5, 0.5, 0.4),
            ),
        ),
        (200, _make_response_body()),
    )
    assert collect_sorted(
        zip_sources.to_cache_entries(zip_sources.select_best_candidates(candidates))
    ) == [("TX", "11111", "4800005", 0.5, "hud_usps_api", date(2024, 1, 2))]


@pytest.fixture
def overrides(table):
    rules = [
        (7, "TX", "ASH", "12 ELM", "11111", "77777"),
        (3, "TX", "ASH", "2 ELM ST", "11111", "22222"),
        (1, "TX", "ASH", "12 ELM", "22222", "99999"),
    ]
    return table(TABLES["zip_overrides"].schema, rules)


def test_zip_overrides_apply_lowest_matching_rule_id_once(table, overrides):
    addresses = [
        ("Ash", "12 Elm St"),
        ("Ash", "Rear, 112 Elmwood"),
        ("Ash", None),
        ("Oak", "12 Elm"),
    ]
    agencies = table(
        "state string, zip string, city string, address string",
        [("TX", "11111", *address) for address in addresses],
    )
    corrected = postal.apply_zip_overrides(agencies, overrides)
    assert collect_sorted(corrected, "city", "address", "zip5", "rule_id") == [
        ("Ash", "12 Elm St", "22222", 3),
        ("Ash", "Rear, 112 Elmwood", "77777", 7),
        ("Ash", None, "11111", None),
        ("Oak", "12 Elm", "11111", None),
    ]


def test_zip_overrides_are_skipped_without_address_but_require_zip_column(
    table, overrides
):
    agencies = table(
        "state string, city string, postal_code string", [("TX", "ASH", "11111")]
    )
    assert collect_sorted(
        postal.apply_zip_overrides(agencies, overrides), "zip5", "rule_id"
    ) == [("11111", None)]
    with pytest.raises(InputError, match="no ZIP column"):
        postal.apply_zip_overrides(agencies.drop("postal_code"), overrides)


def test_zip_lookup_uses_highest_priority_matching_source(table, states):
    overlaps = table(
        TABLES["zcta_overlaps"].schema, [("1", "48a", 1, 0), ("4", "40x", 1, 0)]
    )
    entry_schema = "state string, zip5 string, county_geoid string"
    lookup = postal.zip_lookup(
        zip_sources.select_dominant_counties(
            zip_sources.filter_state_overlaps(overlaps, states)
        ),
        table(entry_schema, [("TX", "1", "b"), ("TX", "2", "c"), ("TX", "2", "c")]),
        table(entry_schema, [("TX", "2", "d"), ("TX", "3", "e"), ("TX", None, "f")]),
    )
    agencies = table(
        "state string, zip5 string", [("TX", zip_code) for zip_code in [*"1234", None]]
    )
    geocoded = postal.place_by_zip(agencies, lookup)
    assert collect_sorted(geocoded, "zip5", "county_geoid", "match_method") == [
        ("1", "48a", "census_zcta"),
        ("2", "c", "hud_usps_cached"),
        ("3", "e", "hud_usps"),
        ("4", None, None),
        (None, None, None),
    ]


@pytest.mark.parametrize("code_column", ["geoid", "county_geoid"])
def test_counts_only_geocoded_providers_with_a_key(table, code_column):
    rows = [("TX", "1", "a"), ("TX", None, "b"), ("TX", "2", ""), ("TX", "3", None)]
    agencies = table("state string, ccn string, county_geoid string", rows)
    providers = supply.union_providers(
        agencies, agencies.toDF("state", "ccn", code_column)
    )
    counts = supply.count_providers(providers)
    assert collect_sorted(counts) == [("TX", "a", 1, 1, 2), ("TX", "b", 0, 0, 0)]
    with pytest.raises(InputError, match="neither county_geoid nor geoid"):
        supply.union_providers(agencies, agencies.drop("county_geoid"))
