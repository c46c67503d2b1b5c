"""Tests for registry audits and change history, using synthetic rows that include edge cases."""

from datetime import UTC, date, datetime

from caregap.operators.columns import string_columns_ddl
from caregap.plans import audits, history, upkeep
from caregap.registries import AGENCIES
from tests.expected import collect_sorted

Q1, Q2, Q3, Q4 = (date(2024, month, 1) for month in (1, 4, 7, 10))


def test_alias_suggestions_count_duplicate_names_and_match_within_state(table):
    counties = [
        ("TX", "3", "Varn"),
        ("TX", "2", "Varn"),
        ("TX", "1", "Barns"),
        ("TX", "4", None),
    ]
    counties += [("OK", "5", "Vern"), (None, "6", "Vern")]
    unmatched = [("TX", "Vern", 7), ("TX", "Nowhere", 1), ("TX", None, 2)]
    suggestions = audits.suggest_aliases(
        table("state string, county_name string, n long", unmatched),
        table("state string, geoid string, county_name string", counties),
    )
    assert collect_sorted(suggestions) == [
        ("TX", "Nowhere", 1, None, None, None, 0),
        ("TX", "Vern", 7, "2", "Varn", 1, 2),
    ]


def test_networks_link_by_phone_across_states_and_ignore_placeholders(table):
    agencies = [
        ("TX", "1", "11111", "1 Elm St", None),
        ("TX", "2", "11111", "1 ELM ST", "1005550101"),
        ("OK", "9", "11111", "1 Elm St", "1005550101"),
        ("TX", "3", "11111", "", "0000000000"),
        ("TX", "4", "11111", "", "0000000000"),
        ("TX", "5", None, "2 Oak St", "5550102"),
        ("TX", "6", None, "2 Oak St", "5550102"),
        ("TX", None, "11111", "1 Elm St", "1005550103"),
        ("TX", "7", None, None, "1005550103"),
    ]
    schema = string_columns_ddl(["state", "ccn", "zip", "address", "phone"])
    networks = audits.find_agency_networks(table(schema, agencies))
    assert collect_sorted(
        networks, "ccn", "network_state", "network_ccn", "network_size"
    ) == [
        *[(ccn, "OK", "9", 3) for ccn in "12"],
        *[(ccn, "TX", ccn, 1) for ccn in "34567"],
        ("9", "OK", "9", 3),
    ]


def test_cleaning_profile_distinguishes_missing_from_discarded_values(table):
    values = [None, "N/A", " 1  a", "12345"]
    feed = table(
        string_columns_ddl(AGENCIES.columns), [[value] * 7 for value in values]
    )
    effects = {
        row.field: row[2:]
        for row in upkeep.profile_cleaning_effects(feed, AGENCIES).collect()
    }
    assert effects == dict.fromkeys(AGENCIES.columns, (1, 1, 1, 1)) | {
        "zip": (1, 1, 0, 2)
    }


def _make_listings(table, *rows: tuple):
    """Build cleaned agency rows from (CCN, release date, day received, name, ZIP) tuples."""
    records = [
        (*row[:2], datetime(2025, 1, row[2], tzinfo=UTC), *row[3:]) for row in rows
    ]
    schema = "ccn string, release_date date, received_at timestamp, provider_name string, zip string"
    null_cols = ("address", "city", "phone", "county_raw", "latitude", "longitude")
    return table(schema, records).selectExpr(
        "*",
        "'hha' AS registry",
        "'TX' AS state",
        *[f"string(NULL) AS {name}" for name in null_cols],
    )


def test_versions_span_skipped_releases_and_restart_when_value_reverts(table):
    listings = _make_listings(
        table,
        *[("1", Q1, 1, "A", None), ("1", Q2, 1, "a", None), ("1", Q3, 1, "A", None)],
        *[
            ("2", Q1, 1, None, None),
            ("2", Q4, 1, "typo", None),
            ("2", Q4, 2, None, None),
        ]
        * 2,
        (None, Q1, 1, "A", None),
    )
    columns = ("ccn", "valid_from", "valid_to", "n_releases")
    assert collect_sorted(history.build_agency_versions(listings), *columns) == [
        ("1", Q1, Q2, 1),
        ("1", Q2, Q3, 1),
        ("1", Q3, None, 1),
        ("2", Q1, None, 2),
    ]


def test_field_change_requires_both_old_and_new_values(table):
    listings = _make_listings(
        table,
        *[
            ("1", Q1, 1, "A", "11111"),
            ("1", Q2, 1, "B", "22222"),
            ("1", Q3, 1, "C", None),
        ],
        *[
            ("2", Q1, 1, "A", None),
            ("2", Q2, 1, "a", "11111"),
            ("2", Q3, 1, "", "11111"),
        ],
        *[("3", Q1, 1, None, None), ("3", Q3, 1, None, None), (None, Q4, 1, "A", None)],
    )
    changes = history.diff_releases(listings)
    assert collect_sorted(changes, "ccn", "release_date", "change_type") == [
        ("1", Q2, "moved"),
        ("1", Q3, "renamed"),
        ("3", Q2, "removed"),
        ("3", Q3, "added"),
    ]


def test_latest_listing_ignores_late_arriving_row_from_older_release(table):
    listings = _make_listings(
        table, ("1", Q2, 1, "new", None), ("1", Q1, 9, "late", None)
    )
    assert collect_sorted(history.newest_listings(listings), "provider_name") == [
        ("new",)
    ]
