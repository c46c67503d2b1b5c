"""An invented pair of states, small enough to work every result out by hand.

Six square counties lie in a row, 19 km from center to center::

    county        Ash    Birch  Cedar  Dune   Ash city | Elm (OK)
    aged 65+      4000   1000   2000   1000   500      | unknown
    agencies      2      2      1      0      0        | 0
    facilities    2      1      0      0      0        | 0
    rate          10     30     5      0      0        |
    tier          3      3      3      1      4        | 4
"""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caregap.sources.tables import TABLES

ASH, BIRCH, CEDAR, DUNE, CITY, ELM = COUNTIES = (
    *(f"480000{n}" for n in range(1, 6)),
    "4000001",
)
JANUARY = date(2024, 1, 1)
APRIL = date(2024, 4, 1)

_NAMES = (
    "Ash County",
    "Birch County",
    "Cedar County",
    "Dune County",
    "Ash city",
    "Elm County",
)
_RECEIVED_AT = datetime(2024, 2, 1, tzinfo=UTC)


def make_agency(
    ccn, name, zip_code, address="1 Main St", state="TX", release=APRIL
) -> tuple:
    return (
        ccn,
        name,
        address,
        "Ash",
        state,
        zip_code,
        None,
        None,
        release,
        _RECEIVED_AT,
    )


def make_facility(ccn, county, zip_code, lat, lon, release=APRIL) -> tuple:
    return (
        ccn,
        f"Home {ccn}",
        "Ash",
        "TX",
        zip_code,
        county,
        lat,
        lon,
        None,
        release,
        _RECEIVED_AT,
    )


def make_response(
    number: int, zip_code: str, county: str, fetched_at: datetime = _RECEIVED_AT
) -> tuple:
    body = f'{{"data": {{"results": [{{"zip": "{zip_code}", "geoid": "{county}"}}]}}}}'
    return (number, fetched_at, 200, "TX", body)


def _make_square(place: int) -> list:
    west, east = (place - 500) / 5, (place - 499) / 5
    return [[[(west, 30), (east, 30), (east, 30.2), (west, 30.2), (west, 30)]]]


_POP_65P_BY_VINTAGE = {
    2021: {ASH: 1000},
    2022: {ASH: 2000, BIRCH: 1000, CEDAR: 2000, DUNE: 900, CITY: 500},
    2023: {ASH: 4000, BIRCH: 1000, CEDAR: 2000, DUNE: 1000, CITY: 500, "4800099": 7},
}
_TOTAL_POP = {
    ASH: 20_000,
    BIRCH: 10_000,
    CEDAR: 5000,
    DUNE: 4000,
    CITY: 1000,
    "4800099": 5,
}

ROWS = {
    "state_codes": [("TX", "48", "Texas"), ("OK", "40", "Oklahoma")],
    "county_codes": [
        (code[:2], code[2:], name) for code, name in zip(COUNTIES, _NAMES)
    ],
    "county_shapes": [
        (c, _NAMES[n].split()[0], _make_square(n)) for n, c in enumerate(COUNTIES)
    ],
    "county_aliases": [("TX", "Old Birch", "Birch")],
    "county_population": [
        (code, vintage, str(_TOTAL_POP[code]), str(older), None, None)
        for vintage, counties in _POP_65P_BY_VINTAGE.items()
        for code, older in counties.items()
    ],
    "zcta_overlaps": [
        ("11111", ASH, 75, 0),
        ("11111", BIRCH, 25, 0),
        ("22222", BIRCH, 10, 0),
        ("00777", DUNE, 10, 0),
    ],
    "zip_lookup_cache": [
        ("TX", "33333-0001", BIRCH, "0.5", "by hand", "2023-05-01"),
        ("TX", "33333", DUNE, "1", "by hand", "2023-01-01"),
        ("TX", "11111", CEDAR, "NA", "by hand", "last week"),
    ],
    "zip_lookup_responses": [make_response(1, "44444", CEDAR)],
    "zip_overrides": [
        (1, "TX", "ASH", "9 OAK", "11111", "22222"),
        (2, "TX", "ASH", "5 ELM", "11111", "22222"),
    ],
    "agency_feed": [
        make_agency("1", "Alpha", "11111", release=JANUARY),
        make_agency("1", "Alpha", "11111"),
        make_agency("2A", "Beta", "11111"),
        make_agency("2-b", "Beta Two", "11111"),
        make_agency("3", "Gamma", "11111", "9 Oak St"),
        make_agency("4", "Delta", "33333"),
        make_agency("5", "Echo", "44444"),
        make_agency("6", "Foxtrot", "55555"),
        make_agency("7", "Golf", "777"),
        make_agency(None, "alpha", "11111"),
        make_agency("9", "India", "11111", state="ZZ"),
    ],
    "facility_feed": [
        make_facility("1", "Ash County", "55555", "30.1", "-99.9"),
        make_facility("11", "Old Birch", "22222", "-99.7", "30.1"),
        make_facility("12", "Nowhere", None, None, None),
        make_facility("13", "ASH", "55555", "30.1", "-99.1", JANUARY),
    ],
}


def write(folder: Path, **replaced: list[tuple] | None) -> str:
    """Write the tables, with some replaced or, for ``None``, left out. Needs a running session."""
    folder.mkdir(exist_ok=True)
    for name, rows in (ROWS | replaced).items():
        if rows is not None:
            layout = to_arrow_schema(StructType.fromDDL(TABLES[name].schema))
            records = [dict(zip(layout.names, row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, layout), folder / f"{name}.parquet"
            )
    return str(folder)
