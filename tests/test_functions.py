"""Edge-case tests for column expressions. All test data is synthetic."""

import math
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from caregap.functions import codes, dates, geo, headers, numbers, text

TEXT_CASES = {
    text.clean_text: {
        None: None,
        "": None,
        "NA": None,
        " \tN/A ": None,
        "NULL": None,
        "n/a": "n/a",
        "\u00a0NA": "NA",
        "NA\n": "NA",
        "\n": "",
        "plain words": "plain words",
        " a  b\t\r\nc\u00a0\u2003d\u0085": "a b c d",
        "zero\u200bwidth": "zero\u200bwidth",
    },
    text.place_key: {
        None: None,
        "DE  VARN Cnty.": "De Varn",
        "St. Mary County": "St Mary",
        "Countyline": "Countyline",
        "écounty": "Écounty",
        "County's End": "County's End",
        "ash-belm": "Ash-Belm",
        "McOrrel": "Mcorrel",
        "O'TARN": "O'tarn",
        "E\u0301SKE\u0301D": "E\u0301ske\u0301d",
        "County": None,
    },
    text.tidy_place_name: {"County": "", "c.n.t.y": ""},
    codes.provider_key: {
        "45-E001": "45001",
        "007": "007",
        "none": None,
        "٣٤": None,
        None: None,
    },
    codes.alphanumeric_key: {" 45-e001 ": "45E001"},
    codes.phone_digits: {
        "(100) 555-0101": "1005550101",
        "unlisted": "",
        " N/A": None,
        None: None,
    },
    codes.state_abbreviation: {" tx\u00a0": "TX", "NA": None, "na": "NA"},
    codes.strict_zip: {
        "75001-1234": "75001",
        "750011234": "75001",
        "501": None,
        "7500 1": None,
    },
    codes.lenient_zip: {
        "75001-1234": "75001",
        "501": "00501",
        "7500 1": "75001",
        "abc": None,
    },
    codes.pad_code: {"700001": "0700001", "480000123": "480000123", None: None},
    numbers.parse_number: {
        "1e3": 1000.0,
        " \t-666666666 ": -666666666.0,
        "+.5": 0.5,
        "5.": 5.0,
        **dict.fromkeys(
            ["1,200", "NaN", "Inf", "1e999", "1d", "0x1p3", "(X)", "", "12\n", None]
        ),
    },
    dates.parse_iso_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2023-1-5", " 2023-01-05", "12/01/2023", "2023-01-05T00"]
        ),
    },
    headers.snake_case: {
        "CMS Certification Number (CCN)": "cms_certification_number_ccn",
        "County/Parish": "county_parish",
        "providerID": "provider_id",
        "ZIPCode": "zip_code",
        "Phone #": "phone_number",
        "% Occupied": "percent_occupied",
        "Owner's Type": "owners_type",
        "Téléphone": "telephone",
        "Te\u0301le\u0301Phone": "tele_phone",
        "2024 Rating": "x2024_rating",
        "zip5": "zip5",
        " ?": "x",
        "": "x",
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(table, function):
    cases = TEXT_CASES[function]
    results = table("raw string", zip(cases)).select("raw", function("raw"))
    assert dict(results.collect()) == cases


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("aAbB1 _%#'é\u0301Éßİ\n", max_size=5)),
        min_size=20,
        max_size=40,
    )
)
def test_header_expressions_match_clean_column_names(table, header_rows):
    cleaned = table("raw array<string>", zip(header_rows)).select(
        "raw", headers.suffix_duplicate_names(transform("raw", headers.snake_case))
    )
    for raw, names in cleaned.collect():
        assert names == headers.clean_column_names(raw)


def test_duplicate_headers_get_numeric_suffixes():
    names = headers.clean_column_names(["Name", "", " NAME ", "", "name"])
    assert names == ["name", "x", "name_2", "x_2", "name_3"]


def test_rate_is_null_unless_population_is_positive(table):
    populations = [8698.0, 0.0, -5.0, math.nan, None]
    rates = table("people double", zip(populations)).select(
        numbers.rate_per_population(lit(11), col("people"))
    )
    assert [rate for (rate,) in rates.collect()] == [
        12.646585421936079,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("decimals", [1, 2])
def test_rounded_ratio_rounds_half_to_even(table, decimals):
    fractions = [
        (part, whole)
        for whole in (16, 7, 2000, 20000)
        for part in range(min(whole, 400))
    ]
    results = table("part long, whole long", fractions).select(
        "*", numbers.rounded_ratio(col("part"), col("whole"), decimals)
    )
    for part, whole, percent in results.collect():
        assert percent == float(round(Fraction(100 * part, whole), decimals))


def test_to_utc_date_at_day_boundaries(table):
    timestamps = [
        datetime(2024, 3, 31, 23, 59, 59, 999999, UTC),
        datetime(2024, 4, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    days = table("at timestamp", zip(timestamps)).select(dates.to_utc_date("at"))
    assert [day for (day,) in days.collect()] == [ts.date() for ts in timestamps]


def test_web_mercator_has_square_extent_and_round_trips(table):
    corner = table("lon double, lat double", [(180.0, 85.0511287798066)])
    x = geo.mercator_x(col("lon"))
    y = geo.mercator_y(col("lat"))
    result = corner.select(x, y, geo.longitude(x), geo.latitude(y)).first()
    assert tuple(result) == pytest.approx(
        (20037508.342789, 20037508.342789, 180, 85.0511287798066)
    )


def test_is_valid_location(table):
    cases = {
        (0.0, 0.0): False,
        (0.0, 5.0): True,
        (180.0, -90.0): True,
        (30.0, -104.0): False,
    }
    cases |= {(None, 5.0): False}
    results = table("lon double, lat double", cases).select(
        "*", geo.is_valid_location(col("lon"), col("lat"))
    )
    assert {(lon, lat): is_valid for lon, lat, is_valid in results.collect()} == cases
