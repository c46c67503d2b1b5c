"""The three ZIP-to-county sources, each deduplicated to one county per state and ZIP."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    from_json,
    get,
    lit,
    md5,
    posexplode,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from caregap.functions.codes import lenient_zip
from caregap.functions.dates import parse_iso_date, to_utc_date
from caregap.functions.numbers import parse_number, safe_divide
from caregap.functions.text import tokens_to_null
from caregap.operators.ranking import ascending, descending, deduplicate_by_key
from caregap.plans.states import with_state, with_state_code

ZIP_KEY = ["state", "zip5"]

CACHE_SCHEMA = (
    "state string, zip5 string, county_geoid string, hud_tot_ratio double, "
    "match_source string, retrieval_date date"
)

# The match_source value of cache entries that came from the lookup service.
SERVICE_SOURCE = "hud_usps_api"

# Field names that the lookup service uses in its results.
_ZIP_FIELDS = ("zip", "ZIP", "zipcode", "zip_code")
_COUNTY_FIELDS = ("geoid", "GEOID")
_RATIO_FIELDS = ("res_ratio", "bus_ratio", "oth_ratio", "tot_ratio")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def filter_state_overlaps(overlaps: DataFrame, states: DataFrame) -> DataFrame:
    """Return the land and water overlap areas between ZCTAs and the given states' counties."""
    renamed = overlaps.selectExpr(
        "geoid_zcta5_20 AS zcta5",
        "geoid_county_20 AS county_geoid",
        "arealand_part",
        "areawater_part",
    )
    return with_state(renamed, states, "county_geoid")


def select_dominant_counties(overlaps: DataFrame) -> DataFrame:
    """Select the county with the largest land overlap per ZCTA and state, with its land share.

    Ties are broken by largest water area, then by lowest county code.
    """
    # Structs compare field by field, so one aggregation finds both the top county and the totals.
    sort_key = expr(
        "struct(arealand_part IS NULL, -arealand_part, areawater_part IS NULL, -areawater_part,"
        " county_geoid, arealand_part)"
    )
    return (
        overlaps.filter("zcta5 != ''")
        .groupBy("zcta5", "state")
        .agg(
            F.min(sort_key).alias("winner"),
            F.sum("arealand_part").alias("land"),
            count("*").alias("n_counties"),
        )
        .select(
            "state",
            "zcta5",
            "winner.county_geoid",
            safe_divide(col("winner.arealand_part"), col("land")).alias("land_share"),
            "n_counties",
            expr("n_counties > 1 AS is_multicounty"),
        )
    )


def normalize_cache(cache: DataFrame) -> DataFrame:
    """Normalize a hand-edited cache's types and keys, drop incomplete entries and deduplicate."""
    typed = cache.select(
        "state",
        lenient_zip("zip5").alias("zip5"),
        tokens_to_null("county_geoid", ("", "NA")).alias("county_geoid"),
        parse_number("hud_tot_ratio").alias("hud_tot_ratio"),
        "match_source",
        parse_iso_date("retrieval_date").alias("retrieval_date"),
    )
    return newest_entries(typed.dropna(subset=[*ZIP_KEY, "county_geoid"]))


def newest_entries(cache: DataFrame) -> DataFrame:
    """Keep the latest entry per state and ZIP of a typed cache, breaking ties by highest ratio."""
    latest_first = descending("retrieval_date", "hud_tot_ratio")
    return deduplicate_by_key(
        cache, ZIP_KEY, latest_first + ascending("county_geoid", "match_source")
    )


def parse_lookup_candidates(responses: DataFrame, states: DataFrame) -> DataFrame:
    """Parse responses into one row per result with a ZIP and a county in the requested state.

    Failed requests and malformed bodies produce no rows. Duplicate responses produce duplicate rows.
    """
    get_field = col("result").getItem
    successful = with_state_code(responses.filter("http_status < 400"), states)
    results = successful.select(
        "*", posexplode(_parse_results("body")).alias("index", "result")
    )
    candidates = results.select(
        "request_id",
        expr("index + 1 AS position"),
        "state",
        "state_code",
        "fetched_at",
        lenient_zip(coalesce(*map(get_field, _ZIP_FIELDS))).alias("zip5"),
        coalesce(*map(get_field, _COUNTY_FIELDS)).alias("county_geoid"),
        *[parse_number(get_field(name)).alias(name) for name in _RATIO_FIELDS],
    )
    in_state = candidates.filter(
        "zip5 IS NOT NULL AND startswith(county_geoid, state_code)"
    )
    return in_state.drop("state_code")


def _parse_results(body_col: str) -> Column:
    """Parse a response body's ``data.results`` array; null if it is missing or the JSON is invalid."""
    # Spark's parsers ignore anything after the first complete value. To detect that, wrap the body in
    # an array followed by its digest, which is the second element only if the body is a single value.
    sentinel = md5(body_col)
    wrapped_body = concat(lit("["), body_col, lit(',"'), sentinel, lit('"]'))
    is_valid = (
        get(from_json(wrapped_body, "array<string>", _STRICT_JSON), 1) == sentinel
    )
    parsed = try_parse_json(body_col)
    variant_results = try_variant_get(
        parsed, "$.data.results", "array<map<string, string>>"
    )
    # Fall back to from_json for duplicate object keys, which JSON allows but a variant cannot hold.
    raw_results = from_json(
        body_col, "data struct<results: array<string>>"
    ).data.results
    fallback_results = transform(
        raw_results, lambda result: from_json(result, "map<string, string>")
    )
    return when(is_valid, coalesce(variant_results, fallback_results))


def candidate_order() -> list[Column]:
    """Return the sort order within a response: total address ratio, residential ratio, then code."""
    return descending("tot_ratio", "res_ratio") + ascending("county_geoid")


def select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select the top-ranked county from each ZIP's latest valid response."""
    return deduplicate_by_key(
        candidates, ZIP_KEY, descending("fetched_at") + candidate_order()
    )


def to_cache_entries(candidates: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert selected candidates to the cache schema, adding their source and retrieval date."""
    return candidates.select(
        *ZIP_KEY,
        "county_geoid",
        col("tot_ratio").alias("hud_tot_ratio"),
        lit(SERVICE_SOURCE).alias("match_source"),
        to_utc_date("fetched_at").alias("retrieval_date"),
        *extra_columns,
    )
