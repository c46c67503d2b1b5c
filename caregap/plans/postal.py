"""Match agencies to counties by ZIP: apply manual overrides, then try each source in order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, upper

from caregap.errors import InputError
from caregap.functions.codes import lenient_zip
from caregap.operators.columns import find_first_match, union_by_name
from caregap.operators.joins import SaltedKey, lookup_join, substring_join
from caregap.operators.ranking import ascending, deduplicate_by_key
from caregap.plans.zip_sources import ZIP_KEY
from caregap.registries import ZIP_COLUMNS
from caregap.session import materialize

# Values of match_method, in order of source precedence.
MATCH_OVERLAP = "census_zcta"
MATCH_CACHE = "hud_usps_cached"
MATCH_SERVICE = "hud_usps"
UNMATCHED = "unmatched"
MATCH_METHODS = (MATCH_OVERLAP, MATCH_CACHE, MATCH_SERVICE, UNMATCHED)

UNSALTED_ZIP_KEY = SaltedKey(tuple(ZIP_KEY), {})


def crowded_zips(agencies: DataFrame) -> SaltedKey:
    """Return a salted key for skewed ZIPs (null included) with too many cleaned rows for one task."""
    return SaltedKey.count(agencies.selectExpr("state", "zip AS zip5"), ZIP_KEY)


def apply_zip_overrides(
    agencies: DataFrame,
    overrides: DataFrame,
    crowded: SaltedKey = UNSALTED_ZIP_KEY,
    stored: bool = False,
    as_patterns: bool = False,
) -> DataFrame:
    """Add ``zip_raw``, the corrected ``zip5`` and the ``rule_id`` of the applied override, if any.

    A rule matches an agency with the same state, city and ZIP whose address contains the rule's
    text. The lowest matching ``rule_id`` wins and overrides are not chained. No rule applies if
    the state, city or address column is absent. With ``as_patterns``, the text is a regular
    expression, which must be evaluated against every agency in the rule's city and ZIP.

    ``agencies`` is scanned twice. If it is materialized (``stored``), the corrections are
    materialized first, so Spark knows their size and can avoid shuffling the agencies when there
    are few corrections.
    """
    zip_column = find_first_match(agencies.columns, ZIP_COLUMNS)
    if zip_column is None:
        raise InputError(
            f"The agencies have no ZIP column; expected one of {ZIP_COLUMNS}"
        )
    with_zip = agencies.withColumns(
        {"zip_raw": col(zip_column), "zip5": lenient_zip(zip_column)}
    )
    if not {"state", "city", "address"} <= set(agencies.columns):
        return with_zip.withColumn("rule_id", lit(None).cast("bigint"))

    locality_columns = ["state", "city_key", "zip5"]
    address_columns = [*locality_columns, "address_key"]
    keyed = with_zip.withColumns(
        {"city_key": upper("city"), "address_key": upper("address")}
    )
    rules = deduplicate_by_key(
        overrides.withColumnsRenamed({"city": "city_key", "zip_from": "zip5"}),
        [*locality_columns, "address_text"],
        ascending("rule_id"),
    )
    addresses = keyed.select(*address_columns, *{"ccn"}.intersection(keyed.columns))
    if as_patterns:
        candidates = crowded.join(addresses, rules, addresses.columns, ["city_key"])
        matches = candidates.filter("regexp_like(address_key, address_text)")
    else:
        matches = substring_join(
            addresses, rules, locality_columns, "address_key", "address_text", crowded
        )
    # Give each correction only the salts of the agencies it matches. Replicating it for every salt
    # would make a skewed ZIP's corrections grow quadratically with its agency count.
    salt_columns = crowded.salting(addresses.columns)
    join_key = [*salt_columns, *address_columns]
    salted = matches.withColumns(salt_columns).drop("address_text", "ccn")
    corrections = deduplicate_by_key(salted, join_key, ascending("rule_id"))
    corrections = materialize(corrections) if stored else corrections
    return lookup_join(
        keyed.withColumns(salt_columns), corrections, join_key
    ).selectExpr(
        *agencies.columns, "zip_raw", "coalesce(zip_to, zip5) AS zip5", "rule_id"
    )


def zip_lookup(
    dominant_overlaps: DataFrame, cached_zips: DataFrame, fresh_zips: DataFrame
) -> DataFrame:
    """Return one county and ``match_method`` per state and ZIP, from the first source that has it.

    Precedence is resolved at the ZIP level so the much larger agency table needs only one join.
    """
    sources = {
        MATCH_OVERLAP: dominant_overlaps.withColumnRenamed("zcta5", "zip5"),
        MATCH_CACHE: cached_zips.select(*ZIP_KEY, "county_geoid"),
        MATCH_SERVICE: fresh_zips.select(*ZIP_KEY, "county_geoid"),
    }
    candidates = union_by_name(
        source.withColumns({"match_method": lit(method), "precedence": lit(precedence)})
        for precedence, (method, source) in enumerate(sources.items())
    )
    return deduplicate_by_key(candidates, ZIP_KEY, ascending("precedence")).drop(
        "precedence"
    )


def place_by_zip(
    corrected: DataFrame, lookup: DataFrame, crowded: SaltedKey = UNSALTED_ZIP_KEY
) -> DataFrame:
    """Add each agency's county and match method. Unmatched rows are kept."""
    agencies = corrected.drop("rule_id")
    salt_by = ["ccn"] if "ccn" in agencies.columns else agencies.columns
    return crowded.join(agencies, lookup, salt_by).selectExpr(
        *agencies.columns,
        "county_geoid",
        "land_share",
        "n_counties",
        "coalesce(is_multicounty, false) AS is_multicounty",
        "match_method",
    )


def summarize_zip_matches(agencies: DataFrame) -> DataFrame:
    """Count agencies per state and ZIP (null included), with the matched county and method."""
    group_columns = [*ZIP_KEY, "county_geoid", "match_method"]
    return agencies.groupBy(*group_columns).agg(count("*").alias("n_agencies"))


def agency_count(df: DataFrame, condition: str = "true") -> Column:
    """Return an aggregate that counts agencies, whether ``df`` is row-level or pre-aggregated."""
    weight_sql = "n_agencies" if "n_agencies" in df.columns else "1"
    return expr(f"sum(if({condition}, {weight_sql}, 0))")


def count_agencies_per_zip(corrected: DataFrame) -> DataFrame:
    """Count agencies per state and non-null ZIP as ``n_agencies``."""
    with_zip = corrected.filter("zip5 IS NOT NULL")
    return with_zip.groupBy(*ZIP_KEY).agg(agency_count(corrected).alias("n_agencies"))


def known_zips(dominant_overlaps: DataFrame, cached_zips: DataFrame) -> DataFrame:
    """Return the ZIPs that resolve without the lookup service. May contain duplicates."""
    return dominant_overlaps.selectExpr("state", "zcta5 AS zip5").unionByName(
        cached_zips.select(*ZIP_KEY)
    )


def find_unresolved_zips(corrected: DataFrame, resolved_zips: DataFrame) -> DataFrame:
    """Return the ZIPs that must be sent to the lookup service, with their agency counts."""
    # Both sides have about one row per ZIP, so a broadcast would use a lot of memory for little gain.
    return count_agencies_per_zip(corrected).join(
        resolved_zips.hint("merge"), ZIP_KEY, "left_anti"
    )


def select_new_cache_entries(
    unresolved_zips: DataFrame, fresh_zips: DataFrame
) -> DataFrame:
    """Select the lookup service results to cache: those for previously unresolved ZIPs."""
    return fresh_zips.join(unresolved_zips, ZIP_KEY, "left_semi")
