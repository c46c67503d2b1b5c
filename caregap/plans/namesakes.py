"""Disambiguate counties that share a name within a state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from caregap.operators.columns import union_by_name
from caregap.operators.joins import SaltedKey, lookup_join
from caregap.operators.ranking import ascending, deduplicate_by_key
from caregap.plans import access
from caregap.plans.study import Study
from caregap.session import materialize

_NAME_KEY = ["state", "county_name"]


def disambiguate_counties(study: Study) -> DataFrame:
    """Resolve each facility's ``geoid`` among same-named counties, with the method in ``settled_by``.

    An ambiguous ``name`` is resolved by ``coordinates``, then by ``zip`` using the first source
    that returns one of the candidates. An ``unsettled`` facility keeps the lowest GEOID.
    """
    counties = materialize(study.crosswalk.select(*_NAME_KEY, "geoid").dropna())
    candidate_counts = counties.groupBy(*_NAME_KEY).agg(
        count("*").alias("n_candidates")
    )
    name_matches = materialize(study.placed_facilities)
    salted_key = SaltedKey.count(name_matches, _NAME_KEY)
    # Wrapping the key in a struct makes the join null-safe for a missing CCN.
    key = struct("state", "ccn").alias("key")
    facilities = materialize(
        salted_key.join(name_matches, candidate_counts, ["ccn"]).select("*", key)
    )

    located = access.check_against_coordinates(
        facilities.filter("n_candidates > 1"), study.shapes
    )
    points = located.select(key, "state", col("point_geoid").alias("geoid"))
    point_matches = lookup_join(
        points, counties, ["state", "geoid"], "inner"
    ).selectExpr("key", "county_name", "geoid AS point_geoid")
    resolution_method = (
        when(isnull("n_candidates"), "unmatched")
        .when(col("n_candidates") == 1, "name")
        .when(isnotnull("point_geoid"), "coordinates")
        .when(isnotnull("zip_geoid"), "zip")
        .otherwise("unsettled")
    )
    return (
        salted_key.join(
            facilities, _disambiguate_by_zip(study, counties), ["ccn"], ["zip"]
        )
        .join(point_matches, ["key", "county_name"], "left")
        .select(
            "state",
            "ccn",
            "county_name",
            zeroifnull("n_candidates").alias("n_candidates"),
            col("geoid").alias("name_geoid"),
            coalesce("point_geoid", "zip_geoid", "geoid").alias("geoid"),
            resolution_method.alias("settled_by"),
        )
    )


def _disambiguate_by_zip(study: Study, counties: DataFrame) -> DataFrame:
    """Return the GEOID from the highest-precedence source for each state, county name and ZIP."""
    overlaps = study.dominant_overlaps.withColumnRenamed("zcta5", "zip5")
    candidates = union_by_name(
        source.selectExpr(
            "state", "zip5 AS zip", "county_geoid AS geoid", f"{rank} AS rank"
        )
        for rank, source in enumerate([overlaps, study.cached_zips, study.fresh_zips])
    )
    named_candidates = lookup_join(candidates, counties, ["state", "geoid"], "inner")
    best_matches = deduplicate_by_key(
        named_candidates, [*_NAME_KEY, "zip"], ascending("rank")
    )
    return best_matches.selectExpr(*_NAME_KEY, "zip", "geoid AS zip_geoid")
