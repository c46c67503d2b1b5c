"""Maintenance reports for the alias list, the ZIP overrides and the cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from caregap.functions.text import place_key
from caregap.operators.joins import lookup_join
from caregap.plans.ingest import with_registry
from caregap.registries import Registry


def profile_cleaning_effects(feed: DataFrame, registry: Registry) -> DataFrame:
    """Count each field's raw values that were null, unchanged, rewritten or discarded by cleaning.

    A spike in a field's discarded values is the first sign that its format has changed.
    """
    field_structs = [
        struct(
            lit(field.name).alias("field"),
            col(field.name).alias("raw"),
            field.clean(field.name).alias("clean"),
        )
        for field in registry.fields
    ]
    field_stats = (
        feed.select(inline(array(*field_structs)))
        .groupBy("field")
        .agg(
            expr("count_if(raw IS NULL) AS n_absent"),
            expr("count_if(raw = clean) AS n_kept"),
            expr("count_if(raw != clean) AS n_rewritten"),
            expr("count(raw) - count(clean) AS n_discarded"),
        )
    )
    return with_registry(field_stats, registry)


def count_override_usage(
    overrides: DataFrame, corrected_agencies: DataFrame
) -> DataFrame:
    """Count the agencies that each ZIP override was applied to.

    Zero means that the rule matches no agency or that another rule takes precedence.
    """
    usage_counts = corrected_agencies.groupBy("rule_id").agg(
        count("*").alias("n_agencies")
    )
    return overrides.join(usage_counts, "rule_id", "left").fillna(0, ["n_agencies"])


def count_alias_usage(
    aliases: DataFrame, crosswalk: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Count the facilities that each alias remaps, and look up its source and target counties.

    A null ``to_geoid`` means that the alias resolves to no county. A different ``from_geoid``
    means that the alias remaps facilities away from a real county.
    """
    counties = crosswalk.groupBy("state", "county_name").agg(F.min("geoid"))
    usage_counts = facilities.groupBy(
        "state", place_key("county_raw").alias("from_name")
    ).agg(count("*").alias("n_facilities"))
    for prefix in ("from", "to"):
        county_lookup = counties.toDF("state", f"{prefix}_name", f"{prefix}_geoid")
        aliases = lookup_join(aliases, county_lookup, ["state", f"{prefix}_name"])
    return (
        aliases.join(usage_counts, ["state", "from_name"], "left")
        .select(
            "state", "from_name", "to_name", "from_geoid", "to_geoid", "n_facilities"
        )
        .fillna(0, ["n_facilities"])
    )


def find_shadowed_counties(
    crosswalk: DataFrame, matched_facilities: DataFrame
) -> DataFrame:
    """Find counties that never match by name because a same-named county has a lower code.

    The supply of such a county is understated. ``n_facilities`` counts the facilities matched to
    the other county, some of which probably belong to the shadowed one.
    """
    name_key = ["state", "county_name"]
    min_geoids = crosswalk.groupBy(*name_key).agg(F.min("geoid").alias("matched_geoid"))
    facility_counts = matched_facilities.groupBy(
        col("geoid").alias("matched_geoid")
    ).count()
    shadowed = lookup_join(crosswalk, min_geoids, name_key, "inner").filter(
        "geoid != matched_geoid"
    )
    return lookup_join(shadowed, facility_counts, ["matched_geoid"]).selectExpr(
        "state",
        "geoid",
        "county_name",
        "matched_geoid",
        "zeroifnull(count) AS n_facilities",
    )
