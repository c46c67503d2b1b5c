"""Data quality audits for fixable issues such as malformed ZIPs, key collisions and missing aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lower,
    sort_array,
    struct,
    upper,
    when,
)

from caregap.functions.codes import alphanumeric_key, lenient_zip, pad_code, strict_zip
from caregap.functions.text import clean_text
from caregap.operators.columns import union_by_name
from caregap.operators.graph import connected_components, resolve_chains
from caregap.operators.joins import hot_key_join, lookup_join
from caregap.operators.similarity import fuzzy_join
from caregap.plans.ingest import clean_feed, with_registry
from caregap.plans.postal import count_agencies_per_zip
from caregap.plans.zip_sources import ZIP_KEY
from caregap.registries import AGENCIES, PROVIDER_KEY, Registry
from caregap.session import materialize


def find_recoverable_zips(
    feed: DataFrame, states: DataFrame, dominant_counties: DataFrame
) -> DataFrame:
    """Find raw agency ZIPs for which lenient and strict parsing give different results."""
    cleaned = clean_feed(
        feed.withColumn("zip_text", clean_text("zip")), AGENCIES, states
    )
    mismatches = (
        cleaned.select(
            "state",
            "zip_text",
            strict_zip("zip_text").alias("zip_strict"),
            lenient_zip("zip_text").alias("zip_lenient"),
        )
        .filter("NOT zip_strict <=> zip_lenient")
        .groupBy("state", "zip_text", "zip_strict", "zip_lenient")
        .agg(count("*").alias("n_rows"))
    )
    counties = dominant_counties.selectExpr(
        "state", "zcta5 AS zip_lenient", "county_geoid"
    )
    joined = lookup_join(mismatches, counties, ["state", "zip_lenient"])
    return joined.select(*mismatches.columns, "county_geoid")


def find_key_collisions(
    feed: DataFrame, registry: Registry, states: DataFrame
) -> DataFrame:
    """Find provider keys shared by multiple certification numbers once letters are stripped.

    Rows are pre-aggregated per number, so ``collect_list`` only holds a key's distinct numbers.
    """
    cleaned = clean_feed(
        feed.withColumn("source_id", alphanumeric_key("ccn")), registry, states
    )
    collisions = (
        cleaned.filter("ccn IS NOT NULL")
        .groupBy("ccn", "state", "source_id")
        .count()
        .groupBy("ccn", "state")
        .agg(
            count("*").alias("n_ids"),
            array_join(sort_array(collect_list("source_id")), ",").alias("source_ids"),
            F.sum("count").alias("n_rows"),
        )
        .filter("n_ids > 1")
    )
    return with_registry(
        collisions.select(*PROVIDER_KEY, "n_ids", "source_ids", "n_rows"), registry
    )


def find_shared_keys(df: DataFrame) -> DataFrame:
    """Find keys listed in multiple states or both registries. Each listing counts toward supply."""
    return (
        df.filter("ccn IS NOT NULL")
        .groupBy("ccn", "state", "registry")
        .count()
        .groupBy("ccn")
        .agg(
            count("*").alias("n_listings"),
            # The list is bounded: at most one entry per registry and state.
            expr(
                "array_join(sort_array(collect_list(registry || ' ' || state)), ',') listings"
            ),
            F.sum("count").alias("n_rows"),
        )
        .filter("n_listings > 1")
    )


def recovered_keys(df: DataFrame) -> DataFrame:
    """Infer missing keys from rows with the same name and ZIP, if exactly one key matches."""
    match_key = ["registry", "state", "name_key", "zip"]
    return (
        df.withColumn("name_key", upper("provider_name"))
        .filter("name_key != '' AND zip IS NOT NULL")
        .groupBy(*match_key, "ccn")
        .count()
        .groupBy(*match_key)
        .agg(
            expr("sum(count) FILTER (WHERE ccn IS NULL) AS n_keyless_rows"),
            expr("count(ccn) AS n_candidates"),
            expr("if(count(ccn) = 1, max(ccn), NULL) AS recovered_ccn"),
        )
        .filter("n_keyless_rows > 0")
    )


def find_source_conflicts(
    dominant_counties: DataFrame,
    cached_lookups: DataFrame,
    fresh_lookups: DataFrame,
    corrected_agencies: DataFrame,
) -> DataFrame:
    """Find ZIPs whose sources disagree on the county, with the number of agencies affected."""
    sources = {
        "overlap_geoid": dominant_counties.withColumnRenamed("zcta5", "zip5"),
        "cached_geoid": cached_lookups,
        "lookup_geoid": fresh_lookups,
    }
    mappings = (
        df.selectExpr(*ZIP_KEY, f"county_geoid AS {name}")
        for name, df in sources.items()
    )
    return (
        union_by_name(mappings)
        .groupBy(*ZIP_KEY)
        .agg(*[F.max(name).alias(name) for name in sources])
        .filter(least(*sources) != greatest(*sources))
        .join(count_agencies_per_zip(corrected_agencies), ZIP_KEY, "left")
        .fillna(0, ["n_agencies"])
    )


def suggest_aliases(unmatched: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """For each unmatched county name, suggest the closest name in its state within two edits."""
    name_key = ["state", "county_name"]
    unmatched = materialize(unmatched.filter("county_name IS NOT NULL"))
    known_names = (
        crosswalk.dropna(subset=name_key)
        .groupBy("state", col("county_name").alias("known_name"))
        .agg(F.min("geoid").alias("geoid"), count("*").alias("namesakes"))
    )
    candidates = fuzzy_join(
        unmatched.selectExpr(*name_key, "lower(county_name) AS typed"),
        known_names.withColumn("meant", lower("known_name")),
        ["state"],
        "typed",
        "meant",
    )
    suggestions = candidates.groupBy(*name_key).agg(
        F.min(struct("distance", "geoid", "known_name")).alias("best"),
        F.sum("namesakes").alias("n_candidates"),
    )
    return unmatched.join(suggestions, name_key, "left").selectExpr(
        *name_key,
        "n",
        "best.geoid AS suggested_geoid",
        "best.known_name AS suggested_name",
        "best.distance AS distance",
        "zeroifnull(n_candidates) AS n_candidates",
    )


def resolve_alias_chains(alias_targets: DataFrame) -> DataFrame:
    """Resolve each alias transitively to its final name. County matching follows only one hop."""
    edges = alias_targets.selectExpr("state", "from_name AS node", "to_name AS target")
    return resolve_chains(edges, ["state"]).selectExpr(
        "state",
        "node AS from_name",
        "final AS final_name",
        "int(hops) AS hops",
        "final IS NULL AS in_loop",
    )


def find_orphan_codes(
    county_codes: DataFrame,
    supply: DataFrame,
    population: DataFrame,
    shapes: DataFrame,
    width: int,
) -> DataFrame:
    """Find codes missing from the county list, along with any listed code they match when zero-padded."""
    known_codes = county_codes.selectExpr(
        "concat(state_code, county_code) AS county_geoid"
    ).distinct()
    vintages = population.select("geoid", "vintage").distinct()
    references = union_by_name(
        [
            supply.selectExpr(
                "'supply' AS source", "county_geoid", "providers_total AS n"
            ),
            vintages.selectExpr(
                "'population' AS source", "geoid AS county_geoid", "1L AS n"
            ),
            shapes.selectExpr(
                "'boundaries' AS source", "geoid AS county_geoid", "1L AS n"
            ),
        ]
    )
    is_padded_form = col("padded_geoid") == pad_code("county_geoid", width)
    # Force sort-merge joins: codes compress so well that Spark would broadcast millions of rows.
    return (
        references.groupBy("source", "county_geoid")
        .agg(F.sum("n").alias("n"))
        .join(known_codes.hint("merge"), "county_geoid", "left_anti")
        .join(known_codes.toDF("padded_geoid").hint("merge"), is_padded_form, "left")
        .select("source", "county_geoid", "n", "padded_geoid")
    )


def find_agency_networks(agencies: DataFrame) -> DataFrame:
    """Group agencies into networks: connected components over shared phones and addresses.

    Agencies that share a phone or address are linked to the one with the lowest node ID instead
    of pairwise, so the edge count stays linear even if a million agencies share a call center.
    """
    is_valid_phone = col("phone").rlike(r"\A(?!([0-9])\1{9})[0-9]{10}\z")
    address_key = expr("concat(state, ' ', zip, ' ', nullif(upper(address), ''))")
    nodes = materialize(
        agencies.filter("ccn IS NOT NULL").select(
            *PROVIDER_KEY,
            concat_ws(" ", *PROVIDER_KEY).alias("node"),
            array_compact(array(when(is_valid_phone, col("phone")), address_key)).alias(
                "ties"
            ),
        )
    )
    contacts = nodes.select("node", explode("ties").alias("tie"))
    hubs = contacts.groupBy("tie").agg(
        F.min("node").alias("hub"), count("*").alias("sharers")
    )
    shared_contacts = materialize(hubs.filter("sharers > 1"))
    edges = hot_key_join(contacts, shared_contacts, ["tie"]).filter("node != hub")
    components = materialize(
        nodes.join(
            connected_components(edges.select("node", "hub")), "node", "left"
        ).selectExpr(*PROVIDER_KEY, "coalesce(component, node) AS component")
    )
    networks = components.groupBy("component").agg(
        F.min(struct(*PROVIDER_KEY)).alias("first"), count("*").alias("network_size")
    )
    return hot_key_join(components, networks, ["component"]).selectExpr(
        *PROVIDER_KEY,
        "first.state AS network_state",
        "first.ccn AS network_ccn",
        "network_size",
    )
