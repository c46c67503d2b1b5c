"""Data quality and reconciliation reports for each stage, so no provider is silently dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
    zeroifnull,
)

from caregap.functions.numbers import rounded_ratio
from caregap.functions.text import normalize_place_name, is_missing, place_key
from caregap.operators.columns import union_by_name, sum_by
from caregap.operators.ranking import (
    ascending,
    descending,
    add_row_numbers,
    top_n_per_group,
)
from caregap.plans.ingest import with_registry
from caregap.plans.postal import UNMATCHED, count_agencies_per_zip, agency_count
from caregap.plans.states import with_state
from caregap.plans.supply import RATE_COLUMN_BY_COUNT
from caregap.plans.tiers import CUT_PROBABILITIES
from caregap.registries import COUNTY, Registry

TOP_VALUES_LIMIT = 25

_MISSING_POPULATION_PREDICATE = "total_pop IS NULL OR pop_65p IS NULL"


def _count_missing(column: Column) -> Column:
    return count_if(is_missing(column))


def aggregate_feed_counts(cleaned: DataFrame, registry: Registry) -> DataFrame:
    """Count a feed's rows (``n``) and missing fields per state and county or ZIP (``value``)."""
    return cleaned.groupBy("state", col(registry.locator.name).alias("value")).agg(
        count("*").alias("n"),
        *[
            _count_missing(col(name)).alias(f"no_{name}")
            for name in ("ccn", "zip", "city")
        ],
    )


def build_ingest_profile(
    feed_counts: DataFrame, providers: DataFrame, registry: Registry
) -> DataFrame:
    """Report row, missing-field and distinct provider counts per state.

    ``feed_counts`` is the output of :func:`aggregate_feed_counts`. A registry matched by county
    reports missing counties; one matched by ZIP reports missing cities.
    """
    not_reported = lit(None).cast("bigint")
    if registry.locator == COUNTY:
        missing_name_count = when(is_missing(normalize_place_name("value")), col("n"))
        missing_county = zeroifnull(F.sum(missing_name_count))
        missing_city = not_reported
    else:
        missing_county = not_reported
        missing_city = F.sum("no_city")
    ccn_counts = providers.groupBy("state").agg(count("ccn").alias("keys"))
    profile = (
        union_by_name([feed_counts, ccn_counts])
        .groupBy("state")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("keys").alias("distinct_ccn"),
            F.sum("no_ccn").alias("missing_ccn"),
            F.sum("no_zip").alias("missing_zip"),
            missing_county.alias("missing_county"),
            missing_city.alias("missing_city"),
        )
    )
    return with_registry(profile, registry)


def get_top_locations(
    feed_counts: DataFrame, registry: Registry, limit: int = TOP_VALUES_LIMIT
) -> DataFrame:
    """Return each state's most frequent counties or ZIPs from :func:`aggregate_feed_counts`."""
    counts = feed_counts.select("state", "value", "n")
    if registry.locator == COUNTY:
        counts = sum_by(
            counts.withColumn("value", place_key("value")), ["state", "value"]
        )
    top_locations = top_n_per_group(
        counts, ["state"], descending("n") + ascending("value"), limit
    )
    return with_registry(
        top_locations.select("state", "position", "value", "n"), registry
    )


def summarize_name_matches(facilities: DataFrame) -> DataFrame:
    """Report each state's county match counts and match rate across all facilities."""
    total = count("*")
    unmatched = _count_missing(col("geoid"))
    return facilities.groupBy("state").agg(
        total.alias("n_rows"),
        count_distinct("ccn").alias("facilities_distinct_ccn"),
        (total - unmatched).alias("matched_geoid_rows"),
        rounded_ratio(total - unmatched, total, 2).alias("matched_geoid_pct"),
        unmatched.alias("unmatched_rows"),
    )


def count_unmatched_names(facilities: DataFrame) -> DataFrame:
    """Count facilities per state and unmatched county name, including missing names."""
    unmatched = facilities.filter(is_missing(col("geoid")))
    return unmatched.groupBy("state", "county_name").agg(count("*").alias("n"))


def rank_unmatched_names(facilities: DataFrame) -> DataFrame:
    """Rank :func:`count_unmatched_names` by descending count per state, to prioritize fixes."""
    order = descending("n") + ascending("county_name")
    return add_row_numbers(count_unmatched_names(facilities), ["state"], order)


def summarize_postal_matches(agencies: DataFrame) -> DataFrame:
    """Report each state's county match counts and match rate among agencies that have a ZIP."""
    total = agency_count(agencies)
    with_zip = agency_count(agencies, "zip5 IS NOT NULL")
    matched = agency_count(agencies, "county_geoid IS NOT NULL")
    return agencies.groupBy("state").agg(
        total.alias("total_rows"),
        with_zip.alias("rows_with_zip5"),
        matched.alias("matched_to_county_geoid"),
        (with_zip - matched).alias("unmatched_zip_rows"),
        (total - with_zip).alias("missing_or_invalid_zip5_rows"),
        rounded_ratio(matched, with_zip, 2).alias("match_rate_among_rows_with_zip5"),
    )


def count_match_methods(agencies: DataFrame) -> DataFrame:
    """Count agencies per state and match method, to show reliance on the fallback sources."""
    labeled = agencies.fillna(UNMATCHED, ["match_method"])
    return labeled.groupBy("state", "match_method").agg(
        agency_count(agencies).alias("n")
    )


def count_unmatched_zips(agencies: DataFrame) -> DataFrame:
    """Count agencies for each ZIP that no source matched to a county."""
    return count_agencies_per_zip(
        agencies.filter("county_geoid IS NULL")
    ).withColumnRenamed("zip5", "zip")


def rank_unmatched_zips(agencies: DataFrame) -> DataFrame:
    """Rank :func:`count_unmatched_zips` by descending count per state, to prioritize fixes."""
    order = descending("n_agencies") + ascending("zip")
    return add_row_numbers(count_unmatched_zips(agencies), ["state"], order)


def reconcile_rollup(providers: DataFrame, supply: DataFrame) -> DataFrame:
    """Compare each state's input provider row counts with its county rollup totals."""
    unmatched_sql = "coalesce(county_geoid, '') = ''"
    combined = union_by_name(
        [providers.select("state", "registry", "county_geoid"), supply]
    )
    return combined.groupBy("state").agg(
        expr("count_if(registry = 'hha') AS hha_rows_in"),
        expr("count_if(registry = 'snf') AS snf_rows_in"),
        expr(
            f"count_if(registry = 'hha' AND {unmatched_sql}) AS hha_missing_county_geoid_rows"
        ),
        expr(
            f"count_if(registry = 'snf' AND {unmatched_sql}) AS snf_missing_county_geoid_rows"
        ),
        expr("count(providers_total) AS counties_with_any_provider"),
        expr("zeroifnull(sum(hha_n)) AS total_hha_counted"),
        expr("zeroifnull(sum(snf_n)) AS total_snf_counted"),
        expr("zeroifnull(sum(providers_total)) AS total_providers_counted"),
    )


def missing_population(rates: DataFrame) -> DataFrame:
    """Return the counties missing either population value, with their provider counts."""
    return rates.filter(_MISSING_POPULATION_PREDICATE).drop(
        *RATE_COLUMN_BY_COUNT.values()
    )


def check_county_coverage(
    rates: DataFrame, shapes: DataFrame, states: DataFrame
) -> DataFrame:
    """Compare each state's county and boundary counts. A mismatch is reported but does not raise."""
    boundaries = with_state(shapes.select("geoid"), states, "geoid")
    coverage = (
        union_by_name([rates, boundaries])
        .groupBy("state")
        .agg(
            count("county_geoid").alias("n_rows"),
            count("geoid").alias("expected_rows"),
            expr("count_if(providers_total > 0) AS counties_with_any_providers"),
            expr("count_if(providers_total = 0) AS counties_with_zero_providers"),
            expr(
                f"count_if(county_geoid IS NOT NULL AND ({_MISSING_POPULATION_PREDICATE}))"
                " AS counties_missing_acs"
            ),
        )
    )
    return coverage.filter("n_rows > 0")


def build_threshold_table(cuts: DataFrame, min_pop_65p: int) -> DataFrame:
    """Return the minimum population and quartile cut points that define each state's tiers."""
    min_population = (
        lit(min_pop_65p).cast("bigint").alias("denom_threshold_min_pop_65p")
    )
    return cuts.select("state", min_population, *CUT_PROBABILITIES)


def count_tiers(metrics: DataFrame) -> DataFrame:
    """Count each state's counties by category. The lowest quartile includes zero-provider ones."""
    return metrics.groupBy("state").agg(
        count("*").alias("counties_total"),
        expr("count_if(eligible_for_rate) AS counties_eligible"),
        expr("count_if(NOT eligible_for_rate) AS counties_not_ranked"),
        expr("count_if(zero_provider_eligible) AS zero_provider_eligible_counties"),
        expr("count_if(preparedness_gap_q1) AS lowest_quartile_counties"),
        expr("count_if(NOT preparedness_gap_q1) AS upper_75pct_counties"),
    )
