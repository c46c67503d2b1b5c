"""Data quality and reconciliation reports, computed independently of a pipeline run."""

from pyspark.sql import DataFrame, SparkSession

from caregap.jobs import gate
from caregap.operators.columns import union_by_name
from caregap.plans import fates, quality, supply
from caregap.plans.study import Study
from caregap.queries import open_outputs
from caregap.registries import PROVIDER_KEY, REGISTRIES, Registry
from caregap.session import materialize
from caregap.sources.outputs import Kind


def qc_ingest_profile(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count rows, distinct providers and nulls per registry and state, before deduplication."""
    study = Study.of(spark, input_folder)

    def profile_registry(registry: Registry) -> DataFrame:
        cleaned_df = study.cleaned(registry)
        providers = cleaned_df.select(*PROVIDER_KEY).distinct()
        return quality.build_ingest_profile(
            quality.aggregate_feed_counts(cleaned_df, registry), providers, registry
        )

    return union_by_name(map(profile_registry, REGISTRIES))


def top_values(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the top 25 facility counties and agency ZIPs per state, before deduplication."""
    study = Study.of(spark, input_folder)
    return union_by_name(
        quality.get_top_locations(quality.aggregate_feed_counts(study.cleaned(r), r), r)
        for r in REGISTRIES
    )


def qc_name_match(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count the facilities matched by county name in each state."""
    return quality.summarize_name_matches(
        Study.of(spark, input_folder).facility_counties
    )


def qc_unmatched_names(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the unmatched county names, most frequent first."""
    return quality.rank_unmatched_names(Study.of(spark, input_folder).facility_counties)


def qc_postal_match(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count the agencies with a matched, missing or unmatched ZIP in each state."""
    return quality.summarize_postal_matches(
        Study.of(spark, input_folder).placed_agencies
    )


def qc_match_methods(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count the agencies matched by each ZIP source in each state."""
    return quality.count_match_methods(Study.of(spark, input_folder).placed_agencies)


def qc_unmatched_postal_codes(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the ZIPs that no source resolved to a county, most frequent first."""
    return quality.rank_unmatched_zips(Study.of(spark, input_folder).placed_agencies)


def qc_rollup_reconciliation(spark: SparkSession, input_folder: str) -> DataFrame:
    """Reconcile each state's geocoded provider rows with its county-level provider counts."""
    study = Study.of(spark, input_folder)
    geocoded_df = supply.union_providers(study.placed_agencies, study.facility_counties)
    providers = materialize(
        geocoded_df.select("registry", "state", "ccn", "county_geoid")
    )
    return quality.reconcile_rollup(providers, supply.count_providers(providers))


def qc_row_fates(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Count feed rows by outcome (counted, or where dropped) and write the dropped rows."""
    lineage = fates.trace_row_lineage(Study.of(spark, input_folder))
    dropped_df = open_outputs(spark, output_folder).write_table(
        Kind.DATASET, "lost_rows", lineage.lost
    )
    return fates.count_row_outcomes(fates.RowLineage(lineage.counted, dropped_df))


def qc_missing_demand(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the counties with missing population, along with their provider counts."""
    return quality.missing_population(Study.of(spark, input_folder).rates)


def qc_spine_coverage(spark: SparkSession, input_folder: str) -> DataFrame:
    """Report boundary, provider and population coverage for each state's counties."""
    study = Study.of(spark, input_folder)
    return quality.check_county_coverage(study.rates, study.shapes, study.states)


def qc_thresholds(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the minimum population and exact quartile cut points used for each state's tiers."""
    study = Study.of(spark, input_folder)
    return quality.build_threshold_table(study.cuts, study.settings.min_pop_65p)


def qc_tier_counts(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count the ranked, unranked, zero-provider and lowest-quartile counties in each state."""
    return quality.count_tiers(Study.of(spark, input_folder).metrics)


def gated_publish(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    min_percent: float = gate.MIN_PASS_PERCENT,
) -> DataFrame:
    """Publish tiers for the states that pass the quality gate, and report why others failed."""
    study = Study.of(spark, input_folder)
    geocoded_df = supply.union_providers(study.placed_agencies, study.facility_counties)
    providers = materialize(
        geocoded_df.select("registry", "state", "ccn", "zip5", "county_geoid")
    )
    study.supply = supply.count_providers(providers)
    outputs = open_outputs(spark, output_folder)
    return gate.publish_if_valid(providers, study.stored_metrics, outputs, min_percent)
