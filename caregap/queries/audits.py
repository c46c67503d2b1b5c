"""Data quality audits of the registries, the alias list and the lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from caregap.operators.columns import union_by_name
from caregap.functions.codes import GEOID_WIDTH
from caregap.plans import audits, population, quality, upkeep
from caregap.plans.study import Study
from caregap.registries import AGENCIES, REGISTRIES


def recoverable_postal_codes(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find agency ZIPs rejected at ingestion, with the county they would match if zero-padded."""
    study = Study.of(spark, input_folder)
    feed = study.inputs[AGENCIES.feed]
    return audits.find_recoverable_zips(feed, study.states, study.dominant_overlaps)


def key_collision_audit(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find distinct certification numbers that collide on one key once letters are stripped."""
    study = Study.of(spark, input_folder)
    return union_by_name(
        audits.find_key_collisions(study.inputs[r.feed], r, study.states)
        for r in REGISTRIES
    )


def shared_key_audit(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find provider keys that are double-counted across states or registries."""
    return audits.find_shared_keys(Study.of(spark, input_folder).cleaned_rows)


def recover_missing_keys(spark: SparkSession, input_folder: str) -> DataFrame:
    """Infer missing provider keys from rows with the same name and ZIP."""
    return audits.recovered_keys(Study.of(spark, input_folder).cleaned_rows)


def crosswalk_disagreement(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find ZIPs with conflicting counties across the three sources, with the affected agencies."""
    study = Study.of(spark, input_folder)
    return audits.find_source_conflicts(
        study.dominant_overlaps,
        study.cached_zips,
        study.fresh_zips,
        study.corrected_agencies,
    )


def alias_suggestions(spark: SparkSession, input_folder: str) -> DataFrame:
    """Suggest the most likely county for each unmatched name, as a candidate for the alias list."""
    study = Study.of(spark, input_folder)
    return audits.suggest_aliases(
        quality.count_unmatched_names(study.facility_counties), study.crosswalk
    )


def alias_closure(spark: SparkSession, input_folder: str) -> DataFrame:
    """Resolve each alias chain to its final name, and detect cycles."""
    return audits.resolve_alias_chains(Study.of(spark, input_folder).aliases)


def qc_orphan_codes(
    spark: SparkSession, input_folder: str, code_width: int = GEOID_WIDTH
) -> DataFrame:
    """Find county codes in supply, population or boundaries that the rates would silently drop."""
    study = Study.of(spark, input_folder)
    inputs = study.inputs
    return audits.find_orphan_codes(
        inputs["county_codes"],
        study.supply,
        inputs["county_population"],
        study.shapes,
        code_width,
    )


def agency_networks(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find agency groups linked by shared phones or offices, which overstate independent supply."""
    return audits.find_agency_networks(Study.of(spark, input_folder).agencies)


def qc_cleaning_effects(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count the raw values of each registry field that cleaning kept, rewrote or discarded."""
    inputs = Study.of(spark, input_folder).inputs
    return union_by_name(
        upkeep.profile_cleaning_effects(inputs[r.feed], r) for r in REGISTRIES
    )


def qc_override_usage(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count the agencies that each manual ZIP override still applies to."""
    study = Study.of(spark, input_folder)
    return upkeep.count_override_usage(
        study.inputs["zip_overrides"], study.corrected_agencies
    )


def qc_alias_usage(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count the facilities that each alias remaps, with its source and target counties, if any."""
    study = Study.of(spark, input_folder)
    return upkeep.count_alias_usage(study.aliases, study.crosswalk, study.facilities)


def qc_shadowed_counties(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find counties whose facilities all match another county with the same name and state."""
    study = Study.of(spark, input_folder)
    return upkeep.find_shadowed_counties(study.crosswalk, study.facility_counties)


def qc_population_pulls(spark: SparkSession, input_folder: str) -> DataFrame:
    """Profile the layout and invalid values of each state's population extract per vintage."""
    return population.profile_extracts(Study.of(spark, input_folder).population)
