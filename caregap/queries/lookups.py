"""Queries for the lookup tables that map a county name or ZIP to a county code."""

from pyspark.sql import DataFrame, SparkSession

from caregap.jobs.caches import ZipCache
from caregap.operators.columns import union_by_name
from caregap.plans import postal
from caregap.plans.study import ZIP_SOURCES, Study
from caregap.queries import open_outputs
from caregap.session import limit_task_size


def area_name_crosswalk(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return each boundary's code, official name and normalized name (the facility join key)."""
    return Study.of(spark, input_folder).crosswalk


def area_spine(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the distinct counties of the known states, which all rates are reported against."""
    return Study.of(spark, input_folder).counties


def dominant_overlap(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the county with the largest land overlap per ZCTA and state, with its land share."""
    return Study.of(spark, input_folder).dominant_overlaps


def scan_lookup_json(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the candidate counties in each lookup service response, without duplicate rows."""
    return Study.of(spark, input_folder).candidates.distinct()


def best_candidate(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the county with the highest address ratio in each ZIP's latest valid response."""
    return Study.of(spark, input_folder).fresh_zips.drop("match_source")


def scan_lookup_cache(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the hand-edited ZIP cache normalized to one county per ZIP; empty if it is missing."""
    return Study.of(spark, input_folder).cached_zips


def override_values(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return each agency's ZIP before and after the manual overrides, with the rule applied."""
    corrected = Study.of(spark, input_folder).corrected_agencies
    return corrected.select("state", "ccn", "zip_raw", "zip5", "rule_id")


def unresolved_keys(
    spark: SparkSession, input_folder: str, previous_output_folder: str | None = None
) -> DataFrame:
    """Return the ZIPs to send to the lookup service: those in neither the overlaps nor the cache.

    If ``previous_output_folder`` is given, ZIPs cached there by earlier runs are also excluded.
    """
    study = Study.of(spark, input_folder)
    if previous_output_folder:
        study.cached_zips = ZipCache(
            open_outputs(spark, previous_output_folder)
        ).behind(study.cached_zips)
    return postal.find_unresolved_zips(study.corrected_agencies, study.known_zips)


def lookup_cache_upsert(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Upsert the newly resolved ZIPs into the persisted cache, and read it back."""
    study = Study.of(spark, input_folder)
    cache = ZipCache(open_outputs(spark, output_folder))
    unresolved = postal.find_unresolved_zips(study.corrected_agencies, study.known_zips)
    entries = union_by_name(
        [
            study.cached_zips,
            postal.select_new_cache_entries(unresolved, study.fresh_zips),
        ]
    )
    with limit_task_size(spark, study.inputs.size(*ZIP_SOURCES)):
        cache.update(entries)
    return cache.read()
