"""Queries that track the registries and tiers across releases."""

from pyspark.sql import DataFrame, SparkSession

from caregap.jobs import archives, releases
from caregap.operators.ranking import order_by_measure_desc
from caregap.plans import history
from caregap.plans.study import Study
from caregap.queries import open_outputs
from caregap.registries import AGENCIES, ARRIVAL_COLUMNS, LISTING_KEY
from caregap.sources.outputs import Kind


def registry_upsert(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Upsert the feeds month by month into the current listings table, and read it back."""
    path = open_outputs(spark, output_folder).folder / "current_listings"
    listings = archives.current_listings(spark, path)
    archives.merge_by_month(Study.of(spark, input_folder).cleaned_rows, listings)
    return listings.read().select(
        *LISTING_KEY, "provider_name", "city", "zip", *ARRIVAL_COLUMNS
    )


def agency_history(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write and return every version of each agency's record, with the releases it was valid for."""
    versions = history.build_agency_versions(
        Study.of(spark, input_folder).cleaned(AGENCIES)
    )
    return open_outputs(spark, output_folder).write_table(
        Kind.DATASET, "agency_history", versions
    )


def release_changes(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the providers that were added, removed, moved or renamed in each release."""
    return history.diff_releases(Study.of(spark, input_folder).cleaned_rows)


def tiers_by_release(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write and return each county's supply, tier and previous tier for every release."""
    path = open_outputs(spark, output_folder).folder / "tiers_by_release"
    return archives.backfill_tiers(Study.of(spark, input_folder), path)


def current_supply(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write and return county provider counts for the latest releases, excluding closed providers."""
    counts = history.compute_latest_supply(Study.of(spark, input_folder))
    sort_order = order_by_measure_desc("state", "providers_total", "county_geoid")
    with open_outputs(spark, output_folder).publishing() as publisher:
        return publisher.dataset("current_supply", counts, sort_order)


def geocode_successive_runs(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Geocode the agencies one release at a time, reusing the ZIP cache from the previous run."""
    study = Study.of(spark, input_folder)
    outputs = open_outputs(spark, output_folder)
    return releases.geocode_releases(study, outputs).select(
        "release_date", "state", "ccn", "zip5", "county_geoid", "match_method"
    )
