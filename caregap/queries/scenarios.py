"""What-if queries that vary the peer group, minimum population, registry, geocoding or vintage."""

from pyspark.sql import DataFrame, SparkSession

from caregap.jobs.archives import get_tier_snapshots
from caregap.plans import scenarios
from caregap.plans.study import Study
from caregap.queries import open_outputs


def national_tiers(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return each county's national tier and rank alongside its within-state tier."""
    study = Study.of(spark, input_folder)
    min_pop_65p = study.settings.min_pop_65p
    return study.sorting_counties(
        scenarios.nationwide_tiers, study.metrics, min_pop_65p
    )


def threshold_sensitivity(spark: SparkSession, input_folder: str) -> DataFrame:
    """Measure how each state's tiers change with the minimum 65+ population for ranking."""
    study = Study.of(spark, input_folder)
    return scenarios.compute_tier_sensitivity(
        study.stored_rates, study.settings.min_pop_65p
    )


def registry_gaps(spark: SparkSession, input_folder: str) -> DataFrame:
    """Compute separate home health and nursing tiers to expose gaps masked by combined supply."""
    study = Study.of(spark, input_folder)
    return scenarios.compute_tiers_by_registry(
        study.stored_rates, study.settings.min_pop_65p
    )


def area_weighted_supply(spark: SparkSession, input_folder: str) -> DataFrame:
    """Allocate agencies to counties by ZIP land area and compare with the unweighted count."""
    study = Study.of(spark, input_folder)
    return scenarios.allocate_agencies_by_land_area(
        study.placed_agencies, study.overlaps
    )


def snapshot_consistency(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Store tier snapshots for the current and prior vintage, and return the changed counties."""
    study = Study.of(spark, input_folder)
    path = open_outputs(spark, output_folder).folder / "snapshots"
    return scenarios.diff_tier_snapshots(
        *get_tier_snapshots(study, path, study.settings.vintage - 1)
    )
