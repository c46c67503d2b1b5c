"""Queries for approximate aggregates, samples and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from caregap.plans import estimates, models, quality
from caregap.plans.study import Study
from caregap.queries import open_outputs
from caregap.registries import AGENCIES
from caregap.session import materialize
from caregap.sources.outputs import Kind


def approx_quantile_cuts(spark: SparkSession, input_folder: str) -> DataFrame:
    """Estimate the rate quartiles and upper-tail quantiles in one pass, per state and overall."""
    study = Study.of(spark, input_folder)
    return estimates.estimate_quantile_cuts(study.rates, study.settings.min_pop_65p)


def approx_distinct_providers(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write mergeable sketches and estimate distinct providers per release and overall."""
    sketches = estimates.provider_sketches(Study.of(spark, input_folder).cleaned_rows)
    outputs = open_outputs(spark, output_folder)
    stored_sketches = outputs.write_table(Kind.DATASET, "provider_sketches", sketches)
    return estimates.estimate_distinct_providers(stored_sketches)


def approx_top_zips(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find the most frequent agency ZIPs without computing a count for every ZIP."""
    return estimates.crowded_zips(Study.of(spark, input_folder).cleaned(AGENCIES))


def match_audit_sample(
    spark: SparkSession, input_folder: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of 20 agencies per state and match method for manual review."""
    return estimates.draw_audit_sample(
        Study.of(spark, input_folder).placed_agencies, seed=seed
    )


def expected_supply_model(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Compare county supply with that predicted from size and age, and write the coefficients."""
    train_df = materialize(
        models.build_supply_training_data(Study.of(spark, input_folder).metrics)
    )
    coefficients = models.fit_supply_model(train_df)
    outputs = open_outputs(spark, output_folder)
    outputs.write_table(
        Kind.DATASET,
        "supply_model",
        models.build_coefficient_table(spark, coefficients),
    )
    return models.predict_expected_supply(train_df, coefficients)


def smoothed_rates(spark: SparkSession, input_folder: str) -> DataFrame:
    """Stabilize small-county rates with data-driven shrinkage toward the state rate."""
    return models.compute_smoothed_rates(Study.of(spark, input_folder).stored_rates)


def county_peer_groups(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Form five county clusters by size, age and supply, and write scaling stats and centroids."""
    outputs = open_outputs(spark, output_folder)
    features = materialize(
        models.build_peer_features(Study.of(spark, input_folder).metrics)
    )
    scaling = outputs.write_table(
        Kind.DATASET, "peer_scaling", models.compute_scaling_stats(features)
    )
    clustered = models.cluster_counties(features, scaling.collect())
    centroids = outputs.write_table(
        Kind.DATASET, "peer_means", models.compute_peer_centroids(clustered)
    )
    return models.compute_centroid_distances(clustered, centroids)


def demand_forecast(spark: SparkSession, input_folder: str) -> DataFrame:
    """Forecast each county's 65+ population and provider rate in 2030, assuming constant supply."""
    study = Study.of(spark, input_folder)
    return models.forecast_demand(study.rates, study.population)


def learned_zip_fallback(spark: SparkSession, input_folder: str) -> DataFrame:
    """Infer a county for unmatched ZIPs from the facilities located in them."""
    study = Study.of(spark, input_folder)
    unmatched_zips = quality.count_unmatched_zips(study.placed_agencies)
    return models.infer_zip_counties(unmatched_zips, study.placed_facilities)
