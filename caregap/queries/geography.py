"""Queries for map layers and access to care across county lines."""

from pyspark.sql import DataFrame, SparkSession

from caregap.plans import access, maps, namesakes
from caregap.plans.study import Study


def project_coordinates(spark: SparkSession, input_folder: str) -> DataFrame:
    """Project every boundary vertex to Web Mercator meters and back to degrees."""
    return maps.project_vertices(Study.of(spark, input_folder).shapes)


def area_label_points(spark: SparkSession, input_folder: str) -> DataFrame:
    """Compute a map label point inside each county that has no providers."""
    study = Study.of(spark, input_folder)
    return maps.compute_label_points(study.metrics, study.shapes)


def tier_map_legend(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the label, color and county count of all four tiers, including empty ones."""
    study = Study.of(spark, input_folder)
    return maps.build_tier_legend(study.metrics, study.settings.min_pop_65p)


def overview_map_layer(
    spark: SparkSession, input_folder: str, resolution: int = maps.OVERVIEW_RESOLUTION
) -> DataFrame:
    """Dissolve counties by tier into simplified rings, with markers for the smallest."""
    study = Study.of(spark, input_folder)
    return maps.build_overview_layer(
        study.metrics, study.shapes, study.settings.min_pop_65p, resolution
    )


def county_adjacency(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the pairs of counties that share a border."""
    return Study.of(spark, input_folder).borders


def geocode_by_coordinates(spark: SparkSession, input_folder: str) -> DataFrame:
    """Check whether each facility's coordinates confirm, contradict or fill in its county."""
    study = Study.of(spark, input_folder)
    return access.check_against_coordinates(study.placed_facilities, study.shapes)


def recoverable_coordinates(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find swapped, unsigned or decimal-comma coordinates that match the named county once fixed."""
    study = Study.of(spark, input_folder)
    return access.repair_locations(study.placed_facilities, study.shapes)


def nearest_facility(spark: SparkSession, input_folder: str) -> DataFrame:
    """Compute the distance from each county to the nearest nursing facility in any county."""
    study = Study.of(spark, input_folder)
    return access.find_nearest_facilities(study.facilities, study.shapes)


def neighbor_pooled_rates(spark: SparkSession, input_folder: str) -> DataFrame:
    """Pool each county's rate with its neighbors' to find gaps that no adjacent county covers."""
    study = Study.of(spark, input_folder)
    study.store("cuts")
    return access.compute_pooled_rates(study.metrics, study.cuts, study.borders)


def gap_regions(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find contiguous regions of under-supplied counties, with the 65+ population of each."""
    study = Study.of(spark, input_folder)
    return access.find_contiguous_gaps(study.stored_metrics, study.shapes)


def hops_to_capacity(spark: SparkSession, input_folder: str) -> DataFrame:
    """Count the county borders that residents must cross to reach a well-supplied county."""
    study = Study.of(spark, input_folder)
    return access.compute_hops_to_capacity(study.stored_metrics, study.borders)


def settle_namesakes(spark: SparkSession, input_folder: str) -> DataFrame:
    """Resolve each facility's county, disambiguating same-named counties by coordinates or ZIP."""
    return namesakes.disambiguate_counties(Study.of(spark, input_folder))


def catchment_access(
    spark: SparkSession, input_folder: str, radius_km: float = access.SERVICE_RADIUS_KM
) -> DataFrame:
    """Compute county access to nearby facilities, splitting each across its catchment population."""
    study = Study.of(spark, input_folder)
    county_population = study.population_in(study.settings.vintage).select(
        "county_geoid", "pop_65p"
    )
    counties = study.counties.drop("county_name").join(
        county_population, "county_geoid"
    )
    return access.compute_catchment_shares(
        counties, study.facilities, study.shapes, radius_km
    )


def new_site_plan(spark: SparkSession, input_folder: str) -> DataFrame:
    """Select new provider sites, highest impact first, until every gap county has one adjacent."""
    study = Study.of(spark, input_folder)
    return access.plan_new_sites(study.stored_metrics, study.borders)
