"""Spatial access metrics that account for residents using providers in other counties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, when

from caregap.functions.codes import extract_state_code
from caregap.functions.geo import is_valid_location
from caregap.functions.numbers import parse_number, rate_per_population
from caregap.operators.columns import with_column_evaluated_once
from caregap.operators.covering import greedy_cover
from caregap.operators.graph import (
    symmetrize_edges,
    connected_components,
    find_nearest_sources,
)
from caregap.operators.joins import hot_key_join, lookup_join, hint_shuffle_if_large
from caregap.operators.nearest import find_nearest_sites, find_pairs_within_radius
from caregap.operators.polygons import (
    locate_points,
    compute_bounding_boxes,
    find_shared_borders,
)
from caregap.plans.tiers import GAP_TIERS, HIGHER_CAPACITY, with_cuts
from caregap.session import materialize

SERVICE_RADIUS_KM = 30.0


def build_county_adjacency(shapes: DataFrame) -> DataFrame:
    """Return each pair of counties that share a border, including pairs across state lines."""
    same_state = extract_state_code("geoid_a") == extract_state_code("geoid_b")
    return find_shared_borders(shapes).withColumn("same_state", same_state)


def with_location(facilities: DataFrame) -> DataFrame:
    """Add numeric ``lon`` and ``lat`` columns; both are null unless they form a valid location."""
    lon, lat = col("lon"), col("lat")
    is_valid = is_valid_location(lon, lat)
    parsed = with_column_evaluated_once(facilities, "lon", parse_number("longitude"))
    parsed = with_column_evaluated_once(parsed, "lat", parse_number("latitude"))
    return parsed.withColumns({"lon": when(is_valid, lon), "lat": when(is_valid, lat)})


def check_against_coordinates(
    matched_facilities: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Compare each facility's name-matched county with the county containing its coordinates.

    ``verdict`` is ``agree`` or ``differ`` when both are known, ``recovered`` when only the
    coordinates resolve to a county, ``no_coordinates`` when they are missing or invalid, and
    ``outside`` when they fall outside every county polygon.
    """
    facilities = materialize(
        with_location(matched_facilities).selectExpr(
            "state", "ccn", "geoid AS name_geoid", "lon", "lat"
        )
    )
    point_counties = locate_points(facilities, shapes).withColumnRenamed(
        "geoid", "point_geoid"
    )
    verdict = (
        when(isnull("lon"), "no_coordinates")
        .when(isnull("point_geoid"), "outside")
        .when(isnull("name_geoid"), "recovered")
        .when(col("name_geoid") == col("point_geoid"), "agree")
        .otherwise("differ")
    )
    return lookup_join(facilities, point_counties, ["lon", "lat"]).select(
        "state", "ccn", "name_geoid", "point_geoid", verdict.alias("verdict")
    )


def repair_locations(matched_facilities: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return facilities that fall in their name-matched county once a coordinate typo is fixed."""
    candidates = matched_facilities.filter("geoid IS NOT NULL").selectExpr(
        "state",
        "ccn",
        "geoid",
        """stack(3,
            'swapped', true, latitude, longitude,
            'lost_sign', true, concat('-', longitude), latitude,
            'decimal_comma', contains(longitude || latitude, ','),
                replace(longitude, ',', '.'), replace(latitude, ',', '.')
        ) AS (repair, applies, longitude, latitude)""",
    )
    valid_candidates = materialize(
        with_location(candidates.filter("applies")).filter("lon IS NOT NULL")
    )
    confirmed = lookup_join(
        valid_candidates,
        locate_points(valid_candidates, shapes),
        ["lon", "lat", "geoid"],
        "inner",
    )
    return confirmed.select("state", "ccn", "geoid", "repair", "lon", "lat")


def find_nearest_facilities(facilities: DataFrame, shapes: DataFrame) -> DataFrame:
    """Find the facility nearest to each county's bounding box center, with no distance limit."""
    centers = _compute_county_centers(shapes)
    sites = with_location(facilities).selectExpr(
        "state AS facility_state", "ccn AS facility_ccn", "lon", "lat"
    )
    nearest = find_nearest_sites(
        centers, sites.dropna(), "geoid", ["facility_state", "facility_ccn"]
    )
    return shapes.select("geoid").join(nearest, "geoid", "left")


def _compute_county_centers(shapes: DataFrame) -> DataFrame:
    return compute_bounding_boxes(shapes).selectExpr(
        "geoid", "(west + east) / 2 AS lon", "(south + north) / 2 AS lat"
    )


def compute_catchment_shares(
    counties: DataFrame, facilities: DataFrame, shapes: DataFrame, radius_km: float
) -> DataFrame:
    """Compute each populated county's share of the facilities within ``radius_km`` of its center.

    Uses the two-step floating catchment area method (Luo and Wang, 2003): divide each facility by
    the 65+ population in its catchment, then sum those ratios per county.
    """
    centers = _compute_county_centers(shapes).withColumnRenamed("geoid", "county_geoid")
    populated = materialize(
        counties.filter("pop_65p > 0").join(centers, "county_geoid")
    )
    site_key = ["site_lon", "site_lat"]
    located = with_location(facilities).dropna(subset=["ccn", "lon"])
    sites = located.groupBy("lon", "lat").count().toDF(*site_key, "n")
    pairs = materialize(
        find_pairs_within_radius(populated.drop("state"), sites, radius_km).drop(
            "lon", "lat"
        )
    )
    site_demand = pairs.groupBy(*site_key).agg(F.sum("pop_65p").alias("load"))
    aggs = {
        "n_in_reach": F.sum("n"),
        "access_per_10k_65p": F.sum(rate_per_population(col("n"), col("load"))),
    }
    shares = (
        lookup_join(pairs, site_demand, site_key)
        .groupBy("county_geoid")
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    return (
        populated.join(shares, "county_geoid", "left")
        .fillna(0, list(aggs))
        .select("state", "county_geoid", "pop_65p", *aggs)
    )


def plan_new_sites(metrics: DataFrame, borders: DataFrame) -> DataFrame:
    """Assign each gap county a proposed site in the same or an adjacent county.

    Sites are chosen greedily by the 65+ population in gap counties that they newly cover.
    """
    gaps = metrics.filter(col("tier").isin(*GAP_TIERS)).selectExpr(
        "state", "county_geoid AS item", "pop_65p"
    )
    # Avoid a broadcast: this has one row per county, even if its single column is small on disk.
    sites = metrics.selectExpr("county_geoid AS site").hint("merge")
    neighbors = symmetrize_edges(borders.select("geoid_a", "geoid_b")).toDF(
        "site", "item"
    )
    coverage = neighbors.join(sites, "site", "left_semi").union(
        gaps.select("item", "item")
    )
    # Decimal sums are order-independent, so equal gains tie exactly.
    weighted = coverage.join(gaps, "item").selectExpr(
        "site", "item", "cast(pop_65p AS decimal(28, 6)) AS weight"
    )
    return gaps.join(greedy_cover(weighted), "item").selectExpr(
        "state",
        "item AS county_geoid",
        "pop_65p",
        "site AS site_geoid",
        "position AS site_rank",
        "n_items AS site_counties",
        "double(gain) AS site_pop_65p",
    )


def compute_pooled_rates(
    metrics: DataFrame, cuts: DataFrame, borders: DataFrame
) -> DataFrame:
    """Compute each county's provider rate pooled with its adjacent counties.

    A gap county is isolated if its pooled rate is still within the state's lowest quartile.
    """
    members = symmetrize_edges(borders.select("geoid_a", "geoid_b")).unionByName(
        metrics.selectExpr("county_geoid AS node", "county_geoid AS neighbor")
    )
    populated = metrics.filter("pop_65p > 0").selectExpr(
        "county_geoid AS neighbor", "providers_total", "pop_65p"
    )
    aggs = {
        "pool_counties": count("*"),
        "pool_providers": F.sum("providers_total"),
        "pool_pop_65p": F.sum("pop_65p"),
    }
    pools = (
        lookup_join(members, populated, ["neighbor"], "inner")
        .groupBy(col("node").alias("county_geoid"))
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    rate = rate_per_population(col("pool_providers"), col("pool_pop_65p"))
    is_isolated = col("tier").isin(*GAP_TIERS) & (rate <= col("q1_cut"))
    return (
        with_cuts(metrics, cuts)
        .join(pools, "county_geoid", "left")
        .fillna(0, list(aggs))
        .select(
            "state",
            "county_geoid",
            "tier",
            *aggs,
            rate.alias("pooled_rate"),
            is_isolated.alias("isolated_gap"),
        )
    )


def find_contiguous_gaps(metrics: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return each gap county with the totals of its contiguous region of gap counties."""
    gaps = metrics.filter(col("tier").isin(*GAP_TIERS)).selectExpr(
        "state", "county_geoid AS geoid", "pop_65p", "providers_total"
    )
    borders = find_shared_borders(
        shapes.join(hint_shuffle_if_large(gaps), "geoid", "left_semi")
    )
    components = connected_components(borders.select("geoid_a", "geoid_b")).toDF(
        "geoid", "component"
    )
    members = materialize(
        gaps.join(components, "geoid", "left").withColumn(
            "component", coalesce("component", "geoid")
        )
    )
    aggs = {
        "region_id": F.min("geoid"),
        "region_counties": count("*"),
        "region_pop_65p": F.sum("pop_65p"),
        "region_providers": F.sum("providers_total"),
    }
    regions = members.groupBy("component").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return hot_key_join(members, regions, ["component"]).selectExpr(
        "state", "geoid AS county_geoid", *aggs
    )


def compute_hops_to_capacity(metrics: DataFrame, borders: DataFrame) -> DataFrame:
    """Find each county's nearest higher-capacity county and its distance in adjacency hops."""
    sources = metrics.filter(col("tier") == HIGHER_CAPACITY).select("county_geoid")
    nearest = find_nearest_sources(
        borders.select("geoid_a", "geoid_b"), sources
    ).selectExpr("node AS county_geoid", "hops", "source AS nearest_geoid")
    return metrics.join(nearest.hint("merge"), "county_geoid", "left").select(
        "state", "county_geoid", "tier", "hops", "nearest_geoid"
    )
