"""Build the data layers for the tier map."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count_if,
    expr,
    inline,
    lit,
    when,
)

from caregap.functions.geo import latitude, longitude, mercator_x, mercator_y
from caregap.functions.numbers import snap_to_zero
from caregap.operators.outlines import dissolve_shapes, count_collapsed_shapes
from caregap.operators.polygons import compute_interior_points, explode_vertices
from caregap.plans.tiers import (
    TIERS,
    ZERO_PROVIDERS,
    map_tier_to_value,
    get_tier_labels,
)
from caregap.session import materialize

# Map fill colors, in tier order.
FILL_COLORS = ("#C65D57", "#E3A84A", "#5B7DAA", "#D9D9D9")

OVERVIEW_RESOLUTION = 512

_EPSILON = 1e-7


def project_vertices(shapes: DataFrame) -> DataFrame:
    """Project each boundary vertex to Web Mercator meters and back to longitude and latitude."""
    x = mercator_x(col("vertex.x"))
    y = mercator_y(col("vertex.y"))
    coordinates = {
        "mercator_x": x,
        "mercator_y": y,
        "lon": longitude(x),
        "lat": latitude(y),
    }
    return explode_vertices(shapes).select(
        "geoid",
        *[
            expr(f"{part}_index + 1 AS {part}_no")
            for part in ("polygon", "ring", "vertex")
        ],
        *[
            snap_to_zero(value, _EPSILON).alias(name)
            for name, value in coordinates.items()
        ],
    )


def compute_label_points(metrics: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute an interior point to anchor the label of each eligible zero-provider county."""
    labeled_counties = metrics.filter("zero_provider_eligible").selectExpr(
        "state", "county_geoid AS geoid", "county_name"
    )
    # Force a sort-merge join, or Spark would broadcast every county boundary to label only a few.
    boundaries = shapes.select("geoid", "geometry").hint("merge")
    return compute_interior_points(
        boundaries.join(labeled_counties, "geoid")
    ).selectExpr("state", "geoid AS county_geoid", "county_name", "lon", "lat")


def build_tier_layer(
    metrics: DataFrame, shapes: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add the tier, color, label and label point to each boundary; all null without metrics."""
    label_points = labels.selectExpr(
        "county_geoid", "lon AS label_lon", "lat AS label_lat"
    )
    return (
        shapes.selectExpr("geoid AS county_geoid", "geometry")
        .join(
            metrics.join(label_points, "county_geoid", "left"), "county_geoid", "left"
        )
        .select(
            "county_geoid",
            "state",
            "tier",
            "preparedness_4cat",
            map_tier_to_value(FILL_COLORS).alias("fill_color"),
            when(col("tier") == ZERO_PROVIDERS, col("county_name")).alias("label"),
            expr("size(geometry) AS n_polygons"),
            expr("bigint(size(flatten(flatten(geometry)))) AS n_vertices"),
            "label_lon",
            "label_lat",
            "geometry",
        )
    )


def build_tier_legend(metrics: DataFrame, min_pop_65p: int) -> DataFrame:
    """Return all four tiers in order with their color and county count, including empty tiers."""
    counts = array(*[count_if(col("tier") == tier) for tier in TIERS])
    return (
        metrics.agg(counts.alias("counts"))
        .select(
            inline(arrays_zip(lit(list(TIERS)), "counts")).alias("tier", "n_counties")
        )
        .select(*_tier_style_columns(min_pop_65p), "n_counties")
    )


def build_overview_layer(
    metrics: DataFrame,
    shapes: DataFrame,
    min_pop_65p: int,
    resolution: int = OVERVIEW_RESOLUTION,
) -> DataFrame:
    """Dissolve county boundaries by tier, simplified for a grid ``resolution`` cells wide.

    Returns one row per ring as well-known text (WKT). A tier's rings, including holes, should be
    filled as a single path. Counties too small for the grid are represented by one point marker
    per grid cell and tier, with their count in ``n_hidden``.
    """
    # Avoid a broadcast: these two columns look small on disk but still have one row per county.
    tiers = metrics.selectExpr("county_geoid AS geoid", "tier").hint("merge")
    tiered_shapes = materialize(shapes.join(tiers, "geoid").select("tier", "geometry"))
    points_sql = (
        "array_join(transform(ring, v -> format_string('%.6f %.6f', v.x, v.y)), ', ')"
    )
    outlines = dissolve_shapes(tiered_shapes, "tier", resolution).selectExpr(
        "tier",
        "ring_id",
        "is_hole",
        "size(ring) AS n_vertices",
        f"concat('POLYGON ((', {points_sql}, '))') AS wkt",
        "0L AS n_hidden",
    )
    markers = count_collapsed_shapes(tiered_shapes, "tier", resolution).selectExpr(
        "tier",
        "xxhash64(tier, x, y) AS ring_id",
        "false AS is_hole",
        "1 AS n_vertices",
        "format_string('POINT (%.6f %.6f)', x, y) AS wkt",
        "n_shapes AS n_hidden",
    )
    return outlines.unionByName(markers).select(
        *_tier_style_columns(min_pop_65p), *outlines.columns[1:]
    )


def _tier_style_columns(min_pop_65p: int) -> list[Column]:
    return [
        col("tier"),
        map_tier_to_value(get_tier_labels(min_pop_65p)).alias("preparedness_4cat"),
        map_tier_to_value(FILL_COLORS).alias("fill_color"),
    ]
