"""Geometry operations on DataFrames of shapes.

A shapes DataFrame has a unique ``geoid`` and a ``geometry``: an array of polygons, each an array of
closed rings (the outer ring, then the holes), each an array of ``x`` (longitude) and ``y``
(latitude) vertices. Shapes do not overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    zip_with,
)

from caregap.functions.geo import latitude, mercator_y
from caregap.operators.columns import with_column_evaluated_once
from caregap.operators.joins import lookup_join
from caregap.operators.ranking import ascending, descending, deduplicate_by_key

_EDGES_PER_BAND = 16

# A band between two vertex y values is too thin for a scanline below this share of polygon height.
_SLIVER_TOLERANCE = 1e-6


def explode_polygons(shapes: DataFrame) -> DataFrame:
    """Return one row per ``polygon``, with its zero-based ``polygon_index``."""
    return _explode_with_index(shapes, "geometry", "polygon")


def explode_rings(shapes: DataFrame) -> DataFrame:
    """Return one row per ``ring``; ``ring_index`` 0 is the outer ring of its polygon."""
    return _explode_with_index(explode_polygons(shapes), "polygon", "ring")


def explode_vertices(shapes: DataFrame) -> DataFrame:
    """Return one row per stored ``vertex``, including the closing vertex of each ring."""
    return _explode_with_index(explode_rings(shapes), "ring", "vertex")


def explode_edges(rings: DataFrame) -> DataFrame:
    """Return one row per edge (``tail``, ``head``) of each ``ring``, skipping zero-length edges."""
    vertex_pairs = (
        "arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring)))"
    )
    edges = rings.selectExpr("*", f"inline({vertex_pairs}) AS (tail, head)")
    return edges.drop("ring").filter("tail != head")


def _explode_with_index(df: DataFrame, array_col: str, element_col: str) -> DataFrame:
    exploded = df.selectExpr(
        "*", f"posexplode({array_col}) AS ({element_col}_index, {element_col})"
    )
    return exploded.drop(array_col)


def bounding_box(vertices_sql: str) -> dict[str, Column]:
    """Return the ``west``, ``east``, ``south`` and ``north`` bounds of a SQL vertex array."""
    return {
        "west": expr(f"array_min({vertices_sql}.x)"),
        "east": expr(f"array_max({vertices_sql}.x)"),
        "south": expr(f"array_min({vertices_sql}.y)"),
        "north": expr(f"array_max({vertices_sql}.y)"),
    }


def compute_bounding_boxes(shapes: DataFrame) -> DataFrame:
    """Replace each ``geometry`` with the bounding box of the whole shape."""
    return shapes.withColumns(bounding_box("flatten(flatten(geometry))")).drop(
        "geometry"
    )


def find_shared_borders(shapes: DataFrame) -> DataFrame:
    """Count the shared edges of each pair of adjacent shapes. A shared vertex is not enough."""
    # An edge belongs to at most two shapes, so the min and max geoid identify both.
    return (
        explode_edges(explode_rings(shapes.select("geoid", "geometry")))
        .groupBy(least("tail", "head"), greatest("tail", "head"))
        .agg(F.min("geoid").alias("geoid_a"), F.max("geoid").alias("geoid_b"))
        .filter("geoid_a != geoid_b")
        .groupBy("geoid_a", "geoid_b")
        .agg(count("*").alias("n_shared_edges"))
    )


def locate_points(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the ``geoid`` of the shape containing each distinct ``lon`` and ``lat``.

    Points outside all shapes are dropped. The point-in-polygon test uses ray casting: a point is
    inside if an eastward ray from it crosses an odd number of edges. Candidate polygons come from
    a grid index and are split into horizontal bands, so each point is tested against only a few
    edges, however detailed the boundary is.
    """
    polygons = explode_polygons(shapes.select("geoid", "geometry")).withColumns(
        {
            **bounding_box("polygon[0]"),
            "n_bands": expr(f"ceil(size(flatten(polygon)) / {_EDGES_PER_BAND})"),
        }
    )

    def band_index_sql(y: str) -> str:
        return f"floor(try_divide({y} - south, north - south) * n_bands)"

    # Order endpoints by y so that adjacent shapes get bit-identical results for a shared edge.
    banded_edges = (
        explode_edges(_explode_with_index(polygons, "polygon", "ring"))
        .filter("tail.y != head.y")
        .selectExpr(
            "*",
            "if(tail.y < head.y, tail, head) AS low",
            "if(tail.y < head.y, head, tail) AS high",
        )
        .selectExpr(
            "geoid",
            "polygon_index",
            "low",
            "high",
            f"explode(sequence({band_index_sql('low.y')}, {band_index_sql('high.y')})) AS band",
        )
    )
    candidates = _join_points_to_boxes(
        points.select("lon", "lat").distinct(), polygons.drop("polygon")
    )
    probes = candidates.selectExpr(
        "lon", "lat", "geoid", "polygon_index", f"{band_index_sql('lat')} AS band"
    )
    return (
        lookup_join(probes, banded_edges, ["geoid", "polygon_index", "band"], "inner")
        .filter("low.y <= lat AND lat < high.y")
        .filter("(lon - low.x) * (high.y - low.y) < (lat - low.y) * (high.x - low.x)")
        .groupBy("lon", "lat", "geoid", "polygon_index")
        .agg(expr("bit_xor(1) AS odd_crossings"))
        .filter("odd_crossings = 1")
        .groupBy("lon", "lat")
        .agg(F.min("geoid").alias("geoid"))
    )


def _join_points_to_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join points to the bounding boxes that contain them.

    Each box is indexed in a grid whose cell width is the box size rounded up to a power of two, so
    it covers at most four cells and each cell holds few boxes, whatever the mix of sizes.
    """
    sized_boxes = boxes.withColumn(
        "cell_width", expr("pow(2, ceil(log2(greatest(east - west, north - south))))")
    )
    # Safe to collect: the widths are powers of two, so there are few distinct values.
    cell_widths = sized_boxes.agg(collect_set("cell_width")).first()[0]
    indexed_boxes = sized_boxes.selectExpr(
        "*",
        "explode(sequence(floor(west / cell_width), floor(east / cell_width))) AS cell_x",
    ).selectExpr(
        "*",
        "explode(sequence(floor(south / cell_width), floor(north / cell_width))) AS cell_y",
    )
    probes = points.withColumn(
        "cell_width", explode(lit(sorted(cell_widths)).cast("array<double>"))
    ).selectExpr(
        "*", "floor(lon / cell_width) AS cell_x", "floor(lat / cell_width) AS cell_y"
    )
    return lookup_join(
        probes, indexed_boxes, ["cell_width", "cell_x", "cell_y"], "inner"
    ).filter("lon BETWEEN west AND east AND lat BETWEEN south AND north")


def compute_interior_points(shapes: DataFrame) -> DataFrame:
    """Replace each ``geometry`` with a ``lon`` and ``lat`` strictly inside it in Web Mercator.

    A centroid can fall outside a polygon that is U-shaped or has holes. Instead, a horizontal
    scanline is placed near the middle of each polygon, avoiding all vertices. Its intersections
    with the edges alternately enter and leave the polygon, and the result is the midpoint of the
    widest interior interval.
    """
    passthrough_cols = [name for name in shapes.columns if name != "geometry"]

    def to_mercator(vertex: Column) -> Column:
        # Web Mercator is linear in longitude, so only y needs to be projected.
        return struct(vertex.x.alias("x"), mercator_y(vertex.y).alias("y"))

    projected_polygon = transform("polygon", lambda ring: transform(ring, to_mercator))
    polygons = with_column_evaluated_once(
        explode_polygons(shapes), "polygon", projected_polygon
    )
    sorted_ys = expr("sort_array(array_distinct(flatten(polygon).y))")
    scanlines = with_column_evaluated_once(polygons, "heights", sorted_ys).select(
        *passthrough_cols,
        "polygon_index",
        "polygon",
        _choose_scanline_y(col("heights")).alias("scan_y"),
    )
    intersection_x = (
        "tail.x + (scan_y - tail.y) / (head.y - tail.y) * (head.x - tail.x)"
    )
    # collect_list is bounded: a polygon has no more intersections than vertices in its input row.
    intervals = (
        explode_edges(_explode_with_index(scanlines, "polygon", "ring"))
        .filter("(tail.y < scan_y) != (head.y < scan_y)")
        .groupBy(*passthrough_cols, "polygon_index", "scan_y")
        .agg(expr(f"sort_array(collect_list({intersection_x})) AS xs"))
        .selectExpr("*", "explode(sequence(0, size(xs) - 2, 2)) AS entry")
        .selectExpr("*", "xs[entry + 1] - xs[entry] AS width")
        .selectExpr("*", "(xs[entry] + xs[entry + 1]) / 2 AS lon")
    )
    widest_first = descending("width") + ascending("polygon_index", "entry")
    return deduplicate_by_key(intervals, ["geoid"], widest_first).select(
        *passthrough_cols, "lon", latitude(col("scan_y")).alias("lat")
    )


def _choose_scanline_y(sorted_ys: Column) -> Column:
    """Return the midpoint of the vertex-free band nearest to the polygon's vertical center."""
    min_y = element_at(sorted_ys, 1)
    max_y = element_at(sorted_ys, -1)
    center_y = (min_y + max_y) / 2
    n_bands = size(sorted_ys) - 1

    def band_sort_key(lower: Column, upper: Column) -> Column:
        return struct(
            (upper - lower < (max_y - min_y) * _SLIVER_TOLERANCE).alias("is_sliver"),
            greatest(lower - center_y, center_y - upper).alias("off_center"),
            (upper <= center_y).alias("is_below"),
            ((lower + upper) / 2).alias("height"),
        )

    bands = zip_with(
        F.slice(sorted_ys, 1, n_bands), F.slice(sorted_ys, 2, n_bands), band_sort_key
    )
    return array_min(bands).height
