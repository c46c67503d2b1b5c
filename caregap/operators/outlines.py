"""Dissolve shapes by class into outlines whose size depends on map resolution, not input size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    greatest,
    least,
    pmod,
    size,
    struct,
    transform,
)

from caregap.functions.numbers import double_literal
from caregap.operators.graph import order_cycles
from caregap.operators.polygons import (
    explode_edges,
    explode_rings,
    compute_bounding_boxes,
)
from caregap.session import materialize

_TWICE_SIGNED_AREA_SQL = (
    "aggregate(sequence(1, size(ring) - 1), 0D,"
    " (area, i) -> area + (ring[i - 1].x - ring[i].x) * (ring[i - 1].y + ring[i].y))"
)


def dissolve_shapes(shapes: DataFrame, by: str, resolution: int) -> DataFrame:
    """Union the shapes in each class (value of ``by``) and return one row per boundary ``ring``.

    Vertices are snapped to a grid with ``resolution`` cells along the longer side of the map.
    Opposite directed edges then cancel out, which removes the borders inside a class and any detail
    finer than a cell. All classes share the grid, so their outlines still align without gaps. The
    remaining edges, whose number is bounded by the grid, are assembled into closed rings.

    Outer rings run counterclockwise and holes (``is_hole``) clockwise, so a class is drawn by
    filling all its rings as one path.
    """
    cell_width = _compute_cell_width(shapes, resolution)
    border_edges = materialize(
        _extract_border_edges(shapes.select(by, "geometry"), by, cell_width)
    )
    ordered_edges = border_edges.join(
        order_cycles(_find_successor_edges(border_edges, by)), "node"
    )
    rings = ordered_edges.groupBy(by, col("cycle").alias("ring_id")).agg(
        expr("sum(tail.x * head.y - head.x * tail.y) < 0 AS is_hole"),
        expr(
            "sort_array(collect_list(struct(steps_left, tail)), false).tail AS corners"
        ),
    )

    def to_degrees(vertex: Column) -> Column:
        return struct(
            (vertex.x * cell_width).alias("x"), (vertex.y * cell_width).alias("y")
        )

    closed_ring = concat("corners", F.slice("corners", 1, 1))
    return (
        rings.withColumn("corners", _drop_collinear_vertices(col("corners")))
        .filter("size(corners) >= 3")
        .select(
            by, "ring_id", "is_hole", transform(closed_ring, to_degrees).alias("ring")
        )
    )


def count_collapsed_shapes(shapes: DataFrame, by: str, resolution: int) -> DataFrame:
    """Count the shapes that :func:`dissolve_shapes` may drop, per grid point and class.

    These are shapes smaller than a cell, or so thin that they have zero area after snapping.
    Each is counted in ``n_shapes`` at the grid point ``x``, ``y`` nearest to its first vertex.
    """
    cell_width = double_literal(_compute_cell_width(shapes, resolution))

    def area_in_cells_sql(snap_func: str) -> str:
        vertex = f"named_struct('x', {snap_func}(v.x / {cell_width}), 'y', {snap_func}(v.y / {cell_width}))"
        outer_rings = (
            f"transform(geometry, polygon -> transform(polygon[0], v -> {vertex}))"
        )
        area = f"abs({_TWICE_SIGNED_AREA_SQL}) / 2"
        return f"aggregate({outer_rings}, 0D, (total, ring) -> total + {area})"

    grid_point = [
        expr(f"rint(geometry[0][0][0].{axis} / {cell_width}) * {cell_width} AS {axis}")
        for axis in "xy"
    ]
    return (
        shapes.filter(f"{area_in_cells_sql('')} < 1 OR {area_in_cells_sql('rint')} = 0")
        .groupBy(by, *grid_point)
        .agg(count("*").alias("n_shapes"))
    )


def _compute_cell_width(shapes: DataFrame, resolution: int) -> float:
    extent = "greatest(max(east) - min(west), max(north) - min(south))"
    return (
        compute_bounding_boxes(shapes).selectExpr(extent).first()[0] or 1.0
    ) / resolution


def _extract_border_edges(shapes: DataFrame, by: str, cell_width: float) -> DataFrame:
    """Return the snapped edges that have their class only on the left, with an ID in ``node``."""

    def snap_to_grid_sql(endpoint: str) -> str:
        x, y = (
            f"bigint(rint({endpoint}.{axis} / {double_literal(cell_width)})) AS {axis}"
            for axis in "xy"
        )
        return f"struct({x}, {y}) AS {endpoint}"

    oriented_rings = explode_rings(shapes).selectExpr(
        by,
        "ring",
        f"({_TWICE_SIGNED_AREA_SQL} > 0) = (ring_index = 0) AS inside_on_left",
    )
    return (
        explode_edges(oriented_rings)
        .selectExpr(
            by, "inside_on_left", snap_to_grid_sql("tail"), snap_to_grid_sql("head")
        )
        .filter("tail != head")
        .groupBy(
            by, least("tail", "head").alias("a"), greatest("tail", "head").alias("b")
        )
        .agg(expr("sum(if((tail < head) = inside_on_left, 1, -1)) AS net"))
        .filter("net != 0")
        .selectExpr("*", "explode(sequence(1, abs(net))) AS copy")
        .selectExpr(
            by,
            f"xxhash64({by}, a, b, copy) AS node",
            "if(net > 0, a, b) AS tail",
            "if(net > 0, b, a) AS head",
        )
    )


def _find_successor_edges(border_edges: DataFrame, by: str) -> DataFrame:
    """Pair each incoming edge at a vertex with an outgoing edge.

    Choosing the next outgoing edge clockwise keeps two areas separate if they only touch.
    """
    incident_edges = border_edges.selectExpr(
        by,
        "node",
        "stack(2, true, head, tail, false, tail, head) AS (arrives, corner, far)",
    ).selectExpr("*", "atan2(far.y - corner.y, far.x - corner.x) AS angle")
    edges_by_vertex = incident_edges.groupBy(by, "corner").agg(
        expr("sort_array(collect_list(struct(angle, arrives, node))) AS fan")
    )
    return edges_by_vertex.selectExpr(
        "filter(fan, spoke -> NOT spoke.arrives).node AS departures",
        "int(fan[0].arrives) AS turn",
        "posexplode(filter(fan, spoke -> spoke.arrives).node) AS (nth, node)",
    ).selectExpr("node", "departures[pmod(nth - turn, size(departures))] AS target")


def _drop_collinear_vertices(vertices: Column) -> Column:
    """Remove the vertices of an unclosed ring that are collinear with their two neighbors."""
    n_vertices = size(vertices)

    def is_corner(vertex: Column, index: Column) -> Column:
        prev_vertex = vertices[pmod(index - 1, n_vertices)]
        next_vertex = vertices[pmod(index + 1, n_vertices)]
        dy = next_vertex.y - vertex.y
        dx = next_vertex.x - vertex.x
        return (vertex.x - prev_vertex.x) * dy != (vertex.y - prev_vertex.y) * dx

    return F.filter(vertices, is_corner)
