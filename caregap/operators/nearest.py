"""Exact nearest-neighbor search on the sphere, at any distance, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, lit, shiftright

from caregap.functions.geo import EARTH_RADIUS_KM, haversine_km, to_unit_vector
from caregap.operators.columns import union_by_name
from caregap.operators.joins import lookup_join
from caregap.operators.ranking import ascending, deduplicate_by_key
from caregap.session import materialize

SITES_PER_LEAF = 64

_AXES = "xyz"
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]
_PARENT_COLUMNS = [f"parent_{axis}" for axis in _AXES]
_BITS_PER_LEVEL = 3

# Cells are a millimeter wide at this depth, so subdividing further would not separate any sites.
_MAX_LEVEL = 11

# Added to squared distances so that floating-point error never prunes the true nearest site.
_EPSILON = 1e-12


def find_nearest_sites(
    origins: DataFrame,
    sites: DataFrame,
    origin_key: str,
    site_key: Sequence[str],
    sites_per_leaf: int = SITES_PER_LEAF,
) -> DataFrame:
    """Return each origin's nearest site and its ``distance_km``. Ties go to the lowest site key.

    Both tables must have ``lon`` and ``lat``. The search is branch and bound over a hierarchical
    3D grid. At each level, it computes an upper bound on each origin's nearest-site distance and
    prunes the cells beyond it. Cells with few sites are then compared directly and dense cells are
    subdivided, so an origin is only compared with a few cells' sites regardless of site density.
    """
    unit_vector = to_unit_vector(col("lon"), col("lat"))
    distinct_sites = deduplicate_by_key(sites, ["lon", "lat"], ascending(*site_key))
    all_sites = materialize(
        distinct_sites.withColumns(unit_vector).selectExpr(
            *site_key, "lon AS site_lon", "lat AS site_lat", *_AXES
        )
    )
    frontier = origins.select(origin_key, "lon", "lat").withColumns(unit_vector)
    frontier = frontier.withColumn("reach", lit(float("inf")))
    for column in _CELL_COLUMNS:
        frontier = frontier.withColumn(column, explode(expr("array(-1L, 0L)")))

    candidate_pairs, active_sites = [], all_sites
    for level in range(1, _MAX_LEVEL + 1):
        cells = materialize(
            _refine_search_cells(frontier, active_sites, origin_key, level)
        )
        indexed_sites = all_sites.withColumns(_get_cell_columns(level))
        is_leaf = (col("n_sites") <= sites_per_leaf) | lit(level == _MAX_LEVEL)
        leaves = cells.filter(is_leaf).select(origin_key, "lon", "lat", *_CELL_COLUMNS)
        candidate_pairs.append(
            lookup_join(leaves, indexed_sites, _CELL_COLUMNS, "inner")
        )
        frontier = cells.filter(~is_leaf).drop("n_sites")
        if frontier.isEmpty():
            break
        active_sites = lookup_join(
            indexed_sites,
            frontier.select(*_CELL_COLUMNS).distinct(),
            _CELL_COLUMNS,
            "left_semi",
        )

    distance = haversine_km(*map(col, ("lon", "lat", "site_lon", "site_lat")))
    pair_distances = union_by_name(candidate_pairs).select(
        origin_key, *site_key, distance.alias("distance_km")
    )
    return deduplicate_by_key(
        pair_distances, [origin_key], ascending("distance_km", *site_key)
    )


def find_pairs_within_radius(
    origins: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Join each origin (``lon``, ``lat``) to every site (``site_lon``, ``site_lat``) in the radius.

    Sites are indexed in grid cells as wide as the radius. Each origin probes only its own cell and
    the adjacent ones, so the number of candidate pairs is a constant multiple of the matches.
    """
    cell_width = radius_km / EARTH_RADIUS_KM + _EPSILON

    def get_grid_cell(lon: str, lat: str) -> dict[str, Column]:
        axes = to_unit_vector(col(lon), col(lat)).values()
        return {
            cell: floor(axis / cell_width) for cell, axis in zip(_CELL_COLUMNS, axes)
        }

    probes = origins.withColumns(get_grid_cell("lon", "lat"))
    for cell in _CELL_COLUMNS:
        probes = probes.withColumn(
            cell, explode(expr(f"sequence({cell} - 1, {cell} + 1)"))
        )
    indexed_sites = sites.withColumns(get_grid_cell("site_lon", "site_lat"))
    # Spark's size estimate ignores the explode, so it would otherwise broadcast all 27 copies.
    candidate_pairs = lookup_join(
        indexed_sites, probes.hint("merge"), _CELL_COLUMNS, "inner"
    )
    distance = haversine_km(*map(col, ("lon", "lat", "site_lon", "site_lat")))
    return candidate_pairs.filter(distance <= radius_km).drop(*_CELL_COLUMNS)


def _get_cell_columns(level: int) -> dict[str, Column]:
    """Return a unit vector's grid cell. Level 0 is the eight octants, with indices -1 and 0."""
    cells_per_unit = 2 ** (level * _BITS_PER_LEVEL - 1)
    return {
        cell: expr(f"floor({axis} * {cells_per_unit})")
        for cell, axis in zip(_CELL_COLUMNS, _AXES)
    }


def _refine_search_cells(
    frontier: DataFrame, sites: DataFrame, origin_key: str, level: int
) -> DataFrame:
    """Replace each frontier cell with the child cells that may contain the nearest site.

    Distances are squared chord lengths. The distance to the bounding box of a cell's sites
    (``gap``) is a lower bound on the distance to its nearest site. The mean distance to its sites,
    derived from their centroid, is an upper bound. ``reach`` is the origin's smallest upper bound.
    """
    axis_aggs = [
        expr(f"{f}({a}) AS {f}_{a}") for f in ("min", "max", "avg") for a in _AXES
    ]
    by_cell = sites.withColumns(_get_cell_columns(level)).groupBy(*_CELL_COLUMNS)
    cell_stats = materialize(by_cell.agg(count("*").alias("n_sites"), *axis_aggs))
    lower_bound = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in _AXES
    )
    mean_distance = "2 - 2 * (x * avg_x + y * avg_y + z * avg_z)"
    upper_bound = f"least(reach, nvl2(n_sites, greatest({lower_bound}, {mean_distance}) + {_EPSILON}, NULL)) AS reach"
    origin_cols = [origin_key, "lon", "lat", *_AXES]

    # The bound from the origin's own cell usually prunes most other cells before the shuffle.
    origin_cells = frontier.withColumnsRenamed(
        dict(zip(_CELL_COLUMNS, _PARENT_COLUMNS))
    ).withColumns(_get_cell_columns(level))
    bounded = lookup_join(origin_cells, cell_stats, _CELL_COLUMNS).selectExpr(
        *origin_cols, *_PARENT_COLUMNS, upper_bound
    )
    children = cell_stats.withColumns(
        {
            parent: shiftright(cell, _BITS_PER_LEVEL)
            for parent, cell in zip(_PARENT_COLUMNS, _CELL_COLUMNS)
        }
    )
    return (
        lookup_join(bounded, children, _PARENT_COLUMNS, "inner")
        .filter(f"{lower_bound} <= reach")
        .selectExpr(
            *origin_cols,
            *_CELL_COLUMNS,
            "n_sites",
            f"{lower_bound} AS gap",
            upper_bound,
        )
        .withColumn("reach", F.min("reach").over(Window.partitionBy(origin_key)))
        .filter("gap <= reach")
        .drop("gap")
    )
