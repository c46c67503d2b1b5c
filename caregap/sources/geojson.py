"""Reader for county boundaries in newline-delimited GeoJSON, which most GIS tools can export."""

from pyspark.sql import DataFrame, SparkSession

SUFFIX = "geojsonl"

# Coordinates nest three or four levels deep depending on geometry type, so read them as a string.
_FEATURE_SCHEMA = (
    "properties struct<GEOID: string, NAME: string>, "
    "geometry struct<type: string, coordinates: string>"
)


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Read features with ``GEOID`` and ``NAME`` as ``geoid``, ``name`` and ``geometry`` columns."""
    multipolygon_expr = """CASE geometry.type
        WHEN 'MultiPolygon' THEN geometry.coordinates
        WHEN 'Polygon' THEN concat('[', geometry.coordinates, ']')
        ELSE raise_error(concat_ws(' ', 'Boundary', properties.GEOID, 'is not a polygon'))
    END"""
    return spark.read.json(path, schema=_FEATURE_SCHEMA, mode="FAILFAST").selectExpr(
        "properties.GEOID AS geoid",
        "properties.NAME AS name",
        f"""transform(from_json({multipolygon_expr}, 'array<array<array<array<double>>>>'), polygon ->
            transform(polygon, ring -> transform(ring, v -> struct(v[0] AS x, v[1] AS y)))
        ) AS geometry""",
    )
