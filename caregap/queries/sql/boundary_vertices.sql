WITH polygons AS (
    SELECT geoid, generate_subscripts(geometry, 1) AS polygon_no, unnest(geometry) AS polygon
    FROM county_shapes
), rings AS (
    SELECT geoid, polygon_no, generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring
    FROM polygons
), vertices AS (
    SELECT geoid, polygon_no, ring_no, generate_subscripts(ring, 1) AS vertex_no, unnest(ring) AS v
    FROM rings
)
SELECT geoid, polygon_no::INTEGER AS polygon_no, ring_no::INTEGER AS ring_no,
    vertex_no::INTEGER AS vertex_no, v.x AS x, v.y AS y,
    lead(v.x) OVER along AS next_x, lead(v.y) OVER along AS next_y
FROM vertices
WINDOW along AS (PARTITION BY geoid, polygon_no, ring_no ORDER BY vertex_no)
