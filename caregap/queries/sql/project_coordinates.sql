-- uses: boundary_vertices
SELECT geoid, polygon_no, ring_no, vertex_no,
    6378137 * radians(x) AS mercator_x, 6378137 * ln(tan(pi() / 4 + radians(y) / 2)) AS mercator_y,
    x AS lon, y AS lat
FROM boundary_vertices
