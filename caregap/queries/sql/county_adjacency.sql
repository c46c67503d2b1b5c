-- uses: boundary_vertices
WITH edges AS (
    SELECT DISTINCT geoid, list_sort([[x, y], [next_x, next_y]]) AS edge
    FROM boundary_vertices
    WHERE x != next_x OR y != next_y
)
SELECT a.geoid AS geoid_a, b.geoid AS geoid_b, count(*) AS n_shared_edges,
    a.geoid[:2] = b.geoid[:2] AS same_state
FROM edges a
JOIN edges b ON a.edge = b.edge AND a.geoid < b.geoid
GROUP BY a.geoid, b.geoid
