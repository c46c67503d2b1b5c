-- uses: geocode_by_name, facility_locations, boundary_vertices
WITH inside AS (
    SELECT lon, lat, geoid
    FROM (SELECT DISTINCT lon, lat FROM facility_locations)
    JOIN boundary_vertices ON least(y, next_y) <= lat AND lat < greatest(y, next_y)
    WHERE lon < x + (lat - y) / (next_y - y) * (next_x - x)
    GROUP BY lon, lat, geoid, polygon_no
    HAVING count(*) % 2 = 1
)
SELECT f.state, f.ccn, f.geoid AS name_geoid, point_geoid,
    CASE WHEN lon IS NULL THEN 'no_coordinates'
        WHEN point_geoid IS NULL THEN 'outside'
        WHEN f.geoid IS NULL THEN 'recovered'
        WHEN f.geoid = point_geoid THEN 'agree'
        ELSE 'differ'
    END AS verdict
FROM geocode_by_name f
LEFT JOIN facility_locations l ON l.state = f.state AND l.ccn IS NOT DISTINCT FROM f.ccn
LEFT JOIN (SELECT lon, lat, min(geoid) AS point_geoid FROM inside GROUP BY ALL) USING (lon, lat)
