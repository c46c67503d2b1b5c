-- uses: facility_locations, boundary_vertices
WITH centers AS (
    SELECT geoid, (min(x) + max(x)) / 2 AS x, (min(y) + max(y)) / 2 AS y
    FROM boundary_vertices
    GROUP BY geoid
), distances AS (
    SELECT geoid, state, ccn,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(lat - y) / 2) ** 2
            + cos(radians(y)) * cos(radians(lat)) * sin(radians(lon - x) / 2) ** 2
        ))) AS km
    FROM centers, facility_locations
    WHERE ccn IS NOT NULL
), nearest AS (
    SELECT geoid, min({'km': km, 'state': state, 'ccn': ccn}) AS best FROM distances GROUP BY geoid
)
SELECT geoid, best.state AS facility_state, best.ccn AS facility_ccn, best.km AS distance_km
FROM county_shapes
LEFT JOIN nearest USING (geoid)
