-- uses: preparedness_metrics, county_neighbors
WITH RECURSIVE found (geoid, hops, nearest_geoid) USING KEY (geoid) AS (
    SELECT county_geoid, 0, county_geoid FROM preparedness_metrics WHERE tier = 3
    UNION ALL
    SELECT neighbor, min(hops) + 1, min(nearest_geoid)
    FROM found
    JOIN county_neighbors USING (geoid)
    WHERE neighbor NOT IN (SELECT geoid FROM recurring.found)
    GROUP BY neighbor
)
SELECT state, county_geoid, tier, hops, nearest_geoid
FROM preparedness_metrics
LEFT JOIN found ON geoid = county_geoid
