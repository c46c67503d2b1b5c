-- uses: area_supply
WITH listed AS (
    SELECT DISTINCT state_code || county_code AS code FROM county_codes
), mentioned AS (
    SELECT 'supply' AS source, county_geoid, sum(providers_total)::BIGINT AS n
    FROM area_supply GROUP BY county_geoid
    UNION ALL SELECT 'population', geoid, count(DISTINCT vintage)
    FROM county_population GROUP BY geoid
    UNION ALL SELECT 'boundaries', geoid, 1 FROM county_shapes
)
SELECT mentioned.*, code AS padded_geoid
FROM mentioned
LEFT JOIN listed ON code = repeat('0', 7 - length(county_geoid)) || county_geoid
WHERE county_geoid NOT IN (SELECT code FROM listed)
