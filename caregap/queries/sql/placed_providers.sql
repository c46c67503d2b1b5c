-- uses: geocode_by_name, geocode_by_postal_code
SELECT 'snf' AS registry, *, geoid AS county_geoid FROM geocode_by_name
UNION ALL BY NAME
SELECT 'hha' AS registry, * FROM geocode_by_postal_code
