-- uses: geocode_by_name
SELECT state, county_name, count(*) AS n,
    row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, county_name) AS position
FROM geocode_by_name
WHERE coalesce(geoid, '') = ''
GROUP BY state, county_name
