-- uses: geocode_by_postal_code
SELECT state, zip5 AS zip, count(*) AS n_agencies,
    row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, zip5) AS position
FROM geocode_by_postal_code
WHERE zip5 IS NOT NULL AND county_geoid IS NULL
GROUP BY state, zip5
