-- uses: placed_providers
SELECT state, county_geoid,
    count(DISTINCT ccn) FILTER (registry = 'hha') AS hha_n,
    count(DISTINCT ccn) FILTER (registry = 'snf') AS snf_n,
    hha_n + snf_n AS providers_total
FROM placed_providers
WHERE county_geoid != ''
GROUP BY state, county_geoid
