-- uses: placed_providers
SELECT state,
    count(*) FILTER (registry = 'hha') AS hha_rows_in,
    count(*) FILTER (registry = 'snf') AS snf_rows_in,
    count(*) FILTER (registry = 'hha' AND code IS NULL) AS hha_missing_county_geoid_rows,
    count(*) FILTER (registry = 'snf' AND code IS NULL) AS snf_missing_county_geoid_rows,
    count(DISTINCT code) AS counties_with_any_provider,
    count(ccn) FILTER (registry = 'hha' AND code IS NOT NULL) AS total_hha_counted,
    count(ccn) FILTER (registry = 'snf' AND code IS NOT NULL) AS total_snf_counted,
    total_hha_counted + total_snf_counted AS total_providers_counted
FROM (SELECT *, nullif(county_geoid, '') AS code FROM placed_providers)
GROUP BY state
