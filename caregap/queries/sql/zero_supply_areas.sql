-- uses: preparedness_metrics
SELECT state, row_number() OVER (PARTITION BY state ORDER BY county_name, county_geoid) AS position,
    county_geoid, county_name, total_pop, pop_65p, providers_total, providers_per_10k_65p
FROM preparedness_metrics
WHERE zero_provider_eligible
