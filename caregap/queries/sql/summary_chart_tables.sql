-- uses: qc_tier_counts, zero_supply_areas, qc_match_methods
SELECT state, 'eligibility' AS chart, 1 AS position, 'Eligible (ranked)' AS label,
    NULL AS county_geoid, counties_eligible::DOUBLE AS value
FROM qc_tier_counts
UNION ALL
SELECT state, 'eligibility', 2, 'Not eligible / not ranked', NULL, counties_not_ranked
FROM qc_tier_counts
UNION ALL
SELECT state, 'zero_provider',
    row_number() OVER (PARTITION BY state ORDER BY pop_65p DESC, county_name, county_geoid)::INTEGER
        AS nth,
    county_name, county_geoid, pop_65p
FROM zero_supply_areas
QUALIFY nth <= 15
UNION ALL
SELECT state, 'match_method', row_number() OVER (PARTITION BY state ORDER BY match_method)::INTEGER,
    match_method, NULL, n
FROM qc_match_methods
