-- uses: qc_tier_counts, scatter_axes
SELECT state, 'tier_map' AS chart,
    'Agencies and nursing facilities count alike. Ranked from 1,000 older residents.'
        AS note
FROM qc_tier_counts
UNION ALL
SELECT state, 'scatter',
    'The top twentieth of rates, above ' || replace(printf('%.1f', y_high), '.0', '')
        || ', is left out. Gray: under 1,000 older residents.'
FROM scatter_axes
UNION ALL
SELECT state, 'eligibility',
    zero_provider_eligible_counties || ' of the ranked counties have no provider at all.'
FROM qc_tier_counts
