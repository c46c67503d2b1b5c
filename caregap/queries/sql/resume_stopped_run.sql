-- uses: preparedness_metrics
SELECT state, county_geoid, hha_n, snf_n, providers_total, providers_per_10k_65p,
    provider_density_quartile, tier
FROM preparedness_metrics
