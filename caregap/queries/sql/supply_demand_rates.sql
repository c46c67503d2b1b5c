-- uses: area_spine, population_snapshot, area_supply
WITH merged AS (
    SELECT state, county_geoid, county_name, total_pop, pop_65p,
        coalesce(hha_n, 0) AS hha_n, coalesce(snf_n, 0) AS snf_n,
        coalesce(providers_total, 0) AS providers_total
    FROM area_spine
    LEFT JOIN (SELECT * FROM population_snapshot WHERE vintage = 2023) USING (county_geoid)
    LEFT JOIN area_supply USING (state, county_geoid)
)
SELECT *,
    if(pop_65p > 0, providers_total / pop_65p * 10000, NULL) AS providers_per_10k_65p,
    if(pop_65p > 0, hha_n / pop_65p * 10000, NULL) AS hha_per_10k_65p,
    if(pop_65p > 0, snf_n / pop_65p * 10000, NULL) AS snf_per_10k_65p
FROM merged
