-- uses: supply_demand_rates
SELECT state, county_geoid, county_name, total_pop, pop_65p, hha_n, snf_n, providers_total
FROM supply_demand_rates
WHERE total_pop IS NULL OR pop_65p IS NULL
