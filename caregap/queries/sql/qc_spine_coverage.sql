-- uses: supply_demand_rates, area_name_crosswalk
SELECT state, count(*) AS n_rows,
    (SELECT count(*) FROM area_name_crosswalk c WHERE c.state = r.state) AS expected_rows,
    count(*) FILTER (providers_total > 0) AS counties_with_any_providers,
    count(*) FILTER (providers_total = 0) AS counties_with_zero_providers,
    count(*) FILTER (total_pop IS NULL OR pop_65p IS NULL) AS counties_missing_acs
FROM supply_demand_rates r
GROUP BY state
