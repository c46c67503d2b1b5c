-- uses: supply_demand_rates
SELECT state, 1000::BIGINT AS denom_threshold_min_pop_65p,
    quantile_cont(providers_per_10k_65p, 0.25) FILTER (pop_65p >= 1000) AS q1_cut,
    quantile_cont(providers_per_10k_65p, 0.5) FILTER (pop_65p >= 1000) AS q2_cut,
    quantile_cont(providers_per_10k_65p, 0.75) FILTER (pop_65p >= 1000) AS q3_cut
FROM supply_demand_rates
GROUP BY state
