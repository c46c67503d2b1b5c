-- uses: supply_demand_rates, qc_thresholds
SELECT r.*,
    if(total_pop > 0, pop_65p / total_pop, NULL) AS aging_share,
    coalesce(pop_65p >= 1000, false) AS eligible_for_rate,
    eligible_for_rate AND providers_total = 0 AS zero_provider_eligible,
    CASE WHEN NOT eligible_for_rate THEN NULL
        WHEN providers_per_10k_65p <= q1_cut THEN 'Q1 (Lowest)'
        WHEN providers_per_10k_65p <= q2_cut THEN 'Q2'
        WHEN providers_per_10k_65p <= q3_cut THEN 'Q3'
        ELSE 'Q4 (Highest)'
    END AS provider_density_quartile,
    provider_density_quartile = 'Q1 (Lowest)' AS preparedness_gap_q1,
    CASE WHEN zero_provider_eligible THEN 1
        WHEN preparedness_gap_q1 THEN 2
        WHEN eligible_for_rate THEN 3
        ELSE 4
    END AS tier,
    [
        'Zero providers (≥1,000 residents age 65+)',
        'Low density (lowest quartile, >0 providers)',
        'Higher capacity (upper 75%)',
        'Not ranked (<1,000 residents age 65+)'
    ][tier] AS preparedness_4cat
FROM supply_demand_rates r
JOIN qc_thresholds USING (state)
