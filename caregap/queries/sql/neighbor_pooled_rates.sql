-- uses: preparedness_metrics, qc_thresholds, county_neighbors
WITH pools AS (
    SELECT * FROM county_neighbors
    UNION SELECT county_geoid, county_geoid FROM preparedness_metrics
)
SELECT m.state, m.county_geoid, m.tier, count(n.county_geoid) AS pool_counties,
    coalesce(sum(n.providers_total), 0)::BIGINT AS pool_providers,
    coalesce(sum(n.pop_65p), 0) AS pool_pop_65p,
    pool_providers / nullif(pool_pop_65p, 0) * 10000 AS pooled_rate,
    coalesce(m.tier <= 2 AND pooled_rate <= q1_cut, false) AS isolated_gap
FROM preparedness_metrics m
JOIN qc_thresholds t ON t.state = m.state
JOIN pools ON pools.geoid = m.county_geoid
LEFT JOIN preparedness_metrics n ON n.county_geoid = pools.neighbor AND n.pop_65p > 0
GROUP BY m.state, m.county_geoid, m.tier, q1_cut
