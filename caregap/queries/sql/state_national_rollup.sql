-- uses: preparedness_metrics
SELECT ['state_tier', 'state', 'tier', 'all'][grouping(state, tier) + 1] AS level, state, tier,
    count(*) AS n_counties, sum(providers_total)::BIGINT AS providers_total,
    coalesce(sum(m.pop_65p) FILTER (m.pop_65p > 0), 0) AS pop_65p,
    sum(m.providers_total) FILTER (m.pop_65p > 0) / sum(m.pop_65p) FILTER (m.pop_65p > 0) * 10000
        AS pooled_rate
FROM preparedness_metrics m
GROUP BY CUBE (state, tier)
HAVING count(*) > 0
