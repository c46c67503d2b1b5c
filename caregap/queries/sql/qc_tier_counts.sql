-- uses: preparedness_metrics
SELECT state, count(*) AS counties_total,
    count(*) FILTER (tier < 4) AS counties_eligible,
    count(*) FILTER (tier = 4) AS counties_not_ranked,
    count(*) FILTER (tier = 1) AS zero_provider_eligible_counties,
    count(*) FILTER (tier <= 2) AS lowest_quartile_counties,
    count(*) FILTER (tier = 3) AS upper_75pct_counties
FROM preparedness_metrics
GROUP BY state
