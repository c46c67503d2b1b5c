-- uses: preparedness_metrics
SELECT state, provider_density_quartile, count(*) AS n_counties,
    round_even(1000 * count(*) / sum(count(*)) OVER (PARTITION BY state), 0) / 10 AS pct
FROM preparedness_metrics
WHERE eligible_for_rate
GROUP BY state, provider_density_quartile
