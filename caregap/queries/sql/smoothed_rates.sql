-- uses: supply_demand_rates
WITH counties AS (
    SELECT *, providers_total / pop_65p AS r,
        sum(providers_total) OVER (PARTITION BY state) / sum(pop_65p) OVER (PARTITION BY state) AS m
    FROM supply_demand_rates
    WHERE pop_65p > 0
), priors AS (
    SELECT state, greatest(0, sum(pop_65p * (r - m) ** 2) / sum(pop_65p) - m / avg(pop_65p)) AS a
    FROM counties
    GROUP BY state, m
)
SELECT state, county_geoid, providers_per_10k_65p, 10000 * m AS state_rate,
    if(a = 0, 0, a / (a + m / pop_65p)) AS own_weight,
    10000 * (own_weight * r + (1 - own_weight) * m) AS smoothed_rate
FROM counties
JOIN priors USING (state)
