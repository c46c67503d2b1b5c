-- uses: supply_demand_rates, population_snapshot
WITH fits AS (
    SELECT county_geoid, count(*) AS n,
        if(n >= 3, covar_pop(ln(pop_65p), vintage) / var_pop(vintage), NULL) AS slope,
        exp(avg(ln(pop_65p)) + slope * (2030 - avg(vintage))) AS pop_65p_2030
    FROM population_snapshot
    WHERE pop_65p > 0
    GROUP BY county_geoid
)
SELECT state, county_geoid, providers_total, coalesce(n, 0) AS n_vintages,
    exp(slope) AS growth_factor, pop_65p_2030, providers_total / pop_65p_2030 * 10000 AS rate_2030
FROM supply_demand_rates
LEFT JOIN fits USING (county_geoid)
