-- uses: preparedness_metrics, population_snapshot
WITH earlier AS (
    SELECT state, county_geoid, p.pop_65p AS old_pop_65p, m.pop_65p AS new_pop_65p,
        provider_density_quartile AS new_quartile, tier AS new_tier,
        if(p.pop_65p >= 1000, providers_total / p.pop_65p * 10000, NULL) AS rate,
        quantile_cont(rate, [0.25, 0.5, 0.75]) OVER (PARTITION BY state) AS cuts
    FROM preparedness_metrics m
    LEFT JOIN (SELECT * FROM population_snapshot WHERE vintage = 2022) p USING (county_geoid)
)
SELECT state, county_geoid, old_pop_65p, new_pop_65p,
    CASE WHEN rate <= cuts[1] THEN 'Q1 (Lowest)'
        WHEN rate <= cuts[2] THEN 'Q2'
        WHEN rate <= cuts[3] THEN 'Q3'
        WHEN rate > cuts[3] THEN 'Q4 (Highest)'
    END AS old_quartile,
    new_quartile,
    CASE WHEN rate = 0 THEN 1 WHEN rate <= cuts[1] THEN 2 WHEN rate > cuts[1] THEN 3 ELSE 4 END
        AS old_tier,
    new_tier,
    CASE WHEN old_pop_65p IS NULL OR new_pop_65p IS NULL THEN 'missing_population'
        WHEN (old_tier = 4) != (new_tier = 4) THEN 'eligibility'
        ELSE 'rate_or_cuts'
    END AS cause
FROM earlier
WHERE old_tier != new_tier OR old_quartile IS DISTINCT FROM new_quartile
