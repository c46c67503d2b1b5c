-- uses: preparedness_metrics
WITH ranked AS (
    SELECT county_geoid, providers_per_10k_65p AS rate,
        quantile_cont(providers_per_10k_65p, [0.25, 0.5, 0.75]) OVER () AS cuts,
        rank() OVER (ORDER BY providers_per_10k_65p) AS national_rank
    FROM preparedness_metrics
    WHERE eligible_for_rate
)
SELECT state, county_geoid, providers_per_10k_65p, tier AS state_tier,
    CASE WHEN rate <= cuts[1] THEN 'Q1 (Lowest)'
        WHEN rate <= cuts[2] THEN 'Q2'
        WHEN rate <= cuts[3] THEN 'Q3'
        WHEN rate > cuts[3] THEN 'Q4 (Highest)'
    END AS national_quartile,
    CASE WHEN tier IN (1, 4) THEN tier WHEN rate <= cuts[1] THEN 2 ELSE 3 END AS national_tier,
    national_rank
FROM preparedness_metrics
LEFT JOIN ranked USING (county_geoid)
