-- uses: preparedness_metrics
WITH cut AS (
    SELECT *,
        quantile_cont(if(tier < 4, hha_per_10k_65p, NULL), 0.25) OVER (PARTITION BY state)
            AS hha_cut,
        quantile_cont(if(tier < 4, snf_per_10k_65p, NULL), 0.25) OVER (PARTITION BY state)
            AS snf_cut
    FROM preparedness_metrics
)
SELECT state, county_geoid, tier,
    CASE WHEN tier = 4 THEN 4
        WHEN hha_n = 0 THEN 1
        WHEN hha_per_10k_65p <= hha_cut THEN 2
        ELSE 3
    END AS hha_tier,
    CASE WHEN tier = 4 THEN 4
        WHEN snf_n = 0 THEN 1
        WHEN snf_per_10k_65p <= snf_cut THEN 2
        ELSE 3
    END AS snf_tier,
    tier = 3 AND (hha_tier <= 2 OR snf_tier <= 2) AS hidden_gap
FROM cut
