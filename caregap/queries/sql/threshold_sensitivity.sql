-- uses: preparedness_metrics
WITH trials AS (
    SELECT *, unnest([250, 500, 1000, 2500, 5000]) AS min_pop_65p FROM preparedness_metrics
), cut AS (
    SELECT *, if(pop_65p >= min_pop_65p, providers_per_10k_65p, NULL) AS rate,
        quantile_cont(rate, 0.25) OVER (PARTITION BY state, min_pop_65p) AS q1_cut
    FROM trials
), tiered AS (
    SELECT *,
        CASE WHEN rate = 0 THEN 1 WHEN rate <= q1_cut THEN 2 WHEN rate > q1_cut THEN 3 ELSE 4 END
            AS trial_tier
    FROM cut
)
SELECT state, min_pop_65p, q1_cut,
    count(*) FILTER (trial_tier = 1) AS tier_1, count(*) FILTER (trial_tier = 2) AS tier_2,
    count(*) FILTER (trial_tier = 3) AS tier_3, count(*) FILTER (trial_tier = 4) AS tier_4,
    count(*) FILTER (trial_tier != tier) AS n_changed
FROM tiered
GROUP BY ALL
