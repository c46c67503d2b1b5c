-- uses: preparedness_metrics, qc_thresholds
WITH tries AS (
    SELECT state, county_geoid, tier, pop_65p, providers_total, q1_cut,
        unnest(range(1, (q1_cut * pop_65p / 10000)::BIGINT + 4)) AS k
    FROM preparedness_metrics
    JOIN qc_thresholds USING (state)
    WHERE tier <= 2
), needs AS (
    SELECT * EXCLUDE (k), min(k) AS providers_needed
    FROM tries
    WHERE (providers_total + k) / pop_65p * 10000 > q1_cut
    GROUP BY ALL
)
SELECT *, row_number() OVER urgency AS priority,
    (sum(providers_needed) OVER urgency)::BIGINT AS cumulative_needed
FROM needs
WINDOW urgency AS (PARTITION BY state ORDER BY tier, pop_65p DESC, county_geoid)
