-- uses: preparedness_metrics
WITH lists (rank_group, direction) AS (
    VALUES ('Bottom 5 (eligible, lowest density)', 1), ('Top 5 (eligible, highest density)', -1)
)
SELECT state, rank_group,
    row_number() OVER (
        PARTITION BY state, rank_group
        ORDER BY direction * m.providers_per_10k_65p, direction * providers_total,
            direction * pop_65p, county_geoid
    )::INTEGER AS position,
    county_name, county_geoid, pop_65p, providers_total,
    round_even(1000000 * providers_total / pop_65p, 0) / 100 AS providers_per_10k_65p
FROM preparedness_metrics m, lists
WHERE eligible_for_rate
QUALIFY position <= 5
