-- uses: population_snapshot
SELECT county_geoid[:2] AS state_code, vintage, layout, count(*) AS n_counties,
    count(*) - count(total_pop + pop_65p) AS n_missing,
    count(*) FILTER (total_pop <= 0 OR pop_65p <= 0) AS n_not_positive,
    count(*) FILTER (0 < total_pop AND total_pop < pop_65p) AS n_older_than_total
FROM population_snapshot
GROUP BY ALL
