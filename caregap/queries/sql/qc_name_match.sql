-- uses: geocode_by_name
SELECT state, count(*) AS n_rows, count(DISTINCT ccn) AS facilities_distinct_ccn,
    count(nullif(geoid, '')) AS matched_geoid_rows,
    round_even(10000 * matched_geoid_rows / n_rows, 0) / 100 AS matched_geoid_pct,
    n_rows - matched_geoid_rows AS unmatched_rows
FROM geocode_by_name
GROUP BY state
