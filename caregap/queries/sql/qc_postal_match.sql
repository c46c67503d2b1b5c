-- uses: geocode_by_postal_code
SELECT state, count(*) AS total_rows, count(zip5) AS rows_with_zip5,
    count(county_geoid) AS matched_to_county_geoid,
    rows_with_zip5 - matched_to_county_geoid AS unmatched_zip_rows,
    total_rows - rows_with_zip5 AS missing_or_invalid_zip5_rows,
    round_even(10000 * matched_to_county_geoid / nullif(rows_with_zip5, 0), 0) / 100
        AS match_rate_among_rows_with_zip5
FROM geocode_by_postal_code
GROUP BY state
