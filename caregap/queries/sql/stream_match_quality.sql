-- uses: placed_agency_rows
SELECT state, make_timestamp(epoch_us(received_at))::DATE AS received_on, count(*) AS n_rows,
    count(*) FILTER (match_method = 'census_zcta') AS n_primary,
    count(*) FILTER (match_method = 'hud_usps_cached') AS n_cached,
    count(*) FILTER (match_method = 'hud_usps') AS n_fresh,
    count(zip5) - count(county_geoid) AS n_unmatched,
    count(*) - count(zip5) AS n_no_zip
FROM placed_agency_rows
WHERE copy_no = 1
GROUP BY ALL
