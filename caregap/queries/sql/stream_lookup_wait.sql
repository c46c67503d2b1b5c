-- uses: placed_agency_rows, scan_lookup_json
WITH waits AS (
    SELECT DISTINCT state, ccn, zip5, received_at
    FROM placed_agency_rows
    WHERE ccn IS NOT NULL AND zip5 IS NOT NULL AND coalesce(match_method, 'hud_usps') = 'hud_usps'
)
SELECT w.*, fetched_at AS answered_at, county_geoid
FROM waits w
LEFT JOIN scan_lookup_json c ON c.state = w.state AND c.zip5 = w.zip5
    AND fetched_at BETWEEN received_at AND received_at + INTERVAL 168 HOURS
QUALIFY row_number() OVER (
    PARTITION BY w.state, ccn, w.zip5, received_at
    ORDER BY fetched_at, tot_ratio DESC, res_ratio DESC, county_geoid
) = 1
