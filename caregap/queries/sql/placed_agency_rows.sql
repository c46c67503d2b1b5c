-- uses: agency_rows, zip_corrections, county_by_zip
WITH corrected AS (
    SELECT agency_rows.*, coalesce(zip_to, zip) AS zip5
    FROM agency_rows
    LEFT JOIN zip_corrections USING (state, city, address, zip)
)
SELECT corrected.*, county_geoid, match_method
FROM corrected
LEFT JOIN county_by_zip USING (state, zip5)
