-- uses: ingest_agencies, zip_corrections
SELECT state, ccn, zip AS zip_raw, coalesce(zip_to, zip) AS zip5, rule_id
FROM ingest_agencies
LEFT JOIN zip_corrections USING (state, city, address, zip)
