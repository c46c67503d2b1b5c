-- uses: facility_rows, agency_rows
SELECT 'snf' AS registry, *,
    rank() OVER (ORDER BY provider_name, county_raw, city, zip, latitude, longitude) AS preference
FROM facility_rows
UNION ALL BY NAME
SELECT 'hha' AS registry, *,
    rank() OVER (ORDER BY provider_name, address, city, zip, phone) AS preference
FROM agency_rows
