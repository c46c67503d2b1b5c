-- uses: facility_rows
SELECT state, ccn, provider_name, county_raw, city, zip, latitude, longitude, county_name
FROM facility_rows
QUALIFY row_number() OVER (
    PARTITION BY state, ccn ORDER BY provider_name, county_raw, city, zip, latitude, longitude
) = 1
