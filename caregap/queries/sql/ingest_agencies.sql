-- uses: agency_rows
SELECT state, ccn, provider_name, address, city, zip, phone
FROM agency_rows
QUALIFY row_number() OVER (
    PARTITION BY state, ccn ORDER BY provider_name, address, city, zip, phone
) = 1
