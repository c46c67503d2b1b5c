-- uses: placed_providers
SELECT nullif(COLUMNS(*), '')
FROM (
    SELECT registry, state, ccn, provider_name, address, city, zip, phone,
        county_name, county_geoid, match_method
    FROM placed_providers
)
