-- uses: geocode_by_postal_code
SELECT state, ccn, zip5, county_geoid, match_method AS first_match_method,
    if(match_method = 'hud_usps', 'hud_usps_cached', match_method) AS match_method
FROM geocode_by_postal_code
