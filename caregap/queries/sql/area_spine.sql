SELECT DISTINCT state, state_code || county_code AS county_geoid, county AS county_name
FROM county_codes
JOIN state_codes USING (state_code)
