-- uses: place_keys
SELECT state, geoid, name AS county_name_official, match_key AS county_name
FROM county_shapes
JOIN place_keys USING (name)
LEFT JOIN state_codes ON state_code = geoid[:2]
