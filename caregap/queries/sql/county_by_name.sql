-- uses: facility_rows, place_keys, alias_targets, area_name_crosswalk
SELECT f.state, f.county_raw, coalesce(a.to_name, k.match_key) AS county_name,
    c.geoid, c.county_name_official
FROM (SELECT DISTINCT state, county_raw FROM facility_rows) f
JOIN place_keys k ON k.name = f.county_raw
LEFT JOIN alias_targets a ON a.state = f.state AND a.from_name = k.match_key
LEFT JOIN area_name_crosswalk c
    ON c.state = f.state AND c.county_name = coalesce(a.to_name, k.match_key)
QUALIFY row_number() OVER (PARTITION BY f.state, f.county_raw ORDER BY c.geoid) = 1
