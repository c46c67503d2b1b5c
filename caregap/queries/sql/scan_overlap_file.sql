SELECT state, nullif(geoid_zcta5_20, '') AS zcta5, geoid_county_20 AS county_geoid,
    arealand_part, areawater_part
FROM zcta_overlaps
JOIN state_codes ON state_code = geoid_county_20[:2]
