-- uses: ingest_facilities, county_by_name
SELECT f.* EXCLUDE (county_name), c.county_name, c.geoid, c.county_name_official
FROM ingest_facilities f
LEFT JOIN county_by_name c USING (state, county_raw)
