-- uses: ingest_agencies, override_values, county_by_zip
SELECT a.*, o.zip_raw, o.zip5, county_geoid, land_share, n_counties,
    coalesce(is_multicounty, false) AS is_multicounty, match_method
FROM ingest_agencies a
JOIN override_values o ON o.state = a.state AND o.ccn IS NOT DISTINCT FROM a.ccn
LEFT JOIN county_by_zip z ON z.state = a.state AND z.zip5 = o.zip5
