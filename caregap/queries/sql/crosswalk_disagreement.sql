-- uses: county_by_zip, override_values
SELECT state, zip5, overlap_geoid, cached_geoid, lookup_geoid,
    (SELECT count(*) FROM override_values o WHERE o.state = z.state AND o.zip5 = z.zip5)
        AS n_agencies
FROM county_by_zip z
WHERE list_unique([overlap_geoid, cached_geoid, lookup_geoid]) > 1
