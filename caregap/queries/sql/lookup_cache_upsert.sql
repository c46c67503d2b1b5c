-- uses: scan_lookup_cache, best_candidate, unresolved_keys
SELECT * FROM scan_lookup_cache
UNION ALL
SELECT state, zip5, county_geoid, hud_tot_ratio, 'hud_usps_api', retrieval_date
FROM best_candidate
JOIN unresolved_keys USING (state, zip5)
