-- uses: scan_lookup_cache, best_candidate
SELECT * FROM scan_lookup_cache ANTI JOIN best_candidate USING (state, zip5)
UNION ALL
SELECT state, zip5, county_geoid, hud_tot_ratio, 'hud_usps_api', retrieval_date FROM best_candidate
