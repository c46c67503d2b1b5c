-- uses: override_values, dominant_overlap, scan_lookup_cache
SELECT state, zip5, count(*) AS n_agencies
FROM override_values
ANTI JOIN (SELECT state, zcta5 AS zip5 FROM dominant_overlap) USING (state, zip5)
ANTI JOIN scan_lookup_cache USING (state, zip5)
WHERE zip5 IS NOT NULL
GROUP BY ALL
