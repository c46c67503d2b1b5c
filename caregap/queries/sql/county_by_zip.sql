-- uses: dominant_overlap, scan_lookup_cache, best_candidate
SELECT state, zip5, coalesce(o.county_geoid, c.county_geoid, b.county_geoid) AS county_geoid,
    land_share, n_counties, is_multicounty,
    CASE WHEN o.county_geoid IS NOT NULL THEN 'census_zcta'
        WHEN c.county_geoid IS NOT NULL THEN 'hud_usps_cached'
        ELSE 'hud_usps'
    END AS match_method,
    o.county_geoid AS overlap_geoid, c.county_geoid AS cached_geoid, b.county_geoid AS lookup_geoid
FROM (SELECT *, zcta5 AS zip5 FROM dominant_overlap) o
FULL JOIN scan_lookup_cache c USING (state, zip5)
FULL JOIN best_candidate b USING (state, zip5)
