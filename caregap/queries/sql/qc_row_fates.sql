-- uses: registry_rows, placed_providers, area_spine
WITH ledger AS (
    SELECT 'snf' AS registry, NULL AS state, 'unknown_state' AS fate, 1 AS n FROM facility_feed
    UNION ALL SELECT 'hha', NULL, 'unknown_state', 1 FROM agency_feed
    UNION ALL SELECT registry, NULL, 'unknown_state', -1 FROM registry_rows
    UNION ALL SELECT registry, state, 'duplicate', 1 FROM registry_rows
    UNION ALL SELECT registry, state, 'duplicate', -1 FROM placed_providers
    UNION ALL
    SELECT registry, state,
        CASE WHEN coalesce(county_geoid, '') = '' THEN 'no_county'
            WHEN ccn IS NULL THEN 'no_key'
            WHEN area_spine.county_name IS NULL THEN 'unlisted_county'
            ELSE 'counted'
        END,
        1
    FROM placed_providers
    LEFT JOIN area_spine USING (state, county_geoid)
)
SELECT registry, state, fate, sum(n)::BIGINT AS n_rows
FROM ledger
GROUP BY ALL
HAVING sum(n) > 0
