WITH typed AS (
    SELECT state,
        lpad(nullif(regexp_replace(zip5, '[^0-9]', '', 'g'), '')[:5], 5, '0') AS zip5,
        trim(county_geoid, ' ' || chr(9)) AS county_geoid,
        try_cast(regexp_extract(hud_tot_ratio, '^[ \t]*([-+0-9.eE]+)[ \t]*$', 1) AS DOUBLE)
            AS ratio,
        match_source,
        try_cast(regexp_extract(retrieval_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS retrieval_date
    FROM zip_lookup_cache
)
SELECT state, zip5, county_geoid, CASE WHEN isfinite(ratio) THEN ratio END AS hud_tot_ratio,
    match_source, retrieval_date
FROM typed
WHERE state IS NOT NULL AND zip5 IS NOT NULL AND county_geoid NOT IN ('', 'NA')
QUALIFY row_number() OVER (
    PARTITION BY state, zip5
    ORDER BY retrieval_date DESC, hud_tot_ratio DESC, county_geoid, match_source
) = 1
