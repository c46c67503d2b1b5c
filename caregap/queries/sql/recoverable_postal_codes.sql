-- uses: agency_rows, dominant_overlap
WITH typed AS (
    SELECT state, zip_text, zip AS zip_strict,
        lpad(nullif(regexp_replace(zip_text, '[^0-9]', '', 'g'), '')[:5], 5, '0') AS zip_lenient,
        count(*) AS n_rows
    FROM agency_rows
    GROUP BY ALL
)
SELECT t.*, county_geoid
FROM typed t
LEFT JOIN dominant_overlap o ON o.state = t.state AND zcta5 = zip_lenient
WHERE zip_strict IS DISTINCT FROM zip_lenient
