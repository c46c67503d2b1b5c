-- uses: scan_overlap_file
SELECT state, zcta5, county_geoid,
    CASE WHEN sum(arealand_part) OVER area > 0
        THEN arealand_part / sum(arealand_part) OVER area
    END AS land_share,
    count(*) OVER area AS n_counties,
    count(*) OVER area > 1 AS is_multicounty
FROM scan_overlap_file
WHERE zcta5 IS NOT NULL
WINDOW area AS (PARTITION BY state, zcta5)
QUALIFY row_number() OVER (
    PARTITION BY state, zcta5 ORDER BY arealand_part DESC, areawater_part DESC, county_geoid
) = 1
