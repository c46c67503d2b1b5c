-- uses: geocode_by_postal_code, scan_overlap_file
WITH agencies AS (
    SELECT * FROM geocode_by_postal_code WHERE ccn IS NOT NULL AND county_geoid IS NOT NULL
), shares AS (
    SELECT a.state, coalesce(o.county_geoid, a.county_geoid) AS county_geoid,
        coalesce(arealand_part / sum(arealand_part) OVER (PARTITION BY a.state, ccn), 1) AS weight
    FROM agencies a
    LEFT JOIN (SELECT *, 'census_zcta' AS method FROM scan_overlap_file WHERE arealand_part > 0) o
        ON o.state = a.state AND zcta5 = zip5 AND method = match_method
)
SELECT state, county_geoid,
    (SELECT count(*) FROM agencies a WHERE a.state = s.state AND a.county_geoid = s.county_geoid)
        AS hha_n,
    sum(weight) AS hha_weighted
FROM shares s
GROUP BY state, county_geoid
