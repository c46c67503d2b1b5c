-- uses: area_name_crosswalk, geocode_by_name
WITH shadowed AS (
    SELECT state, c.geoid, county_name, min(namesake.geoid) AS matched_geoid
    FROM area_name_crosswalk c
    JOIN area_name_crosswalk namesake USING (state, county_name)
    WHERE namesake.geoid < c.geoid
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM geocode_by_name f WHERE f.geoid = matched_geoid) AS n_facilities
FROM shadowed
