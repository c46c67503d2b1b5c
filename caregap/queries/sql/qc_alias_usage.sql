-- uses: alias_targets, area_name_crosswalk, ingest_facilities
SELECT *,
    (SELECT min(geoid) FROM area_name_crosswalk WHERE state = a.state AND county_name = from_name)
        AS from_geoid,
    (SELECT min(geoid) FROM area_name_crosswalk WHERE state = a.state AND county_name = to_name)
        AS to_geoid,
    (SELECT count(*) FROM ingest_facilities WHERE state = a.state AND county_name = from_name)
        AS n_facilities
FROM alias_targets a
