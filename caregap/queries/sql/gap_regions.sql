-- uses: preparedness_metrics, county_neighbors
WITH RECURSIVE gaps AS (
    SELECT * FROM preparedness_metrics WHERE tier <= 2
), reach (county_geoid, reached) AS (
    SELECT county_geoid, county_geoid FROM gaps
    UNION
    SELECT reach.county_geoid, neighbor
    FROM reach
    JOIN county_neighbors ON geoid = reached
    JOIN gaps ON gaps.county_geoid = neighbor
)
SELECT g.state, g.county_geoid, min(reached) AS region_id, count(*) AS region_counties,
    sum(other.pop_65p) AS region_pop_65p, sum(other.providers_total)::BIGINT AS region_providers
FROM gaps g
JOIN reach USING (county_geoid)
JOIN gaps other ON other.county_geoid = reached
GROUP BY g.state, g.county_geoid
