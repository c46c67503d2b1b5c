-- uses: county_adjacency
SELECT geoid_a AS geoid, geoid_b AS neighbor FROM county_adjacency
UNION ALL
SELECT geoid_b, geoid_a FROM county_adjacency
