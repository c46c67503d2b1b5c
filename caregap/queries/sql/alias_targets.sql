-- uses: place_keys
SELECT state, f.match_key AS from_name, min(t.match_key) AS to_name
FROM county_aliases a
JOIN place_keys f ON f.name = a.from_name
JOIN place_keys t ON t.name = a.to_name
WHERE state IS NOT NULL AND f.match_key IS NOT NULL AND t.match_key IS NOT NULL
GROUP BY state, f.match_key
