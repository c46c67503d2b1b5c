-- uses: geocode_by_postal_code
SELECT state, coalesce(match_method, 'unmatched') AS match_method, count(*) AS n
FROM geocode_by_postal_code
GROUP BY ALL
