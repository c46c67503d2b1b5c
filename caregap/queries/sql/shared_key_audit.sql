-- uses: registry_rows
SELECT ccn, count(DISTINCT listing) AS n_listings,
    string_agg(DISTINCT listing, ',' ORDER BY listing) AS listings, count(*) AS n_rows
FROM (SELECT ccn, registry || ' ' || state AS listing FROM registry_rows)
WHERE ccn IS NOT NULL
GROUP BY ccn
HAVING n_listings > 1
