-- uses: registry_listings
WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY state, ccn ORDER BY release_date) - row_number() OVER (
            PARTITION BY state, ccn, provider_name, address, city, zip, phone ORDER BY release_date
        ) AS run
    FROM registry_listings
    WHERE registry = 'hha'
)
SELECT state, ccn, provider_name, address, city, zip, phone, min(release_date) AS valid_from,
    lead(min(release_date)) OVER (PARTITION BY state, ccn ORDER BY min(release_date)) AS valid_to,
    count(*) AS n_releases
FROM runs
GROUP BY state, ccn, provider_name, address, city, zip, phone, run
