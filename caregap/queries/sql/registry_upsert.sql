-- uses: registry_listings
SELECT registry, state, ccn, provider_name, city, zip, release_date, received_at
FROM registry_listings
QUALIFY release_date = max(release_date) OVER (PARTITION BY registry, state, ccn)
