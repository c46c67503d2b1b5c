-- uses: registry_listings
WITH slots AS (
    SELECT *
    FROM (SELECT DISTINCT registry, state, ccn FROM registry_listings)
    JOIN (SELECT DISTINCT registry, release_date FROM registry_listings) USING (registry)
), compared AS (
    SELECT registry, state, ccn, release_date,
        lag(received_at IS NOT NULL) OVER releases AS was_listed,
        received_at IS NOT NULL AS is_listed,
        lag(provider_name) OVER releases AS old_name, provider_name AS new_name,
        lag(zip) OVER releases AS old_zip, zip AS new_zip
    FROM slots
    LEFT JOIN registry_listings USING (registry, state, ccn, release_date)
    WINDOW releases AS (PARTITION BY registry, state, ccn ORDER BY release_date)
)
SELECT registry, state, ccn, release_date,
    CASE WHEN is_listed AND NOT was_listed THEN 'added'
        WHEN was_listed AND NOT is_listed THEN 'removed'
        WHEN old_zip != new_zip THEN 'moved'
        WHEN old_name != '' AND new_name != '' AND upper(old_name) != upper(new_name) THEN 'renamed'
    END AS change_type,
    old_name, new_name, old_zip, new_zip
FROM compared
WHERE change_type IS NOT NULL
